"""Tests comparing trees fitted on cells (aggregated binned rows) with row-level training and manual traversal."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from latebird.models.algorithms import FOREST, LINEAR, TREE, tune_algorithms
from latebird.models.binning import compute_feature_cuts
from latebird.models.trees import TreeLearner, binned_rows, forest, single_tree
from latebird.plans import explanation
from latebird.plans.processing import materialize_model_rows
from latebird.record import FEATURES, LABEL
from latebird.sources.tables import read_table
from tests.samples import random_flights, write_tables
from tests.support import group, get_labels, sql_model_rows


def test_bins_cover_long_tail_and_outlier_uses_only_one_bin(spark):
    df = spark.range(1, 20_001).selectExpr(
        "int(2000 / sqrt(id)) AS tailed",
        "int(if(id = 1, 2e9, id % 1000)) AS wild",
        "int(id % 3) AS few",
    )
    cuts = compute_feature_cuts(df, df.columns, [10])[10]
    assert len(cuts["tailed"]) == len(cuts["wild"]) == 10 and cuts["few"] == [0, 1, 2]
    last_decile = 2000 / np.sqrt(2000)
    assert sum(cut > last_decile for cut in cuts["tailed"]) >= 5
    assert max(np.diff([0, *cuts["wild"][:-1]])) < 250


def test_tuned_tree_rmse_is_close_to_linear_model_on_long_tailed_delays(
    spark, realistic
):
    df = materialize_model_rows(read_table(spark, realistic, "flights"))
    tuned = tune_algorithms(df, [LINEAR, TREE], FEATURES, LABEL, seed=1)
    assert tuned[TREE].metrics.test_rmse < 1.25 * tuned[LINEAR].metrics.test_rmse


def test_tree_on_cells_matches_spark_ml_on_binned_rows(spark, realistic):
    df = materialize_model_rows(read_table(spark, realistic, "flights"))
    with binned_rows(df, FEATURES, LABEL, [10]) as binned:
        learner = TreeLearner(binned, single_tree(seed=1))
        fitted = learner.fit({"max_depth": 5, "max_bins": 10}, [0, 1, 2])
        cell_rmse = learner.rmse(fitted, None)

    assembled_df = (
        PipelineModel(fitted.binning.stages).transform(df).withMetadata("features", {})
    )
    # Spark finds split thresholds from a sample of maxBins squared rows. Include every row so it finds all ten bins.
    regressor = DecisionTreeRegressor(
        labelCol=LABEL, maxDepth=5, maxBins=math.isqrt(df.count()) + 1
    )
    reference_model = regressor.fit(assembled_df.filter("fold IS NOT NULL"))
    rmse = RegressionEvaluator(labelCol=LABEL).evaluate
    assert cell_rmse == pytest.approx(
        rmse(reference_model.transform(assembled_df.filter("fold IS NULL"))), rel=1e-9
    )
    assert cell_rmse == pytest.approx(
        rmse(learner.model(fitted).transform(df.filter("fold IS NULL"))), rel=1e-9
    )


def test_forest_rmse_on_cells_is_close_to_spark_ml_on_binned_rows(spark, realistic):
    df = materialize_model_rows(read_table(spark, realistic, "flights"))
    rmse = RegressionEvaluator(labelCol=LABEL).evaluate
    cell_rmses = []
    reference_rmses = []
    for seed in range(0, 40, 10):
        with binned_rows(df, FEATURES, LABEL, [15], forest_seed=seed) as binned:
            learner = TreeLearner(binned, forest(seed))
            fitted = learner.fit({"max_depth": 10, "max_bins": 15}, [0, 1, 2])
            cell_rmses.append(learner.rmse(fitted, None))
        assembled_df = (
            PipelineModel(fitted.binning.stages)
            .transform(df)
            .withMetadata("features", {})
        )
        regressor = RandomForestRegressor(
            labelCol=LABEL, numTrees=4, maxDepth=10, maxBins=15, seed=seed
        )
        reference_rmses.append(
            rmse(
                regressor.fit(assembled_df.filter("fold IS NOT NULL")).transform(
                    assembled_df.filter("fold IS NULL")
                )
            )
        )
    assert np.mean(cell_rmses) == pytest.approx(np.mean(reference_rmses), rel=0.05)
    assert cell_rmses[-1] == pytest.approx(
        rmse(learner.model(fitted).transform(df.filter("fold IS NULL")))
    )

    bootstrap_exprs = (
        "avg(int(n0 = 0)) FILTER (WHERE n = 1)",
        "count_if(n >= 20 AND n0 = 0)",
        "sum(n1) / sum(n)",
    )
    assert fitted.binning.cells.selectExpr(*bootstrap_exprs).first() == pytest.approx(
        (math.exp(-1), 0, 1), abs=0.03
    )


@pytest.mark.parametrize("estimators", [single_tree, forest])
def test_truncated_deep_trees_match_shallow_trees(spark, dirty, estimators):
    df = materialize_model_rows(read_table(spark, dirty, "flights"))
    with binned_rows(df, FEATURES, LABEL, [10], forest_seed=1) as binned:
        learners = [
            TreeLearner(binned, estimators(1), fit_depth) for fit_depth in (None, 8)
        ]
        shallow_rmse, truncated_rmse = (
            learner.rmse(learner.fit({"max_depth": 4, "max_bins": 10}, [0, 1]), 2)
            for learner in learners
        )
    assert truncated_rmse == pytest.approx(shallow_rmse, rel=1e-9)


def test_tuning_is_deterministic_regardless_of_partitioning(spark, dirty):
    df = materialize_model_rows(read_table(spark, dirty, "flights"))
    original_metrics, repartitioned_metrics = (
        [
            tuned.metrics
            for tuned in tune_algorithms(
                input_df, [TREE, FOREST], FEATURES, LABEL, seed=1
            ).values()
        ]
        for input_df in (df, df.repartition(7))
    )
    assert len(original_metrics) == 2 and original_metrics == repartitioned_metrics


def test_tree_node_statistics_match_manual_traversal(spark, data_dir):
    nodes = {
        node.node_id: node for node in explanation.tree_nodes(spark, data_dir).collect()
    }
    for (feature,), splits in group(nodes.values(), "split_feature").items():
        assert len({node.threshold for node in splits}) <= (14 if feature else 1)
    assert max(nodes) < 2**6

    def check_subtree_and_get_sse(node_id: int, rows: list) -> float:
        node, y = nodes.pop(node_id), get_labels(rows)
        assert (node.n_rows, node.prediction, node.variance) == pytest.approx(
            (len(y), y.mean(), y.var())
        )
        if node.split_feature is None:
            return len(y) * y.var()
        child_rows = [
            [
                row
                for row in rows
                if (row[node.split_feature] > node.threshold) == is_right
            ]
            for is_right in (0, 1)
        ]
        assert get_labels(child_rows[0]).mean() != get_labels(child_rows[1]).mean()
        return sum(
            check_subtree_and_get_sse(2 * node_id + is_right, subset)
            for is_right, subset in enumerate(child_rows)
        )

    rows = sql_model_rows(data_dir)
    assert (
        np.sqrt(check_subtree_and_get_sse(1, rows) / len(rows))
        <= 0.8 * get_labels(rows).std()
    )
    assert not nodes


def test_departure_delay_has_highest_forest_feature_importance(spark, data_dir):
    ranking = (
        explanation.forest_feature_importance(spark, data_dir)
        .orderBy("row_position")
        .collect()
    )
    importances = [row.importance for row in ranking]
    assert ranking[0].feature == "depdelay" and importances[0] > 0.4
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert ranking[0].n_rows == len(sql_model_rows(data_dir))


def test_constant_label_produces_no_splits(spark, tmp_path):
    data_dir = write_tables(tmp_path, flights=random_flights(100, arrdelay=7))
    assert explanation.tree_nodes(spark, data_dir).collect() == [
        (1, None, None, 100, 7.0, 0.0)
    ]
    ranking = explanation.forest_feature_importance(spark, data_dir).collect()
    assert [row[:2] for row in ranking] == [(name, 0) for name in sorted(FEATURES)]
