"""Compare the linear models with NumPy and with Spark ML's LinearRegression and CrossValidator."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator

from latebird.models.algorithms import LINEAR_GRID
from latebird.models.elastic_net import DesignSums, ConvergenceError, fit_elastic_net
from latebird.models.evaluation import with_predictions
from latebird.models.linear import build_linear_learner
from latebird.models.store import load_model, save_model
from latebird.models.tuning import tune
from latebird.plans import explanation, validation
from latebird.plans.preparation_sql import COMPLETED
from latebird.plans.processing import materialize_model_rows
from latebird.plans.processing_sql import distinct_records_subquery
from latebird.record import FEATURES, LABEL
from latebird.sources.tables import read_table
from tests.samples import flight, random_flights, write_tables
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    fit,
    group,
    get_labels,
    least_squares_rmse,
    compute_residuals,
    root_mean_square,
    sql_model_rows,
    sql_rows,
)


def assert_elastic_net_minimum(
    rows: list, weights: np.ndarray, reg_param: float, l1_ratio: float
) -> float:
    """Assert that the weights satisfy the elastic net KKT optimality conditions and return the objective value."""
    x = build_design_matrix(rows)[:, 1:]
    residuals = compute_residuals(rows, weights)
    beta = weights[1:] * x.std(axis=0)
    y_std = get_labels(rows).std()
    neg_gradient = ((x - x.mean(axis=0)) / x.std(axis=0)).T @ residuals / len(
        rows
    ) - reg_param * (1 - l1_ratio) * beta / y_std
    assert residuals.mean() == pytest.approx(0, abs=1e-9 * y_std)
    assert neg_gradient[beta != 0] == pytest.approx(
        reg_param * l1_ratio * np.sign(beta[beta != 0]), abs=1e-9 * y_std
    )
    assert all(abs(neg_gradient[beta == 0]) <= reg_param * l1_ratio)
    return np.mean(residuals**2) / 2 + reg_param * (
        l1_ratio * abs(beta).sum() + (1 - l1_ratio) * (beta @ beta) / (2 * y_std)
    )


def test_least_squares_coefficients(spark, data_dir):
    rows = sql_model_rows(data_dir)
    rmse = least_squares_rmse(rows)
    summary = len(rows), rmse, 1 - rmse**2 / get_labels(rows).var()
    expected = [
        (term, weight, *summary)
        for term, weight in zip(["intercept", *FEATURES], fit(rows))
    ]
    assert_same_rows(explanation.linear_coefficients(spark, data_dir), expected)


def test_elastic_net_fits_are_optimal_and_report_correct_objective(spark, any_data_dir):
    rows = sql_model_rows(any_data_dir)
    fits = explanation.elastic_net_coefficients(spark, any_data_dir).collect()
    assert len(fits) == (6 if rows else 0)
    for reg_param, l1_ratio, *weights, objective in fits:
        assert objective == pytest.approx(
            assert_elastic_net_minimum(rows, np.array(weights), reg_param, l1_ratio)
        )


def test_constant_and_redundant_features_have_zero_coefficients(spark, tmp_path):
    flights = [
        row | {"crsarrtime": row["deptime"]}
        for row in random_flights(200, taxiout="NA")
    ]
    data_dir = write_tables(tmp_path, flights=flights)
    terms = {
        row.term: row
        for row in explanation.linear_coefficients(spark, data_dir).collect()
    }
    assert terms["taxiout"].coefficient == terms["crsarrtime"].coefficient == 0
    assert terms["intercept"].rmse == pytest.approx(
        least_squares_rmse(sql_model_rows(data_dir))
    )
    for row in explanation.elastic_net_coefficients(spark, data_dir).collect():
        assert row.coef_taxiout == 0
        assert row.reg_param or row.objective == pytest.approx(
            terms["intercept"].rmse ** 2 / 2
        )


def test_constant_label_produces_intercept_only_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, flights=random_flights(50, arrdelay=7))
    assert {
        row[2:]
        for row in explanation.elastic_net_coefficients(spark, data_dir).collect()
    } == {(7, 0, 0, 0, 0, 0)}
    assert {
        row[3:] for row in explanation.linear_coefficients(spark, data_dir).collect()
    } == {(0, None)}


def test_tuning_matches_spark_ml_cross_validator(spark, dirty):
    df = materialize_model_rows(read_table(spark, dirty, "flights"))
    metrics = tune(
        spark, build_linear_learner(df, FEATURES, LABEL), LINEAR_GRID, FEATURES
    ).metrics

    regression = LinearRegression(labelCol=LABEL, tol=1e-12)
    evaluator = RegressionEvaluator(labelCol=LABEL)
    param_maps = [
        {
            regression.regParam: p["reg_param"],
            regression.elasticNetParam: p["elastic_net"],
        }
        for p in LINEAR_GRID
    ]
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(df)
    validator = CrossValidator(
        estimator=regression,
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        foldCol="fold",
    )
    cv_model = validator.setParallelism(6).fit(assembled_df.filter("fold IS NOT NULL"))
    assert metrics.cv_rmse == pytest.approx(cv_model.avgMetrics, rel=1e-6)
    assert metrics.test_rmse == pytest.approx(
        evaluator.evaluate(cv_model.transform(assembled_df.filter("fold IS NULL")))
    )


def test_one_hot_model_matches_spark_ml_and_scores_unseen_categories(
    spark, dirty, tmp_path
):
    df = materialize_model_rows(read_table(spark, dirty, "flights")).dropna(
        subset="uniquecarrier"
    )
    numeric_cols = ["depdelay", "taxiout"]
    categorical_cols = ["procdeptime", "procarrtime", "uniquecarrier"]
    learner = build_linear_learner(df, numeric_cols, LABEL, categorical_cols)
    save_model(
        spark,
        tune(spark, learner, LINEAR_GRID[4:5], numeric_cols + categorical_cols),
        str(tmp_path),
    )
    loaded = load_model(spark, str(tmp_path))
    test = with_predictions(df.filter("fold IS NULL"), {"guess": loaded}).collect()
    assert root_mean_square(
        [row.arrdelay - row.guess for row in test]
    ) == pytest.approx(loaded.metrics.test_rmse)
    assert {row.uniquecarrier for row in test} - {
        row.uniquecarrier for row in df.dropna(subset="fold").collect()
    }

    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=numeric_cols + vector_cols, outputCol="features"),
        LinearRegression(labelCol=LABEL, regParam=0.5, elasticNetParam=0.5),
    ]
    reference_df = (
        Pipeline(stages=stages)
        .fit(df.dropna(subset="fold"))
        .transform(df.filter("fold IS NULL"))
    )
    assert loaded.metrics.test_rmse == pytest.approx(
        RegressionEvaluator(labelCol=LABEL).evaluate(reference_df), rel=1e-3
    )


@pytest.mark.parametrize("n_carriers", [20, 500, 5000])
def test_learner_and_model_format_support_any_carrier_cardinality(
    spark, tmp_path, n_carriers
):
    rng, n = np.random.default_rng(0), 400_000
    carrier = rng.integers(n_carriers, size=n)
    hour = rng.integers(25, size=n)
    x = rng.integers(-10, 90, size=n)
    y = (
        x
        + rng.integers(-30, 30, size=n_carriers)[carrier]
        + hour // 3
        + rng.integers(-10, 11, size=n)
    )
    df = spark.createDataFrame(
        pa.table({"c": carrier, "hour": hour, "x": x, "y": y, "i": np.arange(n)})
    ).selectExpr(
        "'C' || c AS carrier",
        "hour",
        "int(x) AS x",
        "int(y) AS y",
        "int(nullif(i % 4, 3)) AS fold",
    )
    learner = build_linear_learner(df, ["x"], "y", ["carrier", "hour"])
    save_model(
        spark,
        tune(spark, learner, LINEAR_GRID, ["x", "carrier", "hour"]),
        str(tmp_path),
    )
    loaded = load_model(spark, str(tmp_path))
    noise_std = math.sqrt(110 / 3)
    assert [type(stage) for stage in loaded.model.stages] == [SQLTransformer]
    expected_rmse = pytest.approx(
        noise_std * math.sqrt(1 - n_carriers / n), rel=0.02 + 10 / math.sqrt(n)
    )
    assert (
        loaded.metrics.best_cv_rmse == expected_rmse
        and loaded.metrics.test_rmse == expected_rmse
    )

    coefs = loaded.linear.coefficients
    scoring_df = spark.sql(
        "SELECT explode(array('C7', 'unseen')) AS carrier, 3L AS hour, 10 AS x"
    )
    base_prediction = loaded.linear.intercept + 10 * coefs["x"] + coefs["hour", "3"]
    predictions = [
        row.guess for row in with_predictions(scoring_df, {"guess": loaded}).collect()
    ]
    assert predictions == pytest.approx(
        [base_prediction + coefs["carrier", "C7"], base_prediction]
    )

    # KKT conditions: at the minimum, each standardised level's negative gradient is a subgradient of its L1 penalty.
    for params in LINEAR_GRID[2:]:
        fitted, (reg_param, l1_ratio) = (
            learner.fit(params, [0, 1, 2, None]),
            params.values(),
        )
        carrier_coefs = np.array(
            [
                fitted.coefficients.get(("carrier", f"C{c}"), 0)
                for c in range(n_carriers)
            ]
        )
        hour_coefs = np.array(
            [fitted.coefficients.get(("hour", str(h)), 0) for h in range(25)]
        )
        residuals = (
            y
            - fitted.intercept
            - fitted.coefficients["x"] * x
            - carrier_coefs[carrier]
            - hour_coefs[hour]
        )
        carrier_std = np.sqrt(np.bincount(carrier) / n * (1 - np.bincount(carrier) / n))
        neg_gradient = (
            np.bincount(carrier, residuals) / n / carrier_std
            - reg_param * (1 - l1_ratio) * carrier_coefs * carrier_std / y.std()
        )
        assert neg_gradient[carrier_coefs != 0] == pytest.approx(
            reg_param * l1_ratio * np.sign(carrier_coefs[carrier_coefs != 0]), abs=1e-7
        )
        assert all(abs(neg_gradient) <= reg_param * l1_ratio + 1e-7)


def test_solver_raises_when_not_converged(spark, dirty):
    sums = DesignSums.without_levels(
        explanation.model_moments(read_table(spark, dirty, "flights"))
    )
    with pytest.raises(ConvergenceError):
        fit_elastic_net(sums, 0.5, 0.5, max_sweeps=1)


def test_forward_selection_matches_brute_force_reference(spark, data_dir):
    remaining = sorted(explanation.CANDIDATE_FEATURES)
    selected = []
    expected = []
    rows = [
        row
        for row in sql_rows(data_dir, COMPLETED)
        if None not in map(row.get, remaining)
    ]
    while remaining:
        rmse, name = min(
            (least_squares_rmse(rows, [*selected, name]), name) for name in remaining
        )
        remaining.remove(name)
        selected.append(name)
        expected.append((len(selected), name, rmse, len(rows)))
    assert_same_rows(explanation.forward_feature_selection(spark, data_dir), expected)


def test_forward_selection_breaks_ties_by_name(spark, tmp_path):
    flights = [
        flight(distance=i, crselapsedtime=2 * i + 1, arrdelay=i + i % 3)
        for i in range(40)
    ]
    steps = explanation.forward_feature_selection(
        spark, write_tables(tmp_path, flights=flights)
    ).collect()
    remaining = sorted(set(explanation.CANDIDATE_FEATURES) - {"crselapsedtime"})
    assert [step.feature for step in steps] == ["crselapsedtime", *remaining]
    assert len({step.rmse for step in steps}) == 1


def test_fits_one_model_per_origin(spark, data_dir):
    features = ["depdelay", "taxiout"]
    flights = [
        row
        for row in sql_rows(data_dir, COMPLETED)
        if None not in map(row.get, ["origin", *features])
    ]
    expected = [
        (origin, len(rows), *fit(rows, features), least_squares_rmse(rows, features))
        for (origin,), rows in group(flights, "origin").items()
        if len(rows) >= 30
    ]
    assert_same_rows(explanation.linear_models_by_origin(spark, data_dir), expected)


def test_origin_fit_is_null_when_singular_but_not_when_nearly_collinear(
    spark, tmp_path
):
    def make_collinear(origin: str, n: int) -> list[dict]:
        return [
            flight(
                origin=origin, depdelay=i * 10**7, taxiout=3 * i * 10**7 + 1, arrdelay=i
            )
            for i in range(n)
        ]

    nearly_collinear = [
        *make_collinear("NEAR", 29),
        flight(origin="NEAR", depdelay=0, taxiout=2, arrdelay=0),
    ]
    flights = (
        make_collinear("LINE", 30)
        + make_collinear("FEW", 29)
        + nearly_collinear
        + random_flights(31, origin="FLAT", taxiout=9)
    )
    assert_same_rows(
        explanation.linear_models_by_origin(
            spark, write_tables(tmp_path, flights=flights)
        ),
        [
            ("LINE", 30, *[None] * 4),
            ("FLAT", 31, *[None] * 4),
            ("NEAR", 30, 0.0, 1e-7, 0.0, 0.0),
        ],
    )


def test_monthly_backtest_trains_only_on_earlier_months(spark, data_dir):
    sql = f"""
        SELECT * REPLACE (coalesce(taxiout, 0) AS taxiout)
        FROM {distinct_records_subquery("(FROM flights UNION ALL FROM old_flights)")}
        WHERE cancelled = 0 AND month BETWEEN 1 AND 12
          AND COLUMNS('^(year|arrdelay|depdelay|deptime|crsarrtime)$') IS NOT NULL"""
    train, expected = [], []
    for month, rows in sorted(group(sql_rows(data_dir, sql), "year", "month").items()):
        if len(train) >= 100:
            nonconstant_features = [
                name for name in FEATURES if len({row[name] for row in train}) > 1
            ]
            residuals = compute_residuals(
                rows, fit(train, nonconstant_features), nonconstant_features
            )
            expected.append(
                (
                    *month,
                    len(train),
                    len(rows),
                    root_mean_square(residuals),
                    residuals.mean(),
                )
            )
        train += rows
    assert_same_rows(validation.monthly_backtest(spark, data_dir), expected)


def test_holdout_model_is_fitted_only_on_training_rows(spark, data_dir):
    rows = validation.holdout_predictions(spark, data_dir).collect()
    columns = ["uniquecarrier", *FEATURES, LABEL]
    assert_same_rows(
        [row[:6] for row in rows],
        [map(row.get, columns) for row in sql_model_rows(data_dir)],
    )
    weights = np.linalg.lstsq(
        build_design_matrix(rows), [row.prediction for row in rows]
    )[0].round(13)
    assert [row.residual for row in rows] == pytest.approx(
        compute_residuals(rows, weights), abs=1e-6
    )
    (params,) = group(rows, "reg_param", "elastic_net")
    train = [row for row in rows if row.subset == "train"]
    assert abs(len(train) - 0.75 * len(rows)) <= 2.5 * math.sqrt(len(rows))
    assert_elastic_net_minimum(train, weights, *params)


def test_out_of_fold_models_are_fitted_on_other_two_folds(spark, data_dir):
    rows = validation.out_of_fold_predictions(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [map(row.get, [*FEATURES, LABEL]) for row in sql_model_rows(data_dir)],
    )
    for (fold,), fold_rows in group(rows, "fold").items():
        weights = fit([row for row in rows if row.fold != fold])
        assert abs(len(fold_rows) - len(rows) / 3) <= 2.5 * math.sqrt(len(rows))
        assert [row.prediction for row in fold_rows] == pytest.approx(
            build_design_matrix(fold_rows) @ weights, abs=1e-8
        )
        assert list({row.fold_rmse for row in fold_rows}) == [
            pytest.approx(root_mean_square(compute_residuals(fold_rows, weights)))
        ]


def test_out_of_fold_prediction_is_null_with_single_fold(spark, tmp_path):
    (row,) = validation.out_of_fold_predictions(
        spark, write_tables(tmp_path, flights=[flight()])
    ).collect()
    assert row.prediction is None and row.fold_rmse is None


def test_errors_by_segment(spark, data_dir):
    rows, expected = sql_model_rows(data_dir), []
    weights = fit(rows)
    for factor in ("uniquecarrier", "procdeptime", "procarrtime"):
        for (level,), segment_rows in group(
            [row for row in rows if row[factor] is not None], factor
        ).items():
            residuals = compute_residuals(segment_rows, weights)
            std_error = (
                residuals.std(ddof=1) / math.sqrt(len(residuals))
                if len(residuals) > 1
                else None
            )
            expected.append(
                (
                    factor,
                    str(level),
                    len(residuals),
                    residuals.mean(),
                    abs(residuals).mean(),
                    root_mean_square(residuals),
                    std_error,
                )
            )
    assert_same_rows(validation.model_error_by_segment(spark, data_dir), expected)
