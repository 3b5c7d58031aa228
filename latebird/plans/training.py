"""Training pipelines: clean, split, tune with cross-validation, save the model and report its metrics.

A run with no training rows returns an empty report and leaves any saved model unchanged.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.errors import RefusedInput
from latebird.functions.cells import all_not_null
from latebird.models.algorithms import (
    ALGORITHMS,
    DEEP_GRID,
    FOREST,
    LINEAR,
    LINEAR_GRID,
    TREE_GRID,
    parse_algorithm,
    tune_algorithms,
)
from latebird.models.evaluation import compute_error_metrics, with_predictions
from latebird.models.linear import build_linear_learner
from latebird.models.store import load_models, save_model, save_models
from latebird.models.tuning import FOLD_COLUMN, Hyperparams, TunedModel, tune
from latebird.operators.cleaning import null_counts, find_sparse_columns
from latebird.plans.features import ONE_HOT_CATEGORIES, ONE_HOT_NUMBERS, one_hot_rows
from latebird.plans.processing import (
    SEED,
    model_rows,
    process_records,
    materialize_model_rows,
    select_completed_records,
    with_folds,
    with_model_inputs,
)
from latebird.record import (
    FEATURES,
    LABEL,
    REQUIRED_COLUMNS,
    TRAINING_NULL_THRESHOLD_PCT,
)
from latebird.session import run_concurrently
from latebird.sources.csv_files import validate_csv_path, read_text_csv
from latebird.sources.deliveries import (
    count_files_with_records,
    parse_flight_records,
    extract_text_blocks,
)
from latebird.sources.storage import (
    cached,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from latebird.sources.tables import read_table, create_small_dataframe

log = logging.getLogger(__name__)

_LINEAR_PARAMS_SCHEMA = "reg_param double, elastic_net double"
_TREE_PARAMS_SCHEMA = "max_depth int, max_bins int"
_ROW_COUNTS_SCHEMA = "n_rows bigint, n_train bigint, n_test bigint"


def _save_and_report(
    spark: SparkSession, algorithm: str, model: TunedModel | None, path: str
) -> DataFrame:
    """Save the model and return one row per hyperparameter set, each with the best model's test metrics."""
    params_schema = (
        _LINEAR_PARAMS_SCHEMA if algorithm == LINEAR else _TREE_PARAMS_SCHEMA
    )
    schema = f"{params_schema}, cv_rmse double, is_best boolean, test_rmse double, baseline_rmse double, {_ROW_COUNTS_SCHEMA}"
    if not model:
        log.warning("Nothing to train on; %s is left as it is", path)
        return create_small_dataframe(spark, [], schema)
    save_model(spark, model, path)
    metrics = model.metrics
    summary = (
        metrics.test_rmse,
        metrics.baseline_rmse,
        metrics.n_rows,
        metrics.n_train,
        metrics.n_test,
    )
    rows = [
        (*params.values(), metrics.cv_rmse[i], i == metrics.best, *summary)
        for i, params in enumerate(metrics.settings)
    ]
    return create_small_dataframe(spark, rows, schema)


def _tune_numeric(
    raw: DataFrame, algorithm: str, tree_grid: Sequence[Hyperparams]
) -> TunedModel | None:
    features_df = (
        model_rows(raw) if algorithm == LINEAR else materialize_model_rows(raw)
    )
    return tune_algorithms(
        features_df, [algorithm], FEATURES, LABEL, SEED, tree_grid
    ).get(algorithm)


def _tune_recorded(
    raw: DataFrame, algorithm: str, tree_grid: Sequence[Hyperparams]
) -> TunedModel | None:
    # Measure sparsity before imputation, which would hide missing taxi times by filling them with 0.
    unimputed_df = materialize(with_folds(select_completed_records(raw).distinct()))
    sparse_columns = find_sparse_columns(
        null_counts(unimputed_df, FEATURES), TRAINING_NULL_THRESHOLD_PCT
    )
    features = [name for name in FEATURES if name not in sparse_columns]
    features_df = with_model_inputs(unimputed_df).filter(all_not_null(features))
    return (
        tune_algorithms(features_df, [algorithm], features, LABEL, SEED, tree_grid).get(
            algorithm
        )
        if features
        else None
    )


def _tune_one_hot(
    raw: DataFrame, algorithm: str, _: Sequence[Hyperparams]
) -> TunedModel | None:
    if algorithm != LINEAR:
        raise RefusedInput(
            "unsuitable_features", f"one-hot features are for {LINEAR}, not {algorithm}"
        )
    learner = build_linear_learner(
        with_folds(one_hot_rows(process_records(raw))),
        ONE_HOT_NUMBERS,
        LABEL,
        ONE_HOT_CATEGORIES,
    )
    return tune(
        raw.sparkSession, learner, LINEAR_GRID, [*ONE_HOT_NUMBERS, *ONE_HOT_CATEGORIES]
    )


# numeric: all four numeric features; recorded: only the non-sparse ones; one_hot: one-hot encoded carrier and hours.
FEATURE_SETS = {
    "numeric": _tune_numeric,
    "recorded": _tune_recorded,
    "one_hot": _tune_one_hot,
}


@scratch_scope()
def train(
    raw: DataFrame,
    algorithm: str,
    model_dir: str,
    feature_set: str = "numeric",
    tree_grid: Sequence[Hyperparams] = TREE_GRID,
) -> DataFrame:
    """Tune one algorithm on raw flight records, save the model to ``model_dir/<algorithm>`` and return its metrics."""
    model = FEATURE_SETS[feature_set](raw, algorithm, tree_grid)
    return _save_and_report(
        raw.sparkSession, algorithm, model, f"{model_dir}/{algorithm}"
    )


def train_from_csv(
    spark: SparkSession,
    path: str,
    algorithm: str | int,
    model_dir: str,
    multiline: bool = False,
    **choices,
) -> DataFrame:
    """Run the main pipeline: :func:`train` on a CSV with algorithm 1 (linear), 2 (tree) or 3 (forest).

    Raises ``RefusedInput`` before training starts if the file or the algorithm is invalid.
    """
    validate_csv_path(spark, path)
    name = parse_algorithm(algorithm)
    return train(
        read_text_csv(spark, path, required=REQUIRED_COLUMNS, multiline=multiline),
        name,
        model_dir,
        **choices,
    )


def train_from_delivery(
    files_df: DataFrame, algorithm: str, model_dir: str, **choices
) -> DataFrame:
    """Run :func:`train` on all readable files in a delivery, deduplicating records across files."""
    with cached(extract_text_blocks(files_df)) as blocks_df:
        report_df = train(
            parse_flight_records(blocks_df), algorithm, model_dir, **choices
        )
        return report_df.withColumn(
            "n_files", F.lit(count_files_with_records(blocks_df)).cast("bigint")
        )


@job
def train_from_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save the linear model on a whole delivery, skipping rejected and corrupt files."""
    return train_from_delivery(
        read_table(spark, data_dir, "flight_files"),
        LINEAR,
        resolve_output_folder(spark, output),
    )


@job
def train_deep_forest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save a random forest with a tree depth of up to 15."""
    return train(
        read_table(spark, data_dir, "flights"),
        FOREST,
        resolve_output_folder(spark, output),
        tree_grid=DEEP_GRID,
    )


@job
@scratch_scope()
def train_on_old_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save the linear model on historical years, excluding features that are sparse in those years."""
    model = _tune_recorded(
        read_table(spark, data_dir, "old_flights"), LINEAR, TREE_GRID
    )
    report_df = _save_and_report(
        spark, LINEAR, model, f"{resolve_output_folder(spark, output)}/{LINEAR}"
    )
    return report_df.withColumn(
        "features", F.lit(",".join(model.features if model else []))
    ).select(
        "reg_param",
        "elastic_net",
        "features",
        "n_rows",
        "cv_rmse",
        "is_best",
        "test_rmse",
    )


@job
def train_linear_onehot_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save a linear model with the carrier and both hour features one-hot encoded."""
    return train(
        read_table(spark, data_dir, "flights"),
        LINEAR,
        resolve_output_folder(spark, output),
        "one_hot",
    )


def tune_all(features_df: DataFrame) -> dict[str, TunedModel]:
    """Tune all three algorithms on the same materialized model input."""
    return tune_algorithms(
        features_df, list(ALGORITHMS.values()), FEATURES, LABEL, SEED
    )


@job
@scratch_scope()
def compare_algorithms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune all three algorithms on the same folds, save the model with the lowest CV RMSE and compare test metrics."""
    schema = (
        f"algorithm string, {_LINEAR_PARAMS_SCHEMA}, {_TREE_PARAMS_SCHEMA}, cv_rmse double, test_rmse double, "
        f"test_mae double, test_r2 double, baseline_rmse double, is_winner boolean, {_ROW_COUNTS_SCHEMA}"
    )
    features_df = materialize_model_rows(read_table(spark, data_dir, "flights"))
    models = tune_all(features_df)
    if not models:
        return create_small_dataframe(spark, [], schema)
    best_algorithm = min(
        models, key=lambda name: models[name].metrics.best_cv_rmse or 0
    )
    save_model(
        spark,
        models[best_algorithm],
        f"{resolve_output_folder(spark, output)}/best_model",
    )

    report_rows = []
    for test_metrics in compute_error_metrics(
        with_predictions(features_df.filter(F.isnull(FOLD_COLUMN)), models),
        list(models),
        LABEL,
    ).collect():
        name, metrics = (
            test_metrics.column_name,
            models[test_metrics.column_name].metrics,
        )
        best_params = map(
            metrics.best_setting.get,
            ("reg_param", "elastic_net", "max_depth", "max_bins"),
        )
        scores = (
            metrics.best_cv_rmse,
            test_metrics.rmse,
            test_metrics.mae,
            test_metrics.r2,
            metrics.baseline_rmse,
        )
        report_rows.append(
            (
                name,
                *best_params,
                *scores,
                name == best_algorithm,
                metrics.n_rows,
                metrics.n_train,
                metrics.n_test,
            )
        )
    return create_small_dataframe(spark, report_rows, schema)


@job
@scratch_scope()
def save_and_reload_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune all three models and compare their predictions and metrics before and after a save/load round trip."""
    schema = (
        "algorithm string, n_settings int, n_rows bigint, n_changed bigint, "
        "cv_rmse_saved double, cv_rmse_loaded double, rmse_saved double, rmse_loaded double"
    )
    model_dir = resolve_output_folder(spark, output)
    features_df = materialize_model_rows(read_table(spark, data_dir, "flights"))
    saved = tune_all(features_df)
    save_models(spark, saved, model_dir)
    loaded = load_models(spark, list(saved), model_dir)

    def compare_round_trip(name: str) -> tuple:
        scored_df = with_predictions(
            features_df, {"saved": saved[name], "loaded": loaded[name]}
        )
        n_changed_expr = "count_if(abs(saved - loaded) > 1e-9)"
        before, after = compute_error_metrics(
            scored_df, ["saved", "loaded"], LABEL, n_changed=n_changed_expr
        ).collect()
        scores = (
            saved[name].metrics.best_cv_rmse,
            loaded[name].metrics.best_cv_rmse,
            before.rmse,
            after.rmse,
        )
        return (
            name,
            len(loaded[name].metrics.cv_rmse),
            after.n_rows,
            after.n_changed,
            *scores,
        )

    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(compare_round_trip, name) for name in saved]),
        schema,
    )
