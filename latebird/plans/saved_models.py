"""Inspection of saved models and validation of their performance on new data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import all_not_null
from latebird.models.algorithms import ALGORITHMS, LINEAR
from latebird.models.evaluation import compute_error_metrics, with_predictions
from latebird.models.store import load_model, load_models
from latebird.plans.processing import process_records
from latebird.plans.scoring import list_saved_algorithms
from latebird.record import FEATURES, LABEL
from latebird.sources.deliveries import parse_flight_records, extract_text_blocks
from latebird.sources.tables import create_small_dataframe

TERMS_SCHEMA = "term string, coefficient double, reg_param double, elastic_net double, cv_rmse double, n_rows bigint, rmse double"
_ERRORS_SCHEMA = "algorithm string, n_rows bigint, cv_rmse double, rmse double, mae double, bias double, baseline_rmse double"


def inspect_linear_model(raw_df: DataFrame, model_dir: str) -> DataFrame:
    """Return one row per term of the saved linear model, with its regularization parameters and RMSE on ``raw_df``.

    Coefficients are in the original feature units, and one-hot levels are named ``column=level``. RMSE is computed
    over the processed records that have all the model's features, and is null if there are none. Raises
    ``RefusedInput`` if ``model_dir`` has no linear model.
    """
    model = load_model(raw_df.sparkSession, f"{model_dir}/{LINEAR}")
    scored = with_predictions(
        process_records(raw_df).filter(all_not_null(model.features)), {LINEAR: model}
    )
    metrics = compute_error_metrics(scored, [LINEAR], LABEL).first()
    params = model.metrics.best_setting
    summary = (
        params["reg_param"],
        params["elastic_net"],
        model.metrics.best_cv_rmse,
        metrics.n_rows,
        metrics.rmse,
    )
    rows = [
        (term if isinstance(term, str) else "=".join(term), coef, *summary)
        for term, coef in model.linear.terms()
    ]
    return create_small_dataframe(raw_df.sparkSession, rows, TERMS_SCHEMA)


def validate_models(raw_df: DataFrame, model_dir: str) -> DataFrame:
    """Evaluate the saved models on new labelled records in a single pass, returning one row per algorithm.

    Records are deduplicated first. ``bias`` is the mean of arrival delay minus prediction. ``baseline_rmse`` is the
    RMSE of always predicting the mean training label, which is saved with the model. Error metrics are null if no
    record has all four features, or if the algorithm has no model in ``model_dir``.
    """
    spark = raw_df.sparkSession
    algorithms = list(ALGORITHMS.values())
    models = load_models(spark, list_saved_algorithms(spark, model_dir), model_dir)
    baselines = {
        f"{name}_baseline": models[name].metrics.label_mean if name in models else None
        for name in algorithms
    }
    constant_predictions = baselines | {
        name: None for name in algorithms if name not in models
    }
    scored = with_predictions(
        process_records(raw_df).filter(all_not_null(FEATURES)), models
    ).withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in constant_predictions.items()
        }
    )
    metrics_df = compute_error_metrics(
        scored, [*algorithms, *baselines], LABEL, bias=f"avg({LABEL} - {{}})"
    )
    metrics = {row.column_name: row for row in metrics_df.collect()}

    def build_report_row(name: str) -> tuple:
        result = metrics[name]
        cv_rmse = models[name].metrics.best_cv_rmse if name in models else None
        return (
            name,
            result.n_rows,
            cv_rmse,
            result.rmse,
            result.mae,
            result.bias,
            metrics[f"{name}_baseline"].rmse,
        )

    return create_small_dataframe(
        spark, map(build_report_row, algorithms), _ERRORS_SCHEMA
    )


def validate_on_delivery(files: DataFrame, model_dir: str) -> DataFrame:
    """Run :func:`validate_models` on all readable files in a delivery, skipping rejected and corrupt files."""
    return validate_models(parse_flight_records(extract_text_blocks(files)), model_dir)
