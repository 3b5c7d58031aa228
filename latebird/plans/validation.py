"""Linear model validation: holdout and out-of-fold predictions, segment errors, backtests and baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.models.algorithms import LINEAR, tune_algorithms
from latebird.models.evaluation import with_predictions
from latebird.models.grouped import expanding_backtest
from latebird.models.least_squares import fit_least_squares
from latebird.models.linear import linear_prediction
from latebird.models.tuning import FOLD_COLUMN, merge_fold_sums
from latebird.operators.group_stats import unpivot_factors, standard_error
from latebird.operators.joins import lookup
from latebird.operators.moments import compute_moments_by_key, compute_moments
from latebird.operators.profiling import with_placeholder_rows
from latebird.plans.features import ONE_HOT_CATEGORIES
from latebird.plans.processing import (
    SEED,
    SUBSET_EXPR,
    model_rows,
    process_records,
    materialize_model_rows,
)
from latebird.record import FEATURES, LABEL
from latebird.sources.storage import materialize
from latebird.sources.tables import read_all_years, read_table

# Baseline name -> (initial prediction, optional grouping key). Each group's mean residual corrects the prediction.
BASELINES = {
    "on_time": ("0", None),
    "overall_mean": ("0", "''"),
    "departure_delay": ("depdelay", None),
    "carrier_residual": ("depdelay", "coalesce(uniquecarrier, '')"),
}


def _double(value: float | None = None) -> Column:
    return F.lit(value).cast("double")


@job
def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all training and test rows with the best tuned linear model."""
    features_df = materialize_model_rows(read_table(spark, data_dir, "flights"))
    model = tune_algorithms(features_df, [LINEAR], FEATURES, LABEL, SEED).get(LINEAR)
    scored_df = (
        with_predictions(features_df, {"prediction": model})
        if model
        else features_df.withColumn("prediction", _double())
    )
    best_params = model.metrics.best_setting if model else {}
    return scored_df.select(
        "uniquecarrier",
        *FEATURES,
        LABEL,
        F.expr(SUBSET_EXPR),
        *(
            _double(best_params.get(name)).alias(name)
            for name in ("reg_param", "elastic_net")
        ),
        "prediction",
        (F.col(LABEL) - F.col("prediction")).alias("residual"),
    )


@job
def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with a least-squares model fitted on the other two folds."""
    features_df = materialize_model_rows(
        read_table(spark, data_dir, "flights"), train_share=1
    )
    moments = compute_moments_by_key(features_df, [*FEATURES, LABEL], FOLD_COLUMN)
    prediction = fold_rmse = _double()
    for fold in moments if len(moments) > 1 else []:
        fit = fit_least_squares(merge_fold_sums(moments, moments.keys() - {fold}))
        prediction = F.when(
            F.col(FOLD_COLUMN) == fold, linear_prediction(fit)
        ).otherwise(prediction)
        fold_rmse = F.when(
            F.col(FOLD_COLUMN) == fold, fit.rmse(moments[fold])
        ).otherwise(fold_rmse)
    return features_df.select(
        *FEATURES,
        LABEL,
        FOLD_COLUMN,
        prediction.alias("prediction"),
        fold_rmse.alias("fold_rmse"),
    )


@job
def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares model's bias and error per carrier and hour to show where it underperforms."""
    features_df = materialize_model_rows(read_table(spark, data_dir, "flights"))
    moments = compute_moments(features_df, [*FEATURES, LABEL])
    prediction = (
        linear_prediction(fit_least_squares(moments)) if moments.n else _double()
    )
    return (
        unpivot_factors(
            features_df.withColumn("residual", F.col(LABEL) - prediction),
            ONE_HOT_CATEGORIES,
            ["residual"],
        )
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("n"),
            F.avg("residual").alias("bias"),
            F.avg(F.abs("residual")).alias("mae"),
            F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse"),
            standard_error("residual").alias("std_error"),
        )
    )


@job
def monthly_backtest(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Run a monthly expanding-window backtest over historical and recent years and report its error metrics."""
    period_columns = ["year", "month"]
    flights_df = process_records(
        read_all_years(spark, data_dir), also_keep=period_columns
    )
    valid_df = flights_df.filter(
        all_not_null(["year", *FEATURES]) & F.col("month").between(1, 12)
    )
    return expanding_backtest(valid_df, period_columns, FEATURES, LABEL, min_rows)


@job
def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for four arrival delay baselines that a model should outperform."""
    keys = ["predictor", "segment"]
    residual_exprs = (
        f"struct('{name}' AS predictor, {segment or 'NULL'} AS segment, bigint({LABEL}) - {prediction} AS miss)"
        for name, (prediction, segment) in BASELINES.items()
    )
    features_df = model_rows(read_table(spark, data_dir, "flights"))
    residual_counts_df = materialize(
        features_df.selectExpr(f"inline(array({', '.join(residual_exprs)}))")
        .groupBy(*keys, "miss")
        .count()
    )
    corrections_df = residual_counts_df.groupBy(*keys).agg(
        F.expr("sum(double(miss) * count) / sum(count) AS correction")
    )
    # Null join keys never match, so baselines without a segment get no correction.
    errors_df = lookup(residual_counts_df, corrections_df, keys).withColumn(
        "error", F.expr("miss - coalesce(correction, 0)")
    )
    metrics_df = (
        with_placeholder_rows(errors_df, "predictor", list(BASELINES))
        .groupBy("predictor")
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_rows"),
            F.expr("sum(count * error * error) / sum(count) AS mse"),
            F.expr("sum(count * abs(error)) / sum(count) AS mae"),
        )
    )
    variance = F.expr("max(if(predictor = 'overall_mean', mse, NULL))").over(
        Window.partitionBy("n_rows")
    )
    r2 = 1 - F.try_divide("mse", variance)
    return metrics_df.select(
        "predictor", "n_rows", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2")
    )
