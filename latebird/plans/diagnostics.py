"""Model diagnostics: learning curve, collinearity, prediction intervals, alert metrics and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.models.least_squares import fit_least_squares, unexplained_variance_ratio
from latebird.models.tuning import FOLD_COLUMN, TEST_FOLD, merge_fold_sums
from latebird.operators.joins import lookup
from latebird.operators.moments import compute_moments_by_key
from latebird.operators.quantiles import ks_distances, quantile, cumulative_value_counts
from latebird.operators.sampling import hash_uniform
from latebird.plans.explanation import CANDIDATE_FEATURES, candidate_moments
from latebird.plans.processing import (
    RECORD_KEY,
    SEED,
    model_rows,
    process_records,
    with_folds,
)
from latebird.plans.scoring import prepare_scoring_records
from latebird.plans.validation import holdout_predictions
from latebird.record import FEATURES, LABEL
from latebird.sources.storage import materialize
from latebird.sources.tables import read_table, create_small_dataframe

TRAINING_FRACTIONS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)

# Inclusive thresholds: the actual delay that counts as late, and the predicted delays that trigger an alert.
LATE_MINUTES = 15
ALERT_MINUTES = (0, 5, 10, 15, 20, 30)


@job
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE on increasing training fractions, to show whether more data would help.

    The samples are nested, and each model is evaluated on the full test set. Empty samples are skipped.
    """
    uniform_hash = hash_uniform(RECORD_KEY, SEED, "share")
    min_fraction = F.coalesce(
        *(F.when(uniform_hash < fraction, fraction) for fraction in TRAINING_FRACTIONS)
    )
    processed = process_records(read_table(spark, data_dir, "flights")).filter(
        all_not_null(FEATURES)
    )
    df = with_folds(processed.withColumn("share", min_fraction))
    moments = compute_moments_by_key(
        df.withColumn("share", F.nvl2(FOLD_COLUMN, "share", F.lit(TEST_FOLD))),
        [*FEATURES, LABEL],
        "share",
    )
    test, curve = moments.pop(TEST_FOLD, None), []
    for fraction in TRAINING_FRACTIONS:
        buckets = [bucket for bucket in moments if bucket <= fraction]
        if buckets:
            train = merge_fold_sums(moments, buckets)
            model = fit_least_squares(train)
            curve.append(
                (
                    fraction,
                    train.n,
                    model.rmse(train),
                    model.rmse(test) if test else None,
                )
            )
    return create_small_dataframe(
        spark,
        curve,
        "train_share double, n_train bigint, train_rmse double, test_rmse double",
    )


@job
def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature's R-squared against the others and its variance inflation factor (VIF).

    Both metrics are null for a constant feature; the VIF is also null for a perfectly collinear one.
    """
    moments = candidate_moments(read_table(spark, data_dir, "flights"))
    rows = []
    for name in CANDIDATE_FEATURES if moments.n else []:
        other_features = [other for other in CANDIDATE_FEATURES if other != name]
        unexplained = unexplained_variance_ratio(
            moments.select([*other_features, name])
        )
        rows.append(
            (
                name,
                moments.n,
                None if unexplained is None else 1 - unexplained,
                1 / unexplained if unexplained else None,
            )
        )
    return create_small_dataframe(
        spark,
        rows,
        "feature string, n_rows bigint, explained_share double, variance_inflation double",
    )


@job
def prediction_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.9
) -> DataFrame:
    """Compute the linear model's prediction interval per carrier (90% by default) and its test set coverage.

    The bounds are quantiles of the training residuals, which are rounded to whole minutes. ``coverage`` is the
    fraction of test rows within the bounds. Carriers without training rows are excluded.
    """
    rounded_residual = F.expr(
        f"int(least(greatest(round(residual), {-(2**31)}), {2**31 - 1})) AS miss"
    )
    residuals = holdout_predictions(spark, data_dir).select(
        "uniquecarrier", "subset", rounded_residual
    )
    tail_prob = (1 - level) / 2
    bounds = materialize(
        cumulative_value_counts(
            residuals.filter("subset = 'train'"), "miss", ["uniquecarrier"]
        )
        .groupBy("uniquecarrier")
        .agg(
            F.sum("n").alias("n_train"),
            quantile(tail_prob).alias("low"),
            quantile(1 - tail_prob).alias("high"),
        )
    )
    test_coverage = (
        lookup(residuals.filter("subset = 'test'"), bounds, ["uniquecarrier"], "inner")
        .groupBy("uniquecarrier")
        .agg(
            F.count("*").alias("n_test"),
            F.expr("avg(int(miss BETWEEN low AND high)) AS coverage"),
        )
    )
    return bounds.join(test_coverage, "uniquecarrier", "left").fillna({"n_test": 0})


@job
def late_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's precision and recall for delays of 15 minutes or more, per alert threshold."""
    return (
        holdout_predictions(spark, data_dir)
        .filter("subset = 'test' AND prediction IS NOT NULL")
        .withColumns(
            {
                "is_late": F.col(LABEL) >= LATE_MINUTES,
                "threshold": F.explode(F.lit(list(ALERT_MINUTES))),
            }
        )
        .groupBy("threshold")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if("is_late").alias("n_late"),
            F.expr("count_if(prediction >= threshold) AS n_alerts"),
            F.expr("count_if(prediction >= threshold AND is_late) AS n_hits"),
        )
        .withColumns(
            {
                "precision": F.try_divide("n_hits", "n_alerts"),
                "recall": F.try_divide("n_hits", "n_late"),
            }
        )
    )


@job
def departure_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift as the Kolmogorov-Smirnov distance between training rows and departures to score."""
    departures = prepare_scoring_records(
        read_table(spark, data_dir, "departures")
    ).filter(all_not_null(FEATURES))
    train_df = model_rows(read_table(spark, data_dir, "flights")).filter(
        F.isnotnull(FOLD_COLUMN)
    )
    return ks_distances(train_df, departures, FEATURES)
