"""Evaluate whether historical carrier and airport delays improve a flight's delay prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null, missing_as_null
from latebird.functions.clock import DATE_PARTS, make_calendar_date
from latebird.models.least_squares import fit_least_squares
from latebird.operators.group_stats import unpivot_factors
from latebird.operators.joins import lookup
from latebird.operators.moments import wide_moments
from latebird.operators.quantiles import cumulative_value_counts
from latebird.plans.delays import with_residual_delay
from latebird.plans.processing import TRAIN_FRACTION, process_records
from latebird.record import FEATURES, LABEL
from latebird.session import run_concurrently
from latebird.sources.storage import materialize, scratch_scope
from latebird.sources.tables import read_table, create_small_dataframe

HISTORY_CODES = ("uniquecarrier", "origin", "dest")

# For each feature set, the code columns whose delay history is added to the four base features.
HISTORY_SETS = {
    "base": (),
    **{code: (code,) for code in HISTORY_CODES},
    "all": HISTORY_CODES,
}

# Fixed-point scale for summing history features exactly as integers. Any scaled mean delay fits in 63 bits.
_STEPS_PER_MINUTE = 1 << 30


def _history_columns(codes: Sequence[str]) -> list[str]:
    return [f"{code}_history" for code in codes]


def dated_model_rows(raw: DataFrame) -> DataFrame:
    """Return ``day``, the codes, features and label of processed rows with all four features and a valid date."""
    rows = process_records(raw, also_keep=[*DATE_PARTS, "origin", "dest"]).withColumn(
        "day", F.unix_date(make_calendar_date())
    )
    codes = (missing_as_null(code).alias(code) for code in HISTORY_CODES)
    return rows.filter(all_not_null(["day", *FEATURES])).select(
        "day", *codes, *FEATURES, LABEL
    )


def with_delay_history(
    rows: DataFrame, codes: Sequence[str] = HISTORY_CODES
) -> DataFrame:
    """Add ``<code>_history``: the mean residual delay of all rows with that code and a strictly earlier ``day``.

    The value is 0 for a null code and on a code's first day. The window runs over daily aggregates, so hub airports
    do not skew its partitions. ``rows`` is scanned more than once.
    """
    daily_totals = (
        unpivot_factors(with_residual_delay(rows), codes, ["day", "resdelay"])
        .groupBy("factor", "level", "day")
        .agg(F.sum("resdelay").alias("minutes"), F.count("*").alias("flights"))
    )
    prior_days_window = (
        Window.partitionBy("factor", "level")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean = F.sum("minutes").over(prior_days_window) / F.sum("flights").over(
        prior_days_window
    )
    historical_means = materialize(
        daily_totals.select("factor", "level", "day", mean.alias("mean"))
    )
    for code, column in zip(codes, _history_columns(codes)):
        code_history = (
            historical_means.filter(F.col("factor") == code)
            .drop("factor")
            .toDF(code, "day", column)
        )
        rows = lookup(rows, code_history, [code, "day"])
    return rows.fillna(0.0, _history_columns(codes))


def _last_training_day(rows: DataFrame) -> int | None:
    """Return the first day on which the cumulative fraction of rows reaches ``TRAIN_FRACTION``."""
    day_counts = cumulative_value_counts(rows, "day", by=[])
    return (
        day_counts.filter(F.col("before") < TRAIN_FRACTION * F.col("total"))
        .agg(F.max("value"))
        .first()[0]
    )


@scratch_scope()
def compare_delay_histories(raw: DataFrame) -> DataFrame:
    """Return the RMSE of a least-squares fit per ``feature_set``, using a chronological train/test split.

    The moments are computed once and shared by all fits. The RMSE is null for an empty split.
    """
    spark = raw.sparkSession
    rows = materialize(dated_model_rows(raw))
    enriched, cutoff_day = run_concurrently(
        spark, [partial(with_delay_history, rows), partial(_last_training_day, rows)]
    )
    history_cols = _history_columns(HISTORY_CODES)
    scaled = enriched.withColumns(
        {
            name: F.rint(F.col(name) * _STEPS_PER_MINUTE).cast("long")
            for name in history_cols
        }
    )
    splits = scaled.filter(F.col("day") <= cutoff_day), scaled.filter(
        F.col("day") > cutoff_day
    )
    train, test = run_concurrently(
        spark,
        [
            partial(wide_moments, split, [*FEATURES, *history_cols, LABEL])
            for split in splits
        ],
    )

    results = []
    for name, codes in HISTORY_SETS.items():
        model = (
            fit_least_squares(
                train.select([*FEATURES, *_history_columns(codes), LABEL])
            )
            if train.n
            else None
        )
        results.append(
            (
                name,
                train.n,
                test.n,
                *(
                    model.rmse(moments) if moments.n else None
                    for moments in (train, test)
                ),
            )
        )
    schema = "feature_set string, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    return create_small_dataframe(spark, results, schema)


@job
def train_with_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much historical carrier and airport residual delays improve the linear model on later flights."""
    return compare_delay_histories(read_table(spark, data_dir, "flights"))
