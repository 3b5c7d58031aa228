"""Data quality checks for missing and invalid values in the flight records, run before any data is dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null, exceeds_percent
from latebird.functions.clock import DATE_PARTS, make_calendar_date, is_valid_hhmm
from latebird.operators.cleaning import (
    find_sparse_rows,
    null_counts,
    find_sparse_columns,
)
from latebird.operators.profiling import (
    aggregate_columns,
    profile_integer_parsing,
    with_placeholder_rows,
)
from latebird.plans.preparation import TIMESTAMPS, completed_flights, cast_records
from latebird.plans.processing import IS_COMPLETED
from latebird.record import (
    FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
    PERMITTED_COLUMNS,
    ANALYSIS_NULL_THRESHOLD_PCT,
    TRAINING_NULL_THRESHOLD_PCT,
)
from latebird.session import run_concurrently
from latebird.sources.storage import resolve_output_folder, write_table
from latebird.sources.tables import HISTORY_TABLES, read_all_years, read_table


@job
def missing_value_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column: in total, in cancelled flights, and remaining after cleaning."""
    flights = cast_records(read_table(spark, data_dir, "flights"))
    outcome = F.expr(
        f"CASE WHEN cancelled = 1 THEN 'cancelled' WHEN {IS_COMPLETED} THEN 'completed' END"
    )
    outcome_counts = aggregate_columns(
        flights,
        PERMITTED_COLUMNS,
        [outcome.alias("outcome")],
        n="count(*)",
        known="count({})",
    )
    totals = (
        with_placeholder_rows(outcome_counts, "column_name", PERMITTED_COLUMNS)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("coalesce(sum(n - known), 0) AS null_count"),
            F.expr("sum(if(outcome = 'cancelled', n - known, 0)) AS cancelled_nulls"),
            F.expr("sum(if(outcome = 'completed', n - known, 0)) AS remaining_nulls"),
        )
    )
    return totals.select(
        "column_name",
        "null_count",
        (F.col("null_count") > 0).alias("has_null"),
        F.try_divide("null_count", "n_rows").alias("null_share"),
        exceeds_percent(
            F.col("null_count"), F.col("n_rows"), ANALYSIS_NULL_THRESHOLD_PCT
        ).alias("is_sparse"),
        "cancelled_nulls",
        F.try_divide("cancelled_nulls", "null_count").alias("cancelled_share"),
        "remaining_nulls",
    )


@job
def unreadable_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in each numeric column that an integer cast would silently turn into nulls."""
    return profile_integer_parsing(
        read_table(spark, data_dir, "flights"), NUMERIC_COLUMNS
    )


@job
def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the old flights without sparse columns, at 80% and 90% null thresholds, and report which are dropped."""
    output_dir = resolve_output_folder(spark, output)
    thresholds = [TRAINING_NULL_THRESHOLD_PCT, ANALYSIS_NULL_THRESHOLD_PCT]
    flights = cast_records(read_table(spark, data_dir, "old_flights")).select(
        *PERMITTED_COLUMNS
    )
    counts = write_table(
        null_counts(flights, PERMITTED_COLUMNS), f"{output_dir}/null_counts"
    )

    def write_dense_columns(threshold_pct: int) -> None:
        dense_df = flights.drop(*find_sparse_columns(counts, threshold_pct))
        # Parquet does not support an empty schema; in that case the report shows every column as dropped.
        if dense_df.columns:
            write_table(dense_df, f"{output_dir}/threshold_{threshold_pct}")

    run_concurrently(
        spark,
        [partial(write_dense_columns, threshold_pct) for threshold_pct in thresholds],
    )
    return counts.select(
        F.explode(F.lit(thresholds)).alias("threshold_percent"), "*"
    ).select(
        "threshold_percent",
        "column_name",
        "null_count",
        "null_share",
        exceeds_percent(
            F.col("null_count"), F.col("n_rows"), F.col("threshold_percent")
        ).alias("dropped"),
    )


@job
def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in which more than 90% of the permitted columns are null."""
    flights = cast_records(read_table(spark, data_dir, "flights"))
    return find_sparse_rows(
        flights.select(*PERMITTED_COLUMNS), ANALYSIS_NULL_THRESHOLD_PCT
    )


@job
def cancelled_flight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no cancelled flight has an arrival delay, which is the assumption behind dropping them."""
    recent_counts, old_counts = (
        cast_records(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS source",
            "count(*) AS n_rows",
            "count_if(cancelled = 1) AS n_cancelled",
            "count_if(cancelled = 0) AS n_not_cancelled",
            "count(*) - count_if(cancelled IN (0, 1)) AS n_unknown",
            "count_if(cancelled = 1 AND arrdelay IS NOT NULL) AS cancelled_with_delay",
            "count_if(cancelled = 0 AND arrdelay IS NULL) AS not_cancelled_without_delay",
        )
        for name in HISTORY_TABLES
    )
    return recent_counts.unionByName(old_counts).withColumn(
        "assumption_holds", F.col("cancelled_with_delay") == 0
    )


@job
def timestamp_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departure timestamp conversions by outcome: missing value, invalid date, 2400, invalid time or ok."""
    outcome = (
        F.when(~all_not_null([*DATE_PARTS, "clock"]), "missing_value")
        .when(F.isnull("date"), "bad_date")
        .when(F.col("clock") == 2400, "midnight_2400")
        .when(~is_valid_hhmm("clock"), "bad_clock")
        .otherwise("ok")
    )
    return (
        completed_flights(spark, data_dir)
        .withColumn("date", make_calendar_date())
        .unpivot(
            [*DATE_PARTS, "date"], list(TIMESTAMPS.values()), "clock_column", "clock"
        )
        .groupBy("clock_column", outcome.alias("outcome"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("clock_column")),
        )
    )


@job
def yearly_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly drift in the label and features, to show which years are suitable for training."""
    flights = cast_records(read_all_years(spark, data_dir)).filter(
        "cancelled = 0 AND year IS NOT NULL"
    )
    yearly_stats = aggregate_columns(
        flights,
        [LABEL, *FEATURES],
        by=["year"],
        n_rows="count(*)",
        nulls="count(*) - count({})",
        mean="avg({})",
        stddev="stddev_samp({})",
    )
    return yearly_stats.select(
        "year",
        "column_name",
        "n_rows",
        (F.col("nulls") / F.col("n_rows")).alias("null_share"),
        exceeds_percent(
            F.col("nulls"), F.col("n_rows"), TRAINING_NULL_THRESHOLD_PCT
        ).alias("too_sparse"),
        "mean",
        "stddev",
        (
            F.col("mean")
            - F.lag("mean").over(Window.partitionBy("column_name").orderBy("year"))
        ).alias("mean_change"),
    )
