"""Streaming metrics for the report feed: delays by carrier and day, and missing values in sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latebird.catalog import job
from latebird.functions.cells import exceeds_percent
from latebird.functions.clock import to_month_key
from latebird.operators.group_stats import standard_error
from latebird.operators.profiling import aggregate_columns
from latebird.plans.delays import with_residual_delay
from latebird.plans.preparation import cast_records
from latebird.record import FEATURES, LABEL, TRAINING_NULL_THRESHOLD_PCT
from latebird.sources.partitioned import KeyedTable, PartitionedTable
from latebird.sources.storage import resolve_output_folder
from latebird.streaming.feed import (
    await_queries,
    deduplicate_stream,
    start_upserts,
    stream_table,
)

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"


def _closed_flight_reports(reports: DataFrame) -> DataFrame:
    return cast_records(reports).filter("stage = 'closed' AND cancelled = 0")


def daily_delays_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of arrival delay statistics by report date and carrier."""
    schema = (
        "report_date date, uniquecarrier string, n bigint, mean double, stddev double, std_error double, "
        "mean_resdelay double, report_month int"
    )
    base = PartitionedTable(spark, f"{folder}/daily_delays", schema, "report_month")
    return KeyedTable(base, ["report_date", "uniquecarrier"])


def start_daily_delays(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate closed-flight reports and upsert the results into :func:`daily_delays_table`."""
    table = daily_delays_table(reports.sparkSession, folder)
    arrivals = (
        with_residual_delay(_closed_flight_reports(reports))
        .filter("arrdelay IS NOT NULL AND uniquecarrier IS NOT NULL")
        .selectExpr(
            "report_id",
            "date(reported_at) AS report_date",
            "uniquecarrier",
            LABEL,
            "resdelay",
        )
    )
    daily_stats = (
        deduplicate_stream(arrivals, "report_id")
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("n"),
            F.avg(LABEL).alias("mean"),
            F.stddev_samp(LABEL).alias("stddev"),
            standard_error(LABEL).alias("std_error"),
            F.avg("resdelay").alias("mean_resdelay"),
        )
    )
    return start_upserts(
        daily_stats.withColumn("report_month", to_month_key(F.col("report_date"))),
        table,
        every,
    )


@job
def stream_delay_by_carrier_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each carrier's daily mean arrival delay, with its standard error, from the live feed."""
    folder = resolve_output_folder(spark, output)
    await_queries(
        start_daily_delays(
            stream_table(spark, data_dir, "flight_reports"), folder, every
        )
    )
    return daily_delays_table(spark, folder).rows()


def missing_values_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of null counts by ``received_at`` window and model column."""
    schema = (
        "window_start timestamp_ntz, column_name string, n_reports bigint, null_count bigint, "
        "null_share double, too_sparse boolean, window_month int"
    )
    base = PartitionedTable(spark, f"{folder}/missing_values", schema, "window_month")
    return KeyedTable(base, ["window_start", "column_name"])


def start_missing_values(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count nulls in closed-flight reports and upsert the results into :func:`missing_values_table`."""
    table = missing_values_table(reports.sparkSession, folder)
    model_columns = [LABEL, *FEATURES]
    counts = aggregate_columns(
        deduplicate_stream(
            _closed_flight_reports(reports).select(
                "report_id", "received_at", *model_columns
            ),
            "report_id",
        ),
        model_columns,
        by=[F.window("received_at", WINDOW_LENGTH, WINDOW_STEP)],
        n_reports="count(*)",
        null_count="count(*) - count({})",
    )
    metrics = counts.withColumns(
        {
            "window_start": F.col("window.start"),
            "null_share": F.col("null_count") / F.col("n_reports"),
            "too_sparse": exceeds_percent(
                F.col("null_count"), F.col("n_reports"), TRAINING_NULL_THRESHOLD_PCT
            ),
            "window_month": to_month_key(F.col("window.start")),
        }
    )
    return start_upserts(metrics.drop("window"), table, every)


@job
def stream_missing_value_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag model columns with a high null rate in the live feed, using 24-hour windows sliding every 6 hours."""
    folder = resolve_output_folder(spark, output)
    await_queries(
        start_missing_values(
            stream_table(spark, data_dir, "flight_reports"), folder, every
        )
    )
    return missing_values_table(spark, folder).rows()
