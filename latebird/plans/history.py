"""Long-term storage of flight records: a compressed archive, a table partitioned by month, and correction upserts."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import missing_as_null, parse_integer
from latebird.functions.clock import make_month_key, to_month_key
from latebird.operators.joins import lookup
from latebird.operators.ordering import latest_per_key
from latebird.plans.preparation import cast_records
from latebird.record import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    FLIGHT_KEY,
    RAW_SCHEMA,
    typed_schema,
)
from latebird.session import run_concurrently
from latebird.sources.csv_files import read_written_csv, write_csv
from latebird.sources.partitioned import PartitionedTable, replace_partitions
from latebird.sources.storage import (
    exists,
    materialize,
    resolve_output_folder,
    write_table,
    write_text,
)
from latebird.sources.tables import SCHEMAS, read_all_years, read_if_written, read_table

# The latest report for a flight takes precedence, with ties broken by the highest report ID.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")

HISTORY_SCHEMA = f"{typed_schema(COLUMNS)}, reported_at timestamp_ntz, report_id bigint, flight_month int"


def archive_records(raw: DataFrame, folder: str) -> DataFrame:
    """Write raw records as ``folder/flights.csv.bz2``, replacing an earlier archive; return them as read back."""
    path = f"{folder}/flights.csv.bz2"
    write_csv(raw.select(*COLUMNS), path, bzip2=True)
    return read_written_csv(raw.sparkSession, path, RAW_SCHEMA)


@job
def archive_as_bzip2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw flights as bzip2 CSV usable as training input, and read the archive back."""
    return archive_records(
        read_table(spark, data_dir, "flights"), resolve_output_folder(spark, output)
    )


def overwrite_monthly_partitions(
    raw: DataFrame, folder: str, load_name: str
) -> DataFrame:
    """Write typed records to ``folder/flights``, partitioned by year and month, and return the full table.

    Only the partitions present in ``raw`` are overwritten. Records without a valid year and month are written
    unchanged to ``folder/rejected``, overwriting only the partition for ``load_name``.
    """
    spark = raw.sparkSession
    table_path = f"{folder}/flights"
    has_valid_month = make_month_key(
        parse_integer("year"), parse_integer("month")
    ).isNotNull()
    run_concurrently(
        spark,
        [
            lambda: replace_partitions(
                cast_records(raw.filter(has_valid_month)), table_path, "year", "month"
            ),
            lambda: write_table(
                raw.filter(~has_valid_month), f"{folder}/rejected/load={load_name}"
            ),
        ],
    )
    return read_if_written(spark, table_path, typed_schema(COLUMNS)).select(*COLUMNS)


@job
def write_monthly_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert all years into one typed Parquet table partitioned by month, and return monthly totals."""
    stored = overwrite_monthly_partitions(
        read_all_years(spark, data_dir),
        resolve_output_folder(spark, output),
        "all_years",
    )
    return stored.groupBy("year", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count("arrdelay").alias("n_known"),
        F.sum("arrdelay").alias("sum_arrdelay"),
    )


def has_complete_flight_key() -> Column:
    """Return a predicate that is true when every flight key column of a raw record is non-null after parsing."""
    return reduce(
        and_,
        (
            F.isnotnull(
                missing_as_null(name)
                if name in CATEGORICAL_COLUMNS
                else parse_integer(name)
            )
            for name in FLIGHT_KEY
        ),
    )


def _flight_month() -> Column:
    return F.coalesce(make_month_key(F.col("year"), F.col("month")), F.lit(0)).alias(
        "flight_month"
    )


def history_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the typed history table, partitioned by month (0 if invalid). Upserted rows keep their report ID."""
    return PartitionedTable(spark, f"{folder}/history", HISTORY_SCHEMA, "flight_month")


def quarantine_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of deduplicated raw reports with an incomplete flight key, partitioned by report month."""
    schema = f"{SCHEMAS['flight_reports']}, report_month int"
    return PartitionedTable(spark, f"{folder}/quarantine", schema, "report_month")


def initialize_history(raw: DataFrame, folder: str) -> None:
    """Load raw records into the history table that reports are merged into. A no-op after the first success."""
    spark = raw.sparkSession
    marker_path = f"{folder}/history.started"
    if exists(spark, marker_path):
        return
    history = history_table(spark, folder)
    null_report_cols = [
        F.expr("CAST(NULL AS TIMESTAMP_NTZ) AS reported_at"),
        F.expr("bigint(NULL) AS report_id"),
    ]
    initial_df = cast_records(raw).select(*COLUMNS, *null_report_cols, _flight_month())
    replace_partitions(initial_df, history.path, history.partition)
    write_text(spark, marker_path, "")


def _apply_reports(stored: DataFrame, reports: DataFrame) -> DataFrame:
    # Deduplicate together with previously merged reports, so the result is independent of how reports are batched.
    candidates = stored.filter("report_id IS NOT NULL").unionByName(reports)
    latest_reports = materialize(
        latest_per_key(candidates, FLIGHT_KEY, REPORT_ORDER_COLUMNS)
    )
    unmatched = lookup(
        stored.filter("report_id IS NULL"),
        latest_reports.select(*FLIGHT_KEY),
        FLIGHT_KEY,
        "left_anti",
    )
    return unmatched.unionByName(latest_reports).select(*stored.columns)


def quarantine_incomplete_keys(reports: DataFrame, folder: str) -> None:
    """Upsert the reports with an incomplete flight key into :func:`quarantine_table`."""
    table = quarantine_table(reports.sparkSession, folder)
    invalid_reports = reports.filter(~has_complete_flight_key()).distinct()
    table.upsert(
        invalid_reports.withColumn(table.partition, to_month_key(F.col("reported_at"))),
        ["report_id"],
    )


def merge_reports(reports: DataFrame, folder: str) -> None:
    """Upsert each flight's latest report into the history table, rewriting only the affected monthly partitions.

    The merge is idempotent: rerunning it with the same reports gives the same tables, even after a partial failure.
    """
    history = history_table(reports.sparkSession, folder)
    valid_reports = cast_records(reports.filter(has_complete_flight_key())).select(
        *COLUMNS, *REPORT_ORDER_COLUMNS, _flight_month()
    )
    tasks = [
        lambda: history.merge(valid_reports, _apply_reports),
        lambda: quarantine_incomplete_keys(reports, folder),
    ]
    run_concurrently(reports.sparkSession, tasks)


@job
def merge_reports_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports into the history table, so that it holds each flight's latest record."""
    folder = resolve_output_folder(spark, output)
    initialize_history(read_table(spark, data_dir, "flights"), folder)
    merge_reports(read_table(spark, data_dir, "flight_reports"), folder)
    merged = history_table(spark, folder).rows()
    return merged.select(
        *FLIGHT_KEY,
        "deptime",
        "depdelay",
        "taxiout",
        "arrdelay",
        "cancelled",
        "report_id",
    )
