"""Streaming ingestion of delivered files and the report feed into flight tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latebird.catalog import job
from latebird.functions.clock import make_calendar_date, to_date_key
from latebird.operators.ordering import latest_per_key
from latebird.plans.history import (
    REPORT_ORDER_COLUMNS,
    has_complete_flight_key,
    quarantine_incomplete_keys,
)
from latebird.plans.preparation import cast_records
from latebird.plans.processing import (
    IS_COMPLETED,
    PROCESSED_SCHEMA,
    RECORD_KEY,
    select_completed_records,
    with_model_inputs,
)
from latebird.record import COLUMNS, FLIGHT_KEY, typed_schema
from latebird.sources.deliveries import (
    parse_flight_records,
    list_skipped_files,
    extract_text_blocks,
    watch_delivery_folder,
)
from latebird.sources.partitioned import KeyedTable, PartitionedTable
from latebird.sources.storage import cached, resolve_output_folder, write_table
from latebird.sources.tables import read_if_written
from latebird.streaming.feed import (
    await_queries,
    deduplicate_stream,
    start,
    start_appends,
    start_upserts,
    stream_table,
)

_STATE_COLUMNS = ("depdelay", "taxiout", "arrdelay", "cancelled")


def _store_files(files: DataFrame, folder: str, batch_id: int) -> None:
    # Idempotent: a batch replayed after a restart overwrites its own partitions.
    with cached(extract_text_blocks(files)) as blocks:
        write_table(
            cast_records(parse_flight_records(blocks)),
            f"{folder}/flights/batch={batch_id}",
        )
        rejected_files = blocks.filter("refusal IS NOT NULL").select(
            "file_name", "refusal"
        )
        write_table(
            rejected_files.hint("rebalance"), f"{folder}/refused/batch={batch_id}"
        )


def start_file_ingest(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append typed rows from incoming files to ``folder/flights`` and record rejected files in ``folder/refused``."""
    writer = files.writeStream.foreachBatch(
        lambda batch, batch_id: _store_files(batch, folder, batch_id)
    )
    return start(files.sparkSession, writer, f"{folder}/flights.checkpoint", every)


def start_folder_ingest(
    spark: SparkSession, input_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a directory like :func:`start_file_ingest`. Each batch also records empty and hidden files as batch -1."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        _store_files(batch, folder, batch_id)
        _store_files(list_skipped_files(spark, input_dir), folder, -1)

    writer = watch_delivery_folder(spark, input_dir).writeStream.foreachBatch(
        ingest_batch
    )
    return start(spark, writer, f"{folder}/flights.checkpoint", every)


@job
def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each newly delivered file to the typed table exactly once and return per-file statistics."""
    folder = resolve_output_folder(spark, output)
    await_queries(
        start_file_ingest(stream_table(spark, data_dir, "flight_files"), folder, every)
    )
    flights = read_if_written(
        spark, f"{folder}/flights", f"file_name string, {typed_schema(COLUMNS)}"
    )
    return flights.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"count_if({IS_COMPLETED}) AS n_usable"),
        F.expr(f"sum(arrdelay) FILTER (WHERE {IS_COMPLETED}) AS sum_arrdelay"),
    )


def start_processing(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate closed-flight records, prepare them for training and append them to ``folder/processed``."""
    records = deduplicate_stream(
        select_completed_records(reports.filter("stage = 'closed'")), RECORD_KEY
    )
    return start_appends(
        with_model_inputs(records).drop(RECORD_KEY), f"{folder}/processed", every
    )


@job
def stream_process_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the models' training table up to date by cleaning and deduplicating closed flights as they arrive."""
    folder = resolve_output_folder(spark, output)
    await_queries(
        start_processing(stream_table(spark, data_dir, "flight_reports"), folder, every)
    )
    return read_if_written(spark, f"{folder}/processed", PROCESSED_SCHEMA)


def current_flights_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each flight's latest state, partitioned by flight day (0 for invalid dates)."""
    schema = (
        f"{typed_schema(FLIGHT_KEY)}, report_id bigint, reported_at timestamp_ntz, stage string, "
        f"{typed_schema(_STATE_COLUMNS)}, n_reports bigint, flight_day int"
    )
    return KeyedTable(
        PartitionedTable(spark, f"{folder}/current", schema, "flight_day"), FLIGHT_KEY
    )


def start_current_flights(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each flight's latest report and report count into :func:`current_flights_table`."""
    table = current_flights_table(reports.sparkSession, folder)
    valid_reports = cast_records(reports.filter(has_complete_flight_key())).select(
        *FLIGHT_KEY, *REPORT_ORDER_COLUMNS, "stage", *_STATE_COLUMNS
    )
    latest = latest_per_key(
        deduplicate_stream(valid_reports, "report_id"),
        FLIGHT_KEY,
        REPORT_ORDER_COLUMNS,
        F.count("*").alias("n_reports"),
    )
    flight_day = F.coalesce(to_date_key(make_calendar_date()), F.lit(0))
    return start_upserts(latest.withColumn("flight_day", flight_day), table, every)


def start_quarantine(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write reports with an incomplete flight key to ``folder/quarantine``."""
    writer = reports.writeStream.foreachBatch(
        lambda batch, _: quarantine_incomplete_keys(batch, folder)
    )
    return start(reports.sparkSession, writer, f"{folder}/quarantine.checkpoint", every)


@job
def stream_current_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each flight's latest state from departure, closing and correction reports arriving in any order."""
    folder = resolve_output_folder(spark, output)
    reports = stream_table(spark, data_dir, "flight_reports")
    await_queries(
        start_current_flights(reports, folder, every),
        start_quarantine(reports, folder, every),
    )
    return current_flights_table(spark, folder).rows()
