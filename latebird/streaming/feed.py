"""Helpers for reading streams, deduplicating messages and running checkpointed queries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latebird.session import apply_defaults, local_defaults
from latebird.sources.partitioned import KeyedTable
from latebird.sources.tables import SCHEMAS

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 << 30

# State is never evicted, so store it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a Parquet file stream using its declared schema."""
    # Use a glob so the path can be either a single file or a directory.
    glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(glob)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so a burst of redeliveries would skew the shuffle towards
    one task. Each Arrow batch is therefore deduplicated locally first. Select the required columns before calling.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query, using the RocksDB state store unless the session configures another."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    applied_settings = apply_defaults(spark, _STATE_SETTINGS | local_defaults(spark))
    try:
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        # Safe to unset: the query copies the session config when it starts.
        for key in applied_settings:
            spark.conf.unset(key)


def start_appends(stream: DataFrame, path: str, every: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink provides exactly-once output."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(stream.sparkSession, writer, f"{path}.checkpoint", every)


def start_upserts(
    aggregates: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a table. Replaying a batch is idempotent."""
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(
        aggregates.sparkSession, writer, f"{table.base.path}.checkpoint", every
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
