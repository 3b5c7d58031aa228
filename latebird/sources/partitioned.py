"""Incremental updates to partitioned Parquet tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.operators.ordering import latest_per_key
from latebird.sources.storage import cached, exists, read_text, write_table, write_text
from latebird.sources.tables import read_if_written, create_small_dataframe

BATCHES_PER_COMPACTION = 200


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by day or month.

    ``partition`` names a non-null integer column that must be last in ``schema``. Its values are calendar
    periods, so cardinality is low enough to collect them to the driver.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def rows(self) -> DataFrame:
        """Read the whole table without its partition column."""
        return read_if_written(self.spark, self.path, self.schema).drop(self.partition)

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        partition_paths = (
            f"{self.path}/{self.partition}={period}" for period in periods
        )
        existing_paths = [path for path in partition_paths if exists(self.spark, path)]
        if not existing_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )

    def periods_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values in ``rows``."""
        return [
            period for (period,) in rows.select(self.partition).distinct().collect()
        ]

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        Partition overwrite is not atomic, so the new rows are written to a staging folder first. If a run
        is interrupted while publishing, the next merge republishes the staged rows before reading the table.
        """
        if (
            exists(self.spark, self._state)
            and read_text(self.spark, self._state) == "pending"
        ):
            self._publish()
        with cached(changes_df):
            periods = self.periods_of(changes_df)
            if not periods:
                return
            merge_fn(self.read(periods), changes_df).write.mode("overwrite").parquet(
                self._staged
            )
        write_text(self.spark, self._state, "pending")
        self._publish()

    def upsert(self, changes_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by ``key``, which must be unique and non-null in both the table and ``changes_df``."""

        def merge_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.join(incoming_df, list(key), "left_anti").unionByName(
                incoming_df
            )

        self.merge(changes_df, merge_by_key)

    @property
    def _staged(self) -> str:
        return f"{self.path}.staging/rows"

    @property
    def _state(self) -> str:
        return f"{self.path}.staging/state"

    def _publish(self) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        replace_partitions(staged_df, self.path, self.partition)
        write_text(self.spark, self._state, "published")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for streaming upserts, where each micro-batch writes only its own rows.

    Recent batches are stored next to ``base`` in a ring buffer of folders, and reads return the latest row per key.
    The batch that fills the last slot compacts the buffer into the base table before any slot is reused.
    """

    base: PartitionedTable
    key: Sequence[str]
    ring_size: int = BATCHES_PER_COMPACTION

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key. Batch IDs must be consecutive from 0; the last batch may be replayed."""
        slot = batch_id % self.ring_size
        write_table(
            changes_df.withColumn("_batch", F.lit(batch_id).cast("long")).hint(
                "rebalance"
            ),
            self._slot(slot),
        )
        if slot == self.ring_size - 1:
            self.base.upsert(self._recent(), self.key)

    def rows(self) -> DataFrame:
        """Read the whole table without its partition column."""
        base_df = self.base.rows()
        recent_df = self._recent().drop(self.base.partition)
        return (
            base_df.join(recent_df, list(self.key), "left_anti")
            .unionByName(recent_df)
            .select(base_df.columns)
        )

    def _slot(self, number: int) -> str:
        return f"{self.base.path}.recent/slot={number}"

    def _recent(self) -> DataFrame:
        batches_df = read_if_written(
            self.base.spark,
            f"{self.base.path}.recent",
            f"{self.base.schema}, _batch bigint",
        )
        return latest_per_key(batches_df.drop("slot"), self.key, ["_batch"]).drop(
            "_batch"
        )
