"""Shared helpers for document tables: reading, row keys and filtering."""

import os
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.operators.joins import lookup
from latebird.session import apply_defaults
from latebird.sources.storage import materialize

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``conversations`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def null_as_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text. It identifies rows even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    ).alias("row_key")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if no statistics are available."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across cores; return larger inputs unchanged.

    Also sets the session's Arrow batch size for Python workers to 16 MB, unless it is already configured.
    """
    apply_defaults(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": 16 << 20}
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size vocabulary or model with its classes, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents using ``keep_flags``, which holds a ``row_key`` and a ``kept`` flag for each document row.

    All columns are preserved, and rows with the same id and text are deduplicated. Only dropped or duplicate keys
    are joined, so unique rows that are kept may be omitted from ``keep_flags``.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    filtered_df = lookup(
        keyed_df, dropped_or_duplicate_keys.select("row_key"), ["row_key"], "left_anti"
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept").select("row_key")
    if not duplicate_keys.isEmpty():
        filtered_df = filtered_df.union(
            lookup(keyed_df, duplicate_keys, ["row_key"], "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return filtered_df.select("row.*")
