"""Helpers for creating a Spark session and sharing it between threads."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str | int]) -> list[str]:
    """Apply defaults for config keys that the user has not set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def local_defaults(spark: SparkSession) -> dict[str, int]:
    """Return local-mode defaults that split small inputs into one partition per core; empty on a cluster."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 256 << 10,
    }


def get_session() -> SparkSession:
    """The application's session. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""
    spark = SparkSession.builder.appName("latebird").getOrCreate()
    apply_defaults(spark, local_defaults(spark))
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
