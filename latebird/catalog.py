"""Registry of jobs that the CLI can run by name on a directory of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir)`` function under its own name and return it unchanged."""
    JOBS[function.__name__] = function
    return function
