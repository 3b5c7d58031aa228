"""Helpers for Hadoop-compatible file systems and the cluster's shared working folder."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latebird.session import is_local

log = logging.getLogger(__name__)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_SMALL_FILE_BYTES = 16 << 20

# Folders created by this process, the only ones it is allowed to delete.
_owned_folders: set[str] = set()

_scratch_in_scope: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_in_scope"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return immediate subfolder names, or an empty list if the path is missing. Intended for small listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return sizes by file name for a glob with few matches. Unlike Spark's readers, this includes hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    entries = fs.globStatus(hadoop_path) or []
    return {
        entry.getPath().getName(): entry.getLen() for entry in entries if entry.isFile()
    }


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(path)
    _owned_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by :func:`create_folder` in this process. Any other path raises ``KeyError``."""
    _owned_folders.remove(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file. The path must not already exist."""
    write_text(spark, f"{path}.partial", text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".partial"), hadoop_path):
        raise OSError(f"Could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="latebird-"))
    return sc.getCheckpointDir()


def _unique_path(spark: SparkSession, label: str) -> str:
    return f"{shared_folder(spark)}/latebird/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique output path under the shared folder."""
    folder = output or _unique_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, deleted when its :func:`scratch_scope` or the app exits."""
    folder = create_folder(spark, _unique_path(spark, "scratch"))
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _scratch_in_scope.get([]).append((spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch tables created in a block or decorated function. Its result must not depend on them."""
    scratch_folders = []
    token = _scratch_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for spark, folder in scratch_folders:
            remove_owned_folder(spark, folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition small inputs to avoid writing many small files when AQE partition coalescing is disabled."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return df
    n_cores = spark.sparkContext.defaultParallelism
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return df.repartition(n_cores) if n_bytes < n_cores * _SMALL_FILE_BYTES else df


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back, so it is computed once and survives executor loss."""
    return write_table(
        _limit_output_files(df), f"{create_scratch_folder(df.sparkSession)}/rows"
    )


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``steps`` and delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        return write_table(_limit_output_files(steps()), path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
