"""Read and write plain or bzip2 CSV files with headers using Spark's built-in CSV data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latebird.errors import RefusedInput
from latebird.functions.cells import quoted
from latebird.functions.csv_text import BZIP2_EXTENSION, CSV_EXTENSION
from latebird.record import COLUMNS
from latebird.sources.storage import exists, size_in_bytes

# Quotes are escaped by doubling. Setting both escape options to the quote keeps backslash and NUL literal.
_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 2_000_000


def validate_csv_path(spark: SparkSession, path: str) -> None:
    """Raise ``RefusedInput`` if the path is missing, lacks a CSV extension or is empty, checked in that order."""
    if not path or not exists(spark, path):
        raise RefusedInput("no_such_file", path)
    if not path.rstrip("/").lower().endswith((CSV_EXTENSION, BZIP2_EXTENSION)):
        raise RefusedInput("not_csv", path)
    if size_in_bytes(spark, path) == 0:
        raise RefusedInput("empty_file", path)


def read_header_names(spark: SparkSession, path: str) -> set[str]:
    """Return the lowercased column names from a CSV header."""
    return {name.lower() for name in spark.read.options(**_DIALECT).csv(path).columns}


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    required: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings from a CSV file or a folder of files with the same header.

    Header matching is case-insensitive. A missing column is null, or raises an error if ``required``;
    ``NA`` remains a string. Plain and bzip2 files of any size are splittable, except with ``multiline``,
    which lets quoted values span lines. For files with differing headers see ``sources.deliveries``.
    """
    raw_df = spark.read.options(
        **_DIALECT, multiLine=multiline, enforceSchema=False
    ).csv(path)
    source_columns = {name.lower(): quoted(name) for name in raw_df.columns}
    missing_columns = [name for name in required if name.lower() not in source_columns]
    if missing_columns:
        raise RefusedInput(
            "missing_columns", f"{path} lacks {', '.join(missing_columns)}"
        )
    return raw_df.selectExpr(
        *(
            f"{source_columns.get(name.lower(), 'string(NULL)')} AS {quoted(name)}"
            for name in columns
        )
    )


def write_csv(
    df: DataFrame, path: str, bzip2: bool = False, **format_options: str
) -> None:
    """Overwrite ``path`` with CSV files that include headers. Lossless except that empty strings become null.

    ``format_options`` are extra options for Spark's writer, such as ``timestampNTZFormat``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if bzip2 and df.rdd.getNumPartitions() < n_cores:
        # Compression costs far more than a shuffle, so repartition small inputs to use all cores.
        df = df.repartition(n_cores)
    df.write.mode("overwrite").options(
        **_DIALECT,
        **format_options,
        lineSep="\n",
        compression="bzip2" if bzip2 else "none",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any header or value that does not match the schema."""
    options = {
        **_DIALECT,
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    # A glob lists part files in numeric order, which keeps seeded sampling reproducible.
    return spark.read.schema(schema).options(**options).csv(f"{path}/part-*")
