"""Ingest delivery folders of CSV files that have their own headers and may be compressed or corrupt.

Spark's CSV reader applies one header to all files, returns partial data from corrupt files and has no line
numbers, so a delivery is loaded as a ``(file_name, content)`` table instead. Files are split into blocks of lines,
which are distributed across the cluster regardless of individual file size and parsed in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from latebird.errors import RefusedInput
from latebird.functions.cells import empty_as_null, sql_text
from latebird.functions.csv_text import parse_csv_line, is_bzip2_name, is_csv_name
from latebird.record import COLUMNS
from latebird.session import shuffle_partitions
from latebird.sources.storage import exists, file_sizes
from latebird.sources.tables import create_small_dataframe
from latebird.sources.unpack import BLOCK_SCHEMA, unpack_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _binary_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    return files_df.selectExpr("substring_index(path, '/', -1) AS file_name", "content")


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that Spark's reader skips: empty files and ``_``-prefixed files, whose content is not loaded.

    Dotfiles are in-progress uploads or checksums and are not part of the delivery.
    """
    files_df = _binary_files(spark.read, folder)
    uris = Column(
        spark._jvm.org.apache.spark.sql.functions.lit(files_df._jdf.inputFiles())
    )
    uris_df = spark.range(1, numPartitions=1).select(F.explode(uris).alias("uri"))
    names_df = uris_df.selectExpr(
        "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS file_name"
    )
    empty_files_df = names_df.join(files_df, "file_name", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    hidden_files = [
        (name, None if size else b"")
        for name, size in file_sizes(spark, f"{folder}/_*").items()
    ]
    return empty_files_df.unionByName(
        create_small_dataframe(spark, hidden_files, "file_name string, content binary")
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``(file_name, content)`` rows. Each file is limited to 2 GB on disk."""
    if not exists(spark, folder):
        raise RefusedInput("no_such_folder", folder)
    return _binary_files(spark.read, folder).unionByName(
        list_skipped_files(spark, folder)
    )


def watch_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive in a folder, excluding those reported by :func:`list_skipped_files`."""
    return _binary_files(spark.readStream, folder)


def precheck_rejection_reason() -> Column:
    """Return the reason to reject a file before unpacking: ``not_csv``, ``empty_file``, ``hidden_name`` or null."""
    return (
        F.when(~is_csv_name(F.col("file_name")), "not_csv")
        .when(F.length("content") == 0, "empty_file")
        .when(F.isnull("content") & F.col("file_name").startswith("_"), "hidden_name")
    )


def extract_text_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file into one or more text blocks, with its lowercased ``header`` and any ``refusal`` reason."""
    rejection_reason = precheck_rejection_reason()
    return (
        files_df.select(
            "file_name",
            rejection_reason.alias("refusal"),
            is_bzip2_name(F.col("file_name")).alias("compressed"),
            F.when(rejection_reason.isNull(), F.col("content")).alias("content"),
        )
        .mapInArrow(unpack_files, BLOCK_SCHEMA)
        # An explicit partition count stops AQE from coalescing by size; even small blocks are expensive to parse.
        .repartition(
            shuffle_partitions(files_df.sparkSession), "file_name", "first_line"
        )
        .withColumn("header", parse_csv_line(F.lower("header")))
    )


def parse_lines(
    blocks_df: DataFrame, columns: Sequence[str] = COLUMNS, keep_blank: bool = False
) -> DataFrame:
    """Return one row per data line with its file, line number, raw text, field count and ``columns`` as strings.

    Empty fields, missing trailing fields and the file's ``absent_columns`` are null. With
    ``keep_blank``, every file produces at least one row, even if it was rejected.
    """
    names_expr = f"array({', '.join(map(sql_text, columns))})"
    lines_df = blocks_df.selectExpr(
        "*",
        "size(header) AS n_header_fields",
        f"array_join(array_except({names_expr}, header), ',') AS absent_columns",
        f"transform({names_expr}, name -> int(array_position(header, name)) - 1) AS places",
    ).select("*", F.posexplode(F.split("text", "\n")).alias("offset", "line"))
    if not keep_blank:
        lines_df = lines_df.filter("line != ''")

    def build_record(fields: Column) -> Column:
        values = (
            F.get(fields, F.col("places")[i]).alias(name)
            for i, name in enumerate(columns)
        )
        return F.struct(F.size(fields).alias("n_fields"), *values)

    # A generator parses each line once. With a projection, downstream filters would re-parse it for every field.
    parsed_fields = F.inline(
        F.transform(F.array(parse_csv_line(F.col("line"))), build_record)
    )
    line_number = F.expr("first_line + offset AS line_number")
    parsed_df = lines_df.select(
        "file_name",
        "refusal",
        "absent_columns",
        "n_header_fields",
        line_number,
        "line",
        parsed_fields,
    )
    return parsed_df.withColumns({name: empty_as_null(name) for name in columns})


def parse_flight_records(blocks_df: DataFrame) -> DataFrame:
    """Return one row per data line with ``file_name`` and the 29 flight columns as strings."""
    return parse_lines(blocks_df).select("file_name", *COLUMNS)


def count_files_with_records(blocks_df: DataFrame) -> int:
    """Count the files with at least one data line, without parsing the lines."""
    return (
        blocks_df.filter(F.col("text").rlike(r"[^\n]"))
        .select("file_name")
        .distinct()
        .count()
    )
