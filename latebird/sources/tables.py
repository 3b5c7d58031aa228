"""Input tables, each stored in the data folder as a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latebird.record import LABEL, PERMITTED_COLUMNS, RAW_SCHEMA
from latebird.sources.storage import exists

SCHEMAS = {
    "flights": RAW_SCHEMA,
    "old_flights": RAW_SCHEMA,
    "departures": ", ".join(
        f"{name} string" for name in PERMITTED_COLUMNS if name != LABEL
    ),
    "flight_reports": (
        f"report_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, stage string, {RAW_SCHEMA}"
    ),
    "flight_files": "file_name string, delivered_at timestamp_ntz, content binary",
    "run_requests": "request_id bigint, file_name string, algorithm string",
}

HISTORY_TABLES = ("flights", "old_flights")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of recent and historical raw flight records."""
    recent_df, historical_df = (
        read_table(spark, data_dir, name) for name in HISTORY_TABLES
    )
    return recent_df.unionByName(historical_df)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids a Python worker in later actions."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )
