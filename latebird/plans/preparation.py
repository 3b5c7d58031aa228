"""Flight data preparation for analysis. Unlike model preprocessing, it keeps duplicates and does not impute nulls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latebird.catalog import job
from latebird.functions.clock import make_calendar_date, hhmm_to_timestamp, next_date
from latebird.operators.cleaning import fill_with_mode, split_by_type, cast_columns
from latebird.operators.profiling import aggregate_columns
from latebird.operators.sampling import exact_sample
from latebird.plans.processing import IS_COMPLETED
from latebird.record import (
    CATEGORICAL_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    DESCRIPTIVE_CATEGORICAL_COLUMNS,
    FLIGHT_KEY,
    LABEL,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    typed_schema,
)
from latebird.session import run_concurrently
from latebird.sources.csv_files import (
    validate_csv_path,
    read_header_names,
    read_text_csv,
    read_written_csv,
    write_csv,
)
from latebird.sources.storage import resolve_output_folder, write_table
from latebird.sources.tables import read_table

# Maps the actual and scheduled departure timestamp columns to their HHMM source columns.
TIMESTAMPS = {"depts": "deptime", "csrdepts": "crsdeptime"}

PREPARED_SCHEMA = ", ".join(
    [
        typed_schema(DESCRIPTIVE_COLUMNS),
        *(f"{name} timestamp_ntz" for name in TIMESTAMPS),
    ]
)

SAMPLE_FRACTION = 0.9
SAMPLE_SEED = 42


def cast_records(raw_df: DataFrame) -> DataFrame:
    """Cast flight columns to their types. Missing values and unparseable numbers become null; no rows are dropped."""
    return cast_columns(raw_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def read_typed_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a flight CSV and cast it to the declared 29-column schema."""
    return cast_records(read_text_csv(spark, path, multiline=multiline))


def completed(raw_df: DataFrame) -> DataFrame:
    """Return the typed descriptive columns of non-cancelled flights with a non-null arrival delay."""
    return cast_records(raw_df).filter(IS_COMPLETED).select(*DESCRIPTIVE_COLUMNS)


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`completed` to the recent flights table. This is the input to most analyses."""
    return completed(read_table(spark, data_dir, "flights"))


def with_departure_timestamps(flights: DataFrame) -> DataFrame:
    """Add the actual and scheduled departure timestamps, unless both columns already exist."""
    if TIMESTAMPS.keys() <= {name.lower() for name in flights.columns}:
        return flights
    return flights.withColumns(
        {name: hhmm_to_timestamp(hhmm_col) for name, hhmm_col in TIMESTAMPS.items()}
    )


def prepare(raw_df: DataFrame) -> DataFrame:
    """Return the completed flights with their departure timestamps."""
    return with_departure_timestamps(completed(raw_df))


def read_prepared_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the CSV that :func:`write_prepared_csv` wrote to ``output_dir``."""
    return read_written_csv(spark, f"{output_dir}/prepared.csv", PREPARED_SCHEMA)


def is_prepared_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the CSV header has both departure timestamps and no ``cancelled`` column."""
    header_names = read_header_names(spark, path)
    return TIMESTAMPS.keys() <= header_names and "cancelled" not in header_names


def read_any_prepared_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a prepared CSV file or directory, matching columns by header. Values that fail to cast become null."""
    raw_df = read_text_csv(
        spark,
        path,
        [*DESCRIPTIVE_COLUMNS, *TIMESTAMPS],
        required=[LABEL],
        multiline=multiline,
    )
    return cast_records(raw_df).withColumns(
        {name: raw_df[name].try_cast("timestamp_ntz") for name in TIMESTAMPS}
    )


def write_prepared_csv(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Prepare raw records as ``folder/prepared.csv``, replacing an earlier one, and return them as written."""
    write_csv(
        prepare(raw_df),
        f"{output_dir}/prepared.csv",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    )
    return read_prepared_csv(raw_df.sparkSession, output_dir)


def prepare_csv(
    spark: SparkSession, path: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Validate a raw flight CSV, then prepare and write it with :func:`write_prepared_csv`."""
    validate_csv_path(spark, path)
    return write_prepared_csv(
        read_text_csv(spark, path, required=REQUIRED_COLUMNS, multiline=multiline),
        output_dir,
    )


@job
def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 90% of the completed flights."""
    return exact_sample(
        completed_flights(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED
    )


@job
def overnight_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights scheduled to arrive at an earlier time of day than they depart, with their arrival date."""
    overnight = completed_flights(spark, data_dir).filter("crsarrtime < crsdeptime")
    return overnight.select(
        *FLIGHT_KEY,
        "crsdeptime",
        "crsarrtime",
        next_date(make_calendar_date()).alias("arrival_date"),
    )


@job
def impute_text_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the completed flights with each column's mode."""
    flights = completed_flights(spark, data_dir).select(
        "year", "month", "dayofmonth", "flightnum", *DESCRIPTIVE_CATEGORICAL_COLUMNS
    )
    return fill_with_mode(flights, DESCRIPTIVE_CATEGORICAL_COLUMNS)


@job
def split_columns_by_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared flights as string and non-string tables, and return row and non-null counts per column."""
    output_dir = resolve_output_folder(spark, output)

    def write_and_count(name: str, df: DataFrame) -> DataFrame:
        written = write_table(df, f"{output_dir}/{name}").drop("row_id")
        return aggregate_columns(
            written,
            written.columns,
            table_name=f"'{name}'",
            n_rows="count(*)",
            n_known="count({})",
        )

    string_df, non_string_df = split_by_type(
        prepare(read_table(spark, data_dir, "flights")), "row_id"
    )
    categorical_counts, numerical_counts = run_concurrently(
        spark,
        [
            partial(write_and_count, "categorical", string_df),
            partial(write_and_count, "numerical", non_string_df),
        ],
    )
    return categorical_counts.unionByName(numerical_counts)
