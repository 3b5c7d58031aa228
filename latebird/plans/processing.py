"""Preprocessing of raw string records into model training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import (
    all_not_null,
    empty_as_null,
    parse_record_key,
    record_key,
)
from latebird.functions.clock import hhmm_to_hour
from latebird.models.tuning import FOLD_COLUMN
from latebird.operators.cleaning import cast_columns
from latebird.operators.sampling import assign_fold
from latebird.record import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    LEAKAGE_COLUMNS,
    PERMITTED_COLUMNS,
    REQUIRED_COLUMNS,
    typed_schema,
)
from latebird.sources.storage import materialize
from latebird.sources.tables import HISTORY_TABLES, read_table

RECORD_KEY = "record_key"
IS_COMPLETED = "cancelled = 0 AND arrdelay IS NOT NULL"

MODEL_COLUMNS = (
    "deptime",
    "crsarrtime",
    "uniquecarrier",
    "arrdelay",
    "depdelay",
    "taxiout",
)
HOURS = {"procdeptime": "deptime", "procarrtime": "crsarrtime"}
FILL_VALUES = {"taxiout": 0}
PROCESSED_SCHEMA = ", ".join(
    [typed_schema(MODEL_COLUMNS), *(f"{hour_col} bigint" for hour_col in HOURS)]
)

SEED = 123
TRAIN_FRACTION = 0.75
N_FOLDS = 3
SUBSET_EXPR = f"if({FOLD_COLUMN} IS NULL, 'test', 'train') AS subset"


def select_completed_records(
    raw_df: DataFrame, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Return the typed model columns of completed flights, with a record key built from the raw strings.

    Two records are duplicates when their permitted columns are equal as strings. The key captures those values,
    so rows can be filtered and columns pruned before the deduplication shuffle.
    """
    categorical_exprs = {
        name: empty_as_null(name)
        for name in (*also_keep, *MODEL_COLUMNS)
        if name in CATEGORICAL_COLUMNS
    }
    keyed_df = raw_df.withColumns(
        {RECORD_KEY: record_key(PERMITTED_COLUMNS)} | categorical_exprs
    )
    return (
        cast_columns(keyed_df, REQUIRED_COLUMNS)
        .filter(IS_COMPLETED)
        .select(RECORD_KEY, *also_keep, *MODEL_COLUMNS)
    )


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Fill null taxi-out times with 0 and add the departure and scheduled arrival hour columns."""
    return df.fillna(FILL_VALUES).withColumns(
        {hour_col: hhmm_to_hour(hhmm_col) for hour_col, hhmm_col in HOURS.items()}
    )


def process_records(raw_df: DataFrame, also_keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate completed flight records and add the model inputs, keeping the record key."""
    return with_model_inputs(select_completed_records(raw_df, also_keep).distinct())


def with_folds(
    processed_df: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Replace the record key with a fold, null for test rows. Each record is assigned independently of the others."""
    return processed_df.withColumn(
        FOLD_COLUMN, assign_fold(RECORD_KEY, N_FOLDS, seed, train_share)
    ).drop(RECORD_KEY)


def model_rows(raw_df: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Return the processed rows where all four features are non-null, with folds assigned."""
    return with_folds(
        process_records(raw_df).filter(all_not_null(FEATURES)), train_share
    )


def materialize_model_rows(
    raw_df: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Materialize :func:`model_rows` so that repeated reads do not rerun the deduplication."""
    return materialize(model_rows(raw_df, train_share))


@job
def process_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated, typed training table, including the hour columns."""
    return process_records(read_table(spark, data_dir, "flights")).drop(RECORD_KEY)


@job
def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the processed flights reproducibly into a 75% training set with three folds and a 25% test set."""
    split_df = with_folds(process_records(read_table(spark, data_dir, "flights")))
    return split_df.selectExpr(f"* EXCEPT ({FOLD_COLUMN})", SUBSET_EXPR, FOLD_COLUMN)


@job
def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated record with its row count and number of distinct post-landing (leakage) variants."""
    return (
        read_table(spark, data_dir, "flights")
        .groupBy(record_key(PERMITTED_COLUMNS).alias(RECORD_KEY))
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct(record_key(LEAKAGE_COLUMNS)).alias("n_variants"),
        )
        .filter("n_copies > 1")
        .withColumn("cells", parse_record_key(RECORD_KEY))
        .selectExpr(
            *(f"cells[{i}] AS {name}" for i, name in enumerate(PERMITTED_COLUMNS)),
            "n_copies",
            "n_variants",
        )
    )


def _cleaning_funnel_counts(raw_df: DataFrame) -> DataFrame:
    steps = ("raw", "distinct", "not_cancelled", "known_target", "complete_features")
    last_step_passed = (
        F.when(~F.col("cancelled").eqNullSafe(0), 2)
        .when(F.isnull("arrdelay"), 3)
        .when(~all_not_null([name for name in FEATURES if name not in FILL_VALUES]), 4)
        .otherwise(5)
    )
    count_exprs = [
        "coalesce(sum(count), 0)",
        *(f"count_if(last_step >= {step})" for step in range(2, len(steps) + 1)),
    ]
    step_structs = (
        f"struct({i + 1} AS step, '{name}' AS step_name, {count_exprs[i]} AS rows_left, "
        f"{count_exprs[max(i - 1, 0)]} - {count_exprs[i]} AS rows_lost)"
        for i, name in enumerate(steps)
    )
    return (
        cast_columns(
            raw_df.withColumn(RECORD_KEY, record_key(PERMITTED_COLUMNS)),
            REQUIRED_COLUMNS,
        )
        .groupBy(RECORD_KEY, last_step_passed.alias("last_step"))
        .count()
        .selectExpr(f"inline(array({', '.join(step_structs)}))")
    )


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and dropped at each cleaning step, for recent and old flights."""
    recent_counts, old_counts = (
        _cleaning_funnel_counts(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in HISTORY_TABLES
    )
    return recent_counts.unionByName(old_counts)
