"""Build the feature tables used by the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.models.algorithms import TREE_GRID
from latebird.operators.encoding import (
    build_frequency_index,
    one_hot_vector,
    with_category_indexes,
)
from latebird.operators.quantiles import equal_frequency_bins
from latebird.plans.preparation import completed_flights
from latebird.plans.processing import HOURS, model_rows, process_flights
from latebird.record import DESCRIPTIVE_CATEGORICAL_COLUMNS, FEATURES, LABEL
from latebird.sources.storage import (
    cached,
    materialize,
    resolve_output_folder,
    write_table,
)
from latebird.sources.tables import read_table

# The second feature set, which treats the carrier and the hours as categorical.
ONE_HOT_NUMBERS = ("depdelay", "taxiout")
ONE_HOT_CATEGORIES = (*HOURS, "uniquecarrier")


def one_hot_rows(processed: DataFrame) -> DataFrame:
    """Return the processed rows that can be one-hot encoded: no null features, and both hours from 0 to 24."""
    non_null_df = processed.filter(
        all_not_null([*ONE_HOT_NUMBERS, *ONE_HOT_CATEGORIES])
    )
    return non_null_df.filter(
        " AND ".join(f"{hour} BETWEEN 0 AND 24" for hour in HOURS)
    )


@job
def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical columns of completed flights by descending frequency, starting at 0."""
    categories = completed_flights(spark, data_dir).select(
        *DESCRIPTIVE_CATEGORICAL_COLUMNS
    )
    return with_category_indexes(
        categories,
        build_frequency_index(categories, DESCRIPTIVE_CATEGORICAL_COLUMNS),
        DESCRIPTIVE_CATEGORICAL_COLUMNS,
    )


@job
def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse vectors for the linear model: two numeric features, then one-hot departure hour, arrival hour and carrier."""
    df = materialize(
        one_hot_rows(process_flights(spark, data_dir)).drop(*HOURS.values())
    )
    carrier_index = build_frequency_index(df, ["uniquecarrier"])
    max_indexes = [
        *df.select(*map(F.max, HOURS)).first(),
        *carrier_index.select(F.max("index")).first(),
    ]
    vector_cols = one_hot_vector(
        ONE_HOT_NUMBERS,
        [*HOURS, "uniquecarrier_idx"],
        [index or 0 for index in max_indexes],
    )
    encoded = with_category_indexes(df, carrier_index, ["uniquecarrier"]).withColumns(
        vector_cols
    )
    return encoded.select(LABEL, "uniquecarrier", *HOURS, *vector_cols)


@job
def assemble_numeric_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled table of four numeric features, and a separate table of rows with missing features."""
    folder = resolve_output_folder(spark, output)
    with cached(process_flights(spark, data_dir)) as processed:
        write_table(processed.filter(~all_not_null(FEATURES)), f"{folder}/incomplete")
        labelled = processed.filter(all_not_null(FEATURES)).select(
            F.array(*FEATURES).cast("array<double>").alias("features"),
            F.col(LABEL).cast("double").alias("label"),
        )
        return write_table(labelled, f"{folder}/features")


@job
def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feature into 10 and into 15 equal-frequency bins and compute the mean arrival delay per bin."""
    bin_counts = sorted({params["max_bins"] for params in TREE_GRID})
    bins = equal_frequency_bins(
        model_rows(read_table(spark, data_dir, "flights")), FEATURES, LABEL, bin_counts
    )
    return bins.withColumnRenamed("mean_label", f"mean_{LABEL}")
