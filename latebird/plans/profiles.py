"""Univariate and bivariate profiling of the input columns: counts, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.operators.correlation import (
    compare_correlations,
    pairwise_correlations,
    rank_correlations,
    target_correlations,
    target_correlations_with_subset,
)
from latebird.operators.ordering import with_row_number
from latebird.operators.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    distinct_counts,
)
from latebird.operators.quantiles import summarize_numbers
from latebird.plans.preparation import completed_flights, prepare, cast_records
from latebird.plans.processing import IS_COMPLETED
from latebird.record import (
    DESCRIPTIVE_CATEGORICAL_COLUMNS,
    DESCRIPTIVE_NUMERIC_COLUMNS,
    LABEL,
    PERMITTED_COLUMNS,
)
from latebird.sources.tables import read_all_years, read_table


@job
def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact non-null and distinct counts for each column of the prepared flights."""
    return distinct_counts(prepare(read_table(spark, data_dir, "flights")))


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, by year and overall, to profile a long history cheaply."""
    return approx_distinct_counts(
        cast_records(read_all_years(spark, data_dir)), PERMITTED_COLUMNS, period="year"
    )


@job
def approx_frequent_codes(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find carriers, aircraft and airports in roughly ``share`` of flights or more, to spot placeholders and skew."""
    frequent_values = approx_frequent_values(
        completed_flights(spark, data_dir), DESCRIPTIVE_CATEGORICAL_COLUMNS, share
    )
    return frequent_values.withColumnRenamed("value", "code")


@job
def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column of the completed flights."""
    return summarize_numbers(
        completed_flights(spark, data_dir), DESCRIPTIVE_NUMERIC_COLUMNS
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns over completed flights where both are non-null."""
    return pairwise_correlations(
        completed_flights(spark, data_dir), DESCRIPTIVE_NUMERIC_COLUMNS
    )


@job
def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by correlation with arrival delay, for feature selection."""
    correlations = target_correlations(
        completed_flights(spark, data_dir), DESCRIPTIVE_NUMERIC_COLUMNS, LABEL
    )
    return rank_correlations(correlations, len(DESCRIPTIVE_NUMERIC_COLUMNS))


@job
def compare_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's correlation with arrival delay between completed flights and all flights."""
    flights = cast_records(read_table(spark, data_dir, "flights"))
    corr_full, corr_prepared = target_correlations_with_subset(
        flights, DESCRIPTIVE_NUMERIC_COLUMNS, LABEL, F.expr(IS_COMPLETED)
    )
    return compare_correlations(corr_prepared, corr_full)


@job
def flight_number_history(
    spark: SparkSession, data_dir: str, flight_number: int = 1423
) -> DataFrame:
    """Return all records for a flight number across carriers, with row numbers ordered by month."""
    flights = cast_records(read_table(spark, data_dir, "flights")).select(
        *PERMITTED_COLUMNS
    )
    return with_row_number(flights.filter(F.col("flightnum") == flight_number), "month")


@job
def shared_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers used by multiple carriers, showing that a number does not uniquely identify a service."""
    flights = cast_records(read_table(spark, data_dir, "flights")).filter(
        all_not_null(["flightnum", "uniquecarrier"])
    )
    # The grouping sets yield per-carrier rows (null route) and per-route rows (null carrier).
    grouping_sets = [["flightnum", "uniquecarrier"], ["flightnum", "origin", "dest"]]
    counts = flights.groupingSets(
        grouping_sets, "flightnum", "uniquecarrier", "origin", "dest"
    ).agg(F.count("*").alias("n"))
    carrier_filter = "FILTER (WHERE uniquecarrier IS NOT NULL)"
    return (
        counts.groupBy("flightnum")
        .agg(
            F.count("uniquecarrier").alias("n_carriers"),
            F.expr("count(origin, dest) AS n_routes"),
            F.expr(f"sum(n) {carrier_filter} AS n_rows"),
            F.expr(
                f"min_by(uniquecarrier, struct(-n, uniquecarrier)) {carrier_filter} AS main_carrier"
            ),
        )
        .filter("n_carriers > 1")
    )
