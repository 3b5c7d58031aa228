"""Delay statistics by time, carrier and airport for the exploratory charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.clock import hhmm_to_hour
from latebird.operators.group_stats import (
    eta_squared_by_factor,
    means_by_factor,
    means_with_standard_errors,
    scatter_bins,
)
from latebird.operators.joins import lookup
from latebird.operators.ordering import top_n_rows
from latebird.operators.quantiles import (
    box_outliers,
    box_statistics,
    lower_quantile,
    cumulative_value_counts,
)
from latebird.plans.preparation import completed_flights
from latebird.record import FLIGHT_KEY, LABEL
from latebird.sources.storage import materialize

MEASURES = ("arrdelay", "resdelay")
FACTORS = (
    "dayofweek",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "origin",
    "dest",
    "dephour",
    "arrhour",
)

# The (x, y) columns of each scatter chart, and the bin width of each column in minutes or miles.
SCATTER_CHARTS = (
    ("depdelay", "arrdelay"),
    ("distance", "arrdelay"),
    ("distance", "resdelay"),
    ("taxiout", "arrdelay"),
    ("taxiout", "resdelay"),
)
BIN_WIDTHS = {
    "depdelay": 10,
    "arrdelay": 10,
    "resdelay": 10,
    "taxiout": 10,
    "distance": 100,
}


def with_residual_delay(flights: DataFrame) -> DataFrame:
    """Add ``resdelay``, the arrival delay minus the departure delay, in minutes."""
    return flights.withColumn("resdelay", F.expr("bigint(arrdelay) - depdelay"))


def with_chart_columns(flights: DataFrame) -> DataFrame:
    """Add the residual delay and the scheduled departure and arrival hours."""
    hour_cols = {
        "dephour": hhmm_to_hour("crsdeptime"),
        "arrhour": hhmm_to_hour("crsarrtime"),
    }
    return with_residual_delay(flights).withColumns(hour_cols)


def _chart_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_chart_columns(completed_flights(spark, data_dir))


@job
def delay_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival and residual delay, with standard errors, by day, month, carrier, hour and airport."""
    return means_by_factor(_chart_flights(spark, data_dir), FACTORS, MEASURES)


@job
def delay_by_carrier_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival and residual delay, with standard errors, by carrier and day of the week."""
    return means_with_standard_errors(
        _chart_flights(spark, data_dir), ["uniquecarrier", "dayofweek"], MEASURES
    )


@job
def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival and residual delay by route, with standard errors and the origin's overall mean."""
    route_stats = materialize(
        means_with_standard_errors(
            _chart_flights(spark, data_dir), ["origin", "dest"], MEASURES
        )
    )
    origin_means = route_stats.groupBy("origin", "measure").agg(
        F.expr("try_divide(sum(n * mean), sum(n)) AS origin_mean")
    )
    return lookup(route_stats, origin_means, ["origin", "measure"]).select(
        *route_stats.columns, "origin_mean"
    )


@job
def factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of delay variance explained by each categorical factor, for feature selection."""
    return eta_squared_by_factor(_chart_flights(spark, data_dir), FACTORS, MEASURES)


@job
def delay_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for five delay scatter charts, so they can be plotted at any data volume."""
    return scatter_bins(_chart_flights(spark, data_dir), SCATTER_CHARTS, BIN_WIDTHS)


@job
def delay_box_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot quartiles, whiskers and outlier counts of arrival delay by day of the week."""
    return box_statistics(completed_flights(spark, data_dir), LABEL, ["dayofweek"])


@job
def delay_outlier_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights whose arrival delay is a box-plot outlier for their origin airport."""
    return box_outliers(
        completed_flights(spark, data_dir).select(*FLIGHT_KEY, LABEL), LABEL, ["origin"]
    )


@job
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quartiles, p95 and p99 per origin, each an observed value within one row of its rank.

    Delays are integer minutes, so value counts are both cheaper and more accurate than a quantile sketch.
    """
    quantiles = (
        lower_quantile(percentile / 100).alias(f"p{percentile}")
        for percentile in (25, 50, 75, 95, 99)
    )
    value_counts = cumulative_value_counts(
        completed_flights(spark, data_dir), LABEL, ["origin"]
    )
    return value_counts.groupBy("origin").agg(F.sum("n").alias("n"), *quantiles)


@job
def worst_delays(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` flights by arrival delay (100 by default)."""
    flights = completed_flights(spark, data_dir).select(*FLIGHT_KEY, LABEL, "depdelay")
    sort_order = [
        F.desc(LABEL),
        *(F.asc_nulls_last(name) for name in (*FLIGHT_KEY, "depdelay")),
    ]
    return with_residual_delay(top_n_rows(flights, sort_order, n))
