"""Grouped means, standard errors and binned counts. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import all_not_null, quoted, sql_text
from latebird.operators.profiling import aggregate_columns
from latebird.sources.storage import materialize
from latebird.sources.tables import create_small_dataframe


def standard_error(column: str) -> Column:
    """Build an aggregate for the standard error of the mean; null for fewer than two values."""
    return F.try_divide(F.stddev_samp(column), F.sqrt(F.count(column)))


def unpivot_factors(
    df: DataFrame, factors: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to ``factor`` and ``level`` columns, dropping null levels, so one aggregation covers all factors."""
    levels = [F.col(quoted(name)).cast("string").alias(name) for name in factors]
    return df.unpivot(
        [quoted(name) for name in keep], levels, "factor", "level"
    ).filter("level IS NOT NULL")


def means_with_standard_errors(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev`` and ``std_error`` per ``measure`` and group, excluding null keys."""
    valid_df = df.filter(all_not_null(by))
    return (
        aggregate_columns(
            valid_df,
            measures,
            by,
            n="count({})",
            mean="avg({})",
            stddev="stddev_samp({})",
        )
        .withColumnRenamed("column_name", "measure")
        .withColumn("std_error", F.try_divide("stddev", F.sqrt("n")))
    )


def means_by_factor(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`means_with_standard_errors` for every level of each factor in a single pass."""
    return means_with_standard_errors(
        unpivot_factors(df, factors, measures), ["factor", "level"], measures
    )


def eta_squared_by_factor(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute eta squared, the proportion of each measure's variance explained by each factor."""
    keys = ["factor", "measure"]
    level_stats = materialize(means_by_factor(df, factors, measures).filter("n > 0"))
    overall_means = level_stats.groupBy(*keys).agg(
        F.expr("sum(n * mean) / sum(n) AS overall_mean")
    )
    # Safe to broadcast: one row per factor and measure, regardless of input size.
    sums_of_squares = level_stats.join(F.broadcast(overall_means), keys).selectExpr(
        *keys,
        "n",
        "n * pow(mean - overall_mean, 2) AS explained",
        "coalesce((n - 1) * pow(stddev, 2), 0) AS unexplained",
    )
    all_pairs = create_small_dataframe(
        df.sparkSession, product(factors, measures), "factor string, measure string"
    )
    return (
        sums_of_squares.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.count("explained").alias("n_levels"),
            F.expr(
                "try_divide(sum(explained), sum(explained) + sum(unexplained)) AS explained_share"
            ),
        )
    )


def scatter_bins(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bin_widths: Mapping[str, int]
) -> DataFrame:
    """Bin pairs of integer columns for scatter plots in one pass, returning the row count and mean y per 2D bin."""

    def lower_bound_sql(name: str) -> str:
        return f"bigint({quoted(name)}) - pmod({quoted(name)}, {bin_widths[name]:d})"

    points = (
        f"struct({sql_text(x)} AS x_name, {sql_text(y)} AS y_name, "
        f"{lower_bound_sql(x)} AS x_low, {lower_bound_sql(y)} AS y_low, bigint({quoted(y)}) AS y)"
        for x, y in pairs
    )
    return (
        df.selectExpr(f"inline(array({', '.join(points)}))")
        .filter("x_low IS NOT NULL AND y_low IS NOT NULL")
        .groupBy("x_name", "y_name", "x_low", "y_low")
        .agg(F.count("*").alias("n"), F.avg("y").alias("mean_y"))
    )
