"""Pearson correlations of numeric columns, using pairwise-complete observations.

Spark's ``corr`` fails on a constant column and ``ml.stat.Correlation`` does not accept nulls. Pairwise sums handle
both cases and cover all pairs in one pass. They are exact for 32-bit integers and double precision for wider types.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import (
    are_small_integers,
    is_finite,
    quoted,
    require_numbers,
)
from latebird.operators.ordering import top_n_rows
from latebird.operators.pair_sums import PairwiseSums, compute_pairwise_sums
from latebird.sources.tables import create_small_dataframe

# Correlations are rounded to this many decimal places for comparison.
DECIMALS = 9


def _pearson_from_sums(sums: PairwiseSums, i: int, j: int) -> float | None:
    n = sums.counts[i, j]
    x = sums.totals[i, j]
    y = sums.totals[j, i]
    xx = n * sums.squares[i, j] - x * x
    yy = n * sums.squares[j, i] - y * y
    xy = n * sums.products[i, j] - x * y
    return math.copysign(math.sqrt(xy * xy / (xx * yy)), xy) if xx and yy else None


def pearson(x_col: str, y_col: str) -> Column:
    """Build a Pearson aggregate over the non-null pairs of two finite columns; null if either is constant on them."""
    x, y = quoted(x_col), quoted(y_col)
    # Rounding error can give a constant column a tiny variance, so compare its min and max instead.
    paired = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    non_constant = " AND ".join(f"min({value}) < max({value})" for value in paired)
    denom = " * ".join(f"stddev_pop({value})" for value in paired)
    return F.expr(
        f"if({non_constant} AND {denom} > 0, greatest(-1D, least(covar_pop({x}, {y}) / ({denom}), 1D)), NULL)"
    )


def _compute_float_correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[int, int], tuple[int, float | None]]:
    values = [
        F.when(is_finite(name), F.col(quoted(name)).cast("double")) for name in columns
    ]
    pairs = (
        F.struct(
            F.lit(i).alias("i"),
            F.lit(j).alias("j"),
            values[i].alias("x"),
            values[j].alias("y"),
        )
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )
    complete_pairs = df.select(F.inline(F.array(*pairs))).dropna()
    rows = (
        complete_pairs.groupBy("i", "j").agg(F.count("*"), pearson("x", "y")).collect()
    )
    return {pair: (n, r) for i, j, n, r in rows for pair in ((i, j), (j, i))}


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix, with one row per ordered pair of columns.

    NaN and infinite values are treated as missing. A correlation is null if either column is constant on the
    pair's complete rows.
    """
    require_numbers(df, columns)
    pairs = list(product(range(len(columns)), repeat=2))
    if are_small_integers(df, columns):
        sums = compute_pairwise_sums(df, columns)
        pair_stats = {
            pair: (sums.counts[pair], _pearson_from_sums(sums, *pair)) for pair in pairs
        }
    else:
        pair_stats = _compute_float_correlations(df, columns)
    rows = [
        (columns[i], columns[j], *pair_stats.get((i, j), (0, None))) for i, j in pairs
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_pairs bigint, correlation double",
    )


def select_target_correlations(
    matrix: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Select the rows of :func:`pairwise_correlations` that pair one of ``columns`` with ``target``."""
    target_pairs = matrix.filter(
        F.col("column_a").isin(list(columns)) & (F.col("column_b") == target)
    )
    return target_pairs.selectExpr("column_a AS column_name", "n_pairs", "correlation")


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's correlation with ``target``."""
    return select_target_correlations(
        pairwise_correlations(df, sorted({*columns, target})), columns, target
    )


def target_correlations_with_subset(
    df: DataFrame, columns: Sequence[str], target: str, subset_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`target_correlations` for all rows and for a subset in a single pass."""
    masked_col = "_target_in_subset"
    masked_df = df.withColumn(masked_col, F.when(subset_filter, F.col(quoted(target))))
    matrix = pairwise_correlations(masked_df, sorted({*columns, target, masked_col}))
    return select_target_correlations(
        matrix, columns, target
    ), select_target_correlations(matrix, columns, masked_col)


def rank_correlations(correlations: DataFrame, n_columns: int) -> DataFrame:
    """Add ``row_position`` ordered by ascending correlation, with nulls last and ties broken by column name."""
    order_by = [F.round("correlation", DECIMALS).asc_nulls_last(), F.asc("column_name")]
    return top_n_rows(correlations, order_by, n_columns).select(
        *correlations.columns, "row_position"
    )


def compare_correlations(prepared_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Left join ``prepared_df`` to ``full_df`` on column name and compute the difference in correlation."""
    return (
        prepared_df.selectExpr("column_name", "correlation AS corr_prepared")
        .join(
            full_df.selectExpr("column_name", "correlation AS corr_full"),
            "column_name",
            "left",
        )
        .withColumn(
            "difference", F.round(F.col("corr_full") - F.col("corr_prepared"), DECIMALS)
        )
    )
