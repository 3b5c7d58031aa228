"""Exact sums of products of 32-bit integer columns.

These sums are sufficient statistics for a linear fit, its error on any set of rows, and correlations. They are
additive across folds, months and micro-batches, so one pass supports any number of fits. Because they are exact, they
are independent of row order and distinguish a constant or collinear column from a nearly constant one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import are_small_integers, quoted, require_integers
from latebird.operators.pair_sums import compute_pairwise_sums

# More columns than this need over 100 aggregates, which disables Spark's whole-stage code generation.
MAX_COLUMNS_IN_SQL = 8

_LOW_BITS = 31

# A product of zero, one or two columns. The empty product is 1, so its sum is the row count.
Product = tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Moments:
    """Sums of all pairwise products of ``(1, *names)``, stored as a symmetric Gram matrix of Python integers."""

    names: tuple
    matrix: np.ndarray

    @classmethod
    def zero(cls, names: Sequence) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(tuple(names), np.zeros((len(names) + 1,) * 2, dtype=object))

    @classmethod
    def from_sums(cls, names: Sequence, sums: Sequence) -> "Moments":
        """Build moments from sums ordered as in :func:`upper_triangle_products`."""
        moments = cls.zero(names)
        rows, columns = np.triu_indices(len(names) + 1)
        values = np.array([int(value or 0) for value in sums], dtype=object)
        moments.matrix[rows, columns] = moments.matrix[columns, rows] = values
        return moments

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.matrix + other.matrix)

    @property
    def n(self) -> int:
        """The number of rows."""
        return self.matrix[0, 0]

    @property
    def totals(self) -> np.ndarray:
        """The sum of each column."""
        return self.matrix[0, 1:]

    def scatter(self) -> np.ndarray:
        """Return the population covariance matrix, scaled by n squared so that its entries remain integers."""
        return self.n * self.matrix[1:, 1:] - np.outer(self.totals, self.totals)

    def select(self, names: Sequence) -> "Moments":
        """Return the moments of a subset of the columns."""
        indices = [0, *(self.names.index(name) + 1 for name in names)]
        return Moments(tuple(names), self.matrix[np.ix_(indices, indices)])


def upper_triangle_products(columns: Sequence[str]) -> list[Product]:
    """List the products in the upper triangle of the moment matrix, in row-major order."""
    return [
        (),
        *((name,) for name in columns),
        *combinations_with_replacement(columns, 2),
    ]


def _product_sql(product: Product) -> str:
    return " * ".join(f"bigint({quoted(name)})" for name in product) or "1"


def _partial_sums_per_partition(
    df: DataFrame, products: Sequence[Product], by: Sequence[str]
) -> DataFrame:
    """Compute partial ``sums`` per group and input partition, to be combined with :func:`merge_sums`.

    Decimal sums are slow. A task processes fewer than 2^31 rows, so it can sum the two 32-bit halves of each
    product as longs without overflow and cast only the totals to decimal.
    """

    def sum_sql(product: Product) -> str:
        value = _product_sql(product)
        if len(product) < 2:
            return f"CAST(sum({value}) AS DECIMAL(38))"
        return f"CAST(sum(shiftright({value}, 32)) AS DECIMAL(19)) * {1 << 32} + sum({value} & {(1 << 32) - 1})"

    sums = F.expr(f"array({', '.join(map(sum_sql, products))}) AS sums")
    return (
        df.withColumn("_task", F.spark_partition_id())
        .groupBy(*by, "_task")
        .agg(sums)
        .drop("_task")
    )


def merge_sums(columns: Sequence[str], over: str = "") -> Column:
    """Build an element-wise sum aggregate of the ``sums`` arrays for ``columns``, optionally over a SQL window."""
    window = f" OVER ({over})" if over else ""
    return F.expr(
        f"array({', '.join(f'sum(sums[{i}]){window}' for i in range(len(upper_triangle_products(columns))))})"
    )


def product_sums(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``sums`` of :func:`upper_triangle_products` per group. ``columns`` must not contain nulls."""
    require_integers(df, columns)
    return (
        _partial_sums_per_partition(df, upper_triangle_products(columns), by)
        .groupBy(*by)
        .agg(merge_sums(columns).alias("sums"))
    )


def streaming_product_sums(columns: Sequence[str]) -> Column:
    """Build the ``sums`` of :func:`product_sums` as a single, slower aggregation, since a stream allows only one."""
    sum_exprs = (
        f"sum(CAST({_product_sql(product)} AS DECIMAL(28)))"
        for product in upper_triangle_products(columns)
    )
    return F.expr(f"array({', '.join(sum_exprs)}) AS sums")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over the entire DataFrame. ``columns`` must not contain nulls."""
    if len(columns) <= MAX_COLUMNS_IN_SQL:
        return Moments.from_sums(columns, product_sums(df, columns).first().sums)
    sums = compute_pairwise_sums(df, columns)
    products = sums.products[np.triu_indices(len(columns))]
    return Moments.from_sums(
        columns, [sums.counts[0, 0], *sums.totals.diagonal(), *products]
    )


def wide_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Apply :func:`compute_moments` to signed integers of up to 63 bits, splitting wide ones into two 32-bit parts."""
    parts = []
    for index, name in enumerate(columns, start=1):
        if are_small_integers(df, [name]):
            parts.append((quoted(name), index, 1))
        else:
            parts.append(
                (f"int(shiftright({quoted(name)}, {_LOW_BITS}))", index, 1 << _LOW_BITS)
            )
            parts.append((f"int({quoted(name)} & {(1 << _LOW_BITS) - 1})", index, 1))
    parts_df = df.selectExpr(
        *(f"{expr} AS part{i}" for i, (expr, _, _) in enumerate(parts))
    )
    weights = np.zeros((len(parts) + 1, len(columns) + 1), dtype=object)
    weights[0, 0] = 1
    for row, (_, index, weight) in enumerate(parts, start=1):
        weights[row, index] = weight
    return Moments(
        tuple(columns),
        weights.T @ compute_moments(parts_df, parts_df.columns).matrix @ weights,
    )


def compute_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[object, Moments]:
    """Compute moments for each value of a low-cardinality column, such as the fold."""
    return {
        value: Moments.from_sums(columns, sums)
        for value, sums in product_sums(df, columns, [key]).collect()
    }
