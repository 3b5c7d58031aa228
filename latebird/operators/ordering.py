"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.cells import quoted, row_hash
from latebird.sources.storage import materialize

COPIES_PER_CHUNK = 100_000


def with_cumulative_weights(
    df: DataFrame,
    weight_col: str,
    block: Column,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    Rows are ordered by the non-null ``block``, then by ``order_by``. Blocks are summed independently and
    only their totals are combined, so the choice of block bounds the work per task. ``df`` is read twice.
    """
    keys = [*by, "_block"]
    blocked = df.withColumn("_block", block)
    group_window = Window.partitionBy(*by)
    block_offsets = (
        blocked.groupBy(*keys)
        .agg(F.sum(weight_col).alias("size"))
        .select(
            *keys,
            (F.sum("size").over(group_window.orderBy("_block")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = (
        F.col("before") + F.sum(weight_col).over(block_window) - F.col(weight_col)
    )
    return (
        blocked.join(block_offsets, keys)
        .withColumn("before", preceding_weight)
        .drop("_block")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences of each in ``copies``."""
    return materialize(
        df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))
    )


def expand_duplicates(
    row_counts: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Invert :func:`count_duplicates`, numbering each row's duplicates from 0 in ``copy``.

    Rows with more than ``chunk`` duplicates are first split across tasks; all other rows are not shuffled.
    """
    hot_rows = (
        row_counts.filter(F.col("copies") > chunk)
        .withColumn("_first", F.expr(f"explode(sequence(0, copies - 1, {chunk}))"))
        .repartition(
            row_counts.sparkSession.sparkContext.defaultParallelism, "copies", "_first"
        )
    )
    return (
        row_counts.filter(F.col("copies") <= chunk)
        .withColumn("_first", F.lit(0))
        .unionByName(hot_rows)
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(_first, least(_first + {chunk}, copies) - 1))"),
        )
        .drop("copies", "_first")
    )


def with_row_number(
    df: DataFrame, column: str, output_col: str = "row_position"
) -> DataFrame:
    """Number all rows from 1 by a low-cardinality column, such as the month, in ascending order with nulls last.

    Ties are broken by a row hash, which spreads a frequent value across 1,024 blocks.
    """
    tiebreaker = row_hash(df.columns)
    block = F.struct(F.isnull(column), F.col(column), F.shiftright(tiebreaker, 54))
    ranked = with_cumulative_weights(
        count_duplicates(df), "copies", block, [tiebreaker, *map(quoted, df.columns)]
    )
    numbered = expand_duplicates(materialize(ranked))
    return numbered.selectExpr(
        f"before + copy + 1 AS {output_col}", *map(quoted, df.columns)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str = "row_position"
) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1. Each task retains only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, along with any per-key ``extra_aggs``.

    Unlike a window function, an aggregation reduces hot keys before the shuffle and also supports streaming.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *extra_aggs,
    )
    return latest.select(*key, "_latest.*", *latest.columns[len(key) + 1 :])
