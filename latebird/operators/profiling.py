"""Profiling statistics for many columns at once, scanning each column only once."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.cells import parse_integer, is_missing, quoted, sql_text

# 2^14 HyperLogLog buckets give a standard error of about 0.8% using at most 16 kB.
_SKETCH_PRECISION = 14

# Per-task sketches are first merged into this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 256


def with_placeholder_rows(
    df: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each name, so that grouping by ``column`` includes names that have no data."""
    placeholders = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(sql_text, names))})) AS {column}"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str | Column] = (),
    **metrics: str,
) -> DataFrame:
    """Return one row per group and ``column_name``. Each metric is a SQL aggregate with ``{}`` for the column."""

    def struct_sql(name: str) -> str:
        fields = (
            f"{template.replace('{}', quoted(name))} AS {metric}"
            for metric, template in metrics.items()
        )
        return f"struct({sql_text(name)} AS column_name, {', '.join(fields)})"

    aggregated = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(map(struct_sql, columns))}) AS figures")
    )
    return aggregated.select("*", F.inline("figures")).drop("figures")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact ``n_known`` (non-null count) and ``n_distinct`` per column. Null counts as a distinct value.

    Columns of the same type are scanned and counted together, which keeps the grouping key narrow.
    """

    def count_values(dtype: str) -> DataFrame:
        unpivoted = df.unpivot(
            [],
            [quoted(name) for name, col_type in df.dtypes if col_type == dtype],
            "column_name",
            "value",
        )
        value_counts = unpivoted.groupBy("column_name", "value").count()
        return value_counts.selectExpr(
            "column_name", "value IS NOT NULL AS known", "count AS n"
        )

    counts = reduce(
        DataFrame.unionByName,
        map(count_values, sorted({dtype for _, dtype in df.dtypes})),
    )
    return (
        with_placeholder_rows(counts, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(known, n, 0)) AS n_known"), F.count("n").alias("n_distinct")
        )
    )


def _with_sketch_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Compute exact ``n_known`` and estimated ``approx_distinct`` per non-null ``period`` and for an ``all`` rollup.

    The rollup merges the per-period sketches, so each value is hashed only once.
    """
    sketches = aggregate_columns(
        _with_sketch_merge_group(df),
        columns,
        by=[F.col(period).alias("period"), "_group"],
        n_rows="count(*)",
        n_known="count({})",
        sketch=f"hll_sketch_agg({{}}, {_SKETCH_PRECISION})",
    )
    estimate = (
        "hll_sketch_estimate(hll_union_agg(sketch)) + if(any(n_known < n_rows), 1, 0)"
    )
    return (
        with_placeholder_rows(sketches, "column_name", columns)
        .withColumn(
            "period", F.explode(F.expr("array_compact(array(string(period), 'all'))"))
        )
        .groupBy("period", "column_name")
        .agg(
            F.expr("coalesce(sum(n_known), 0) AS n_known"),
            F.expr(estimate).alias("approx_distinct"),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values that make up at least a ``min_support`` fraction of their column's non-null entries.

    There are no false negatives, and no value below half the threshold is returned. Count error is at most a
    quarter of the threshold. Only fixed-size sketches are shuffled.
    """
    # A value missing from a group's top k has a frequency of at most min_support / 10 in that group.
    top_k = math.ceil(10 / min_support)
    n_tracked = math.ceil(50 / min_support)
    sketches = aggregate_columns(
        _with_sketch_merge_group(df),
        columns,
        by=["_group"],
        n_known="count({})",
        top=f"approx_top_k({{}}, {top_k}, {n_tracked}) FILTER (WHERE {{}} IS NOT NULL)",
    )
    return (
        sketches.withColumn(
            "n_known", F.sum("n_known").over(Window.partitionBy("column_name"))
        )
        .select("column_name", "n_known", F.inline("top").alias("value", "n"))
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("approx_count"), F.first("n_known").alias("n_known"))
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("n_known"))
    )


def profile_integer_parsing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, integer and unparseable values per string column, and report the most frequent unparseable one."""
    parse_status = F.when(is_missing("text"), "missing").when(
        parse_integer("text").isNotNull(), "integer"
    )
    counts = (
        df.unpivot([], [quoted(name) for name in columns], "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("n"))
        .withColumn("kind", parse_status.otherwise("unreadable"))
    )
    return (
        with_placeholder_rows(counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{k}', n, 0)) AS n_{k}")
                for k in ("missing", "integer", "unreadable")
            ),
            F.expr(
                "min(if(kind = 'unreadable', struct(-n, text), NULL)).text AS top_unreadable"
            ),
        )
        .selectExpr(
            "* EXCEPT (top_unreadable)",
            "try_divide(n_unreadable, n_integer + n_unreadable) AS unreadable_share",
            "top_unreadable",
        )
    )
