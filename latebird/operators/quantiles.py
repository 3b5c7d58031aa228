"""Exact order statistics of numeric columns, computed from value counts rather than individual rows.

Spark's ``percentile`` collects all of a group's values in one task. Here the counts are partitioned into blocks of
65,536 consecutive values for 32-bit integers, or about a thousandth of the distinct values for wider types.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.cells import (
    all_not_null,
    are_small_integers,
    is_finite,
    quoted,
    require_numbers,
)
from latebird.operators.joins import lookup
from latebird.operators.ordering import with_cumulative_weights
from latebird.operators.profiling import with_placeholder_rows
from latebird.sources.storage import materialize

WHISKER_LENGTH = 1.5

_WIDE_BLOCKS = 1024


def _with_cumulative_counts(
    counts: DataFrame, weight_col: str, by: Sequence[str]
) -> DataFrame:
    if are_small_integers(counts, ["value"]):
        return with_cumulative_weights(
            counts, weight_col, F.shiftright("value", 16), ["value"], by
        )
    probabilities = [block / _WIDE_BLOCKS for block in range(1, _WIDE_BLOCKS)]
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *counts.approxQuantile("value", probabilities, 0.5 / _WIDE_BLOCKS),
        }
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="value", outputCol="_range"
    ).transform(counts)
    return with_cumulative_weights(
        bucketed, weight_col, F.col("_range"), ["value"], by
    ).drop("_range")


def cumulative_value_counts(
    df: DataFrame, column: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the count ``n``, preceding row count ``before`` and group ``total`` for each group and ``value``.

    Rows with a null or non-finite value or a null group key are excluded. ``extra_aggs`` cover each value's rows.
    """
    require_numbers(df, [column])
    valid_df = df.filter(all_not_null([column, *by]) & is_finite(column))
    counts = valid_df.groupBy(*by, F.col(column).alias("value")).agg(
        F.count("*").alias("n"), *extra_aggs
    )
    return _with_cumulative_counts(materialize(counts), "n", by)


def _position(p: float) -> str:
    return f"double({p}) * (total - 1)"


def _value_at(position: str) -> str:
    return f"max(if(before <= {position}, value, NULL))"


def lower_quantile(p: float) -> Column:
    """Aggregate :func:`cumulative_value_counts` to the value at position ``floor(p * (total - 1))``."""
    return F.expr(_value_at(_position(p)))


def quantile(p: float) -> Column:
    """Aggregate :func:`cumulative_value_counts` to the linearly interpolated value at position ``p * (total - 1)``."""
    low, high = (
        f"double({_value_at(f'{round_fn}({_position(p)})')})"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + max({_position(p)} % 1) * ({high} - {low})")


def _quartiles() -> list[Column]:
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def summarize_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and quartiles in a single pass."""
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    ranked = cumulative_value_counts(unpivoted, "value", ["column_name"])
    means = ranked.groupBy("column_name").agg(
        F.expr("sum(double(value) * n) / sum(n) AS mean")
    )
    # Safe to broadcast: one row per column, regardless of input size.
    with_means = ranked.join(F.broadcast(means), "column_name")
    return (
        with_placeholder_rows(with_means, "column_name", columns)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.max("mean").alias("mean"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) AS stddev"
            ),
            F.min("value").alias("min_value"),
            *_quartiles(),
            F.max("value").alias("max_value"),
        )
    )


def _fences(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    scaled_iqr = WHISKER_LENGTH * (F.col("q3") - F.col("q1"))
    quartiles = ranked.groupBy(*by).agg(*_quartiles())
    return quartiles.withColumns(
        {"low_fence": F.col("q1") - scaled_iqr, "high_fence": F.col("q3") + scaled_iqr}
    )


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and the outlier count beyond each Tukey fence."""
    ranked = cumulative_value_counts(df, column, by)
    inlier_value = F.expr("if(value BETWEEN low_fence AND high_fence, value, NULL)")
    return (
        ranked.join(_fences(ranked, by), list(by))
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *(F.first(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.expr("sum(if(value < low_fence, n, 0)) AS n_below"),
            F.expr("sum(if(value > high_fence, n, 0)) AS n_above"),
        )
    )


def box_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return rows strictly outside their group's Tukey fences, with the ``side`` and the ``fence`` exceeded."""
    fences = materialize(
        _fences(cumulative_value_counts(df, column, by), by).select(
            *by, "low_fence", "high_fence"
        )
    )
    return (
        lookup(df, fences, by, "inner")
        .filter(f"{column} NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            *map(quoted, df.columns),
            f"if({column} < low_fence, 'low', 'high') AS side",
            f"if({column} < low_fence, low_fence, high_fence) AS fence",
        )
    )


def equal_frequency_bins(
    df: DataFrame, features: Sequence[str], label: str, bin_counts: Sequence[int]
) -> DataFrame:
    """Split each feature at its exact quantiles into at most ``max_bins`` bins, for each value in ``bin_counts``.

    Returns one row per ``feature``, ``max_bins`` and non-empty ``bin``, with its value range, row count and
    ``mean_label``. Equal values always fall in the same bin.
    """
    unpivoted = df.unpivot(label, list(features), "feature", "value")
    bin_window = Window.partitionBy("feature", "max_bins").orderBy("min_value")
    return (
        cumulative_value_counts(
            unpivoted,
            "value",
            ["feature"],
            F.sum(F.col(label).cast("double")).alias("label_sum"),
        )
        .withColumn("max_bins", F.explode(F.lit(list(bin_counts))))
        .groupBy("feature", "max_bins", F.expr("before * max_bins div total"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n").alias("n"),
            (F.sum("label_sum") / F.sum("n")).alias("mean_label"),
        )
        .withColumn("bin", F.row_number().over(bin_window) - 1)
        .select(
            "feature", "max_bins", "bin", "min_value", "max_value", "n", "mean_label"
        )
    )


def ks_distances(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's count and mean in two DataFrames, and the Kolmogorov-Smirnov ``distance`` between them.

    The distance is the maximum absolute difference between the empirical CDFs: 0 if identical, 1 for disjoint ranges.
    """
    names = [quoted(name) for name in columns]
    counts = materialize(
        old_df.selectExpr(*names, "false AS is_new")
        .unionByName(new_df.selectExpr(*names, "true AS is_new"))
        .unpivot("is_new", names, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    step = F.try_divide("new", "all_new") - F.try_divide("old", "all_old")
    # Safe to broadcast: one row per column, regardless of input size.
    steps = counts.join(F.broadcast(totals), "column_name").withColumn("step", step)
    return (
        with_placeholder_rows(
            _with_cumulative_counts(steps, "step", ["column_name"]),
            "column_name",
            columns,
        )
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({side}), 0) AS n_{side}")
                for side in ("old", "new")
            ),
            *(
                F.expr(
                    f"try_divide(sum(double(value) * {side}), sum({side})) AS mean_{side}"
                )
                for side in ("old", "new")
            ),
            F.expr("max(abs(before + step)) AS distance"),
        )
    )
