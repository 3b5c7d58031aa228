"""Type casting for string columns and missing value handling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from latebird.functions.cells import (
    missing_as_null,
    parse_integer,
    exceeds_percent,
    quoted,
)
from latebird.operators.profiling import aggregate_columns
from latebird.sources.storage import materialize


def cast_columns(
    df: DataFrame, integer_cols: Iterable[str], code_cols: Iterable[str] = ()
) -> DataFrame:
    """Cast ``integer_cols`` to integers and set missing or unparseable values to null. Absent columns are skipped."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: parse_integer(name) for name in integer_cols if name in existing_cols}
        | {name: missing_as_null(name) for name in code_cols if name in existing_cols}
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``n_rows``, ``null_count`` and ``null_share`` for each column, computed in one pass."""
    counts_df = aggregate_columns(
        df, columns, n_rows="count(*)", null_count="count(*) - count({})"
    )
    return counts_df.withColumn("null_share", F.try_divide("null_count", "n_rows"))


def find_sparse_columns(counts_df: DataFrame, threshold_pct: int) -> list[str]:
    """Return the columns in a :func:`null_counts` result whose null percentage strictly exceeds ``threshold_pct``."""
    sparse_df = counts_df.filter(
        exceeds_percent(F.col("null_count"), F.col("n_rows"), threshold_pct)
    )
    return [row.column_name for row in sparse_df.collect()]


def find_sparse_rows(df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the rows whose null percentage strictly exceeds ``threshold_pct``, with a ``null_share`` column."""
    n_cols = len(df.columns)
    null_checks = [f"{quoted(name)} IS NULL" for name in df.columns]
    null_count = F.expr(" + ".join(f"int({check})" for check in null_checks))
    # A sparse row must have a null in any subset of this many columns, so most rows short-circuit the full count.
    may_be_sparse = F.expr(
        " OR ".join(null_checks[: n_cols * (100 - threshold_pct) // 100 + 1])
    )
    sparse_df = df.filter(
        may_be_sparse & exceeds_percent(null_count, F.lit(n_cols), threshold_pct)
    )
    return sparse_df.withColumn("null_share", null_count / n_cols)


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return each column's mode, taking the smallest value on a tie and omitting all-null columns.

    The columns must share a type. Grouping by value keeps the work distributed, whereas the ``mode`` aggregate
    holds all values in one task.
    """
    modes_df = (
        df.unpivot([], [quoted(name) for name in columns], "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.expr("min(struct(-count, value)).value"))
    )
    return dict(modes_df.collect())


def fill_with_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's mode and add ``n_filled``, the number of imputed values per row."""
    modes = compute_modes(df, columns)
    n_filled = F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in modes)])
    )
    imputed_cols = {
        name: F.coalesce(quoted(name), F.lit(mode)) for name, mode in modes.items()
    }
    return df.withColumns(imputed_cols | {"n_filled": n_filled})


def split_by_type(df: DataFrame, id_col: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """Split the string and non-string columns into two DataFrames that join one-to-one on ``id_col``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    # Generated IDs depend on partitioning and row order, so materialise them to give both outputs the same join key.
    indexed_df = materialize(
        df.select(F.monotonically_increasing_id().alias(id_col), "*")
    )
    return indexed_df.select(id_col, *map(quoted, string_cols)), indexed_df.drop(
        *string_cols
    )
