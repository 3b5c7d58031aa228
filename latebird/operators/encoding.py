"""Categorical encoding. Unlike ``StringIndexer``, the index mapping stays in a distributed table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.operators.joins import lookup
from latebird.operators.ordering import with_cumulative_weights
from latebird.sources.storage import materialize


def build_frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a ``(column_name, value, index)`` mapping for each column's non-null values.

    Indexes start at 0 and follow descending frequency, with ties broken by ascending value.
    """
    order_by = [F.desc("n"), F.asc("value")]
    partitioned = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .repartitionByRange("column_name", *order_by)
        .withColumns({"range": F.spark_partition_id(), "one": F.lit(1)})
    )
    # Range boundaries are sampled, so materialize to keep the partition IDs stable before aggregating by them.
    ranked = with_cumulative_weights(
        materialize(partitioned), "one", F.col("range"), order_by, by=["column_name"]
    )
    return materialize(
        ranked.selectExpr("column_name", "value", "int(before) AS index")
    )


def with_category_indexes(
    df: DataFrame, index_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_idx`` from a :func:`build_frequency_index` mapping. Null and unseen values map to null."""
    indexed = df
    for name in columns:
        mapping = index_df.filter(F.col("column_name") == name)
        indexed = lookup(
            indexed,
            mapping.selectExpr(f"value AS {name}", f"index AS {name}_idx"),
            [name],
        )
    return indexed.select(*df.columns, *(f"{name}_idx" for name in columns))


def one_hot_vector(
    numeric_cols: Sequence[str], index_cols: Sequence[str], max_indexes: Sequence[int]
) -> dict[str, Column]:
    """Build a sparse vector's size, indices and values: ``numeric_cols``, then a one-hot block per index column.

    Each block's length is the column's entry in ``max_indexes``. That last category is dropped and encodes as zeros.
    """
    *offsets, size = accumulate(max_indexes, initial=len(numeric_cols))
    entries = [(f"{name} != 0", index, name) for index, name in enumerate(numeric_cols)]
    entries += [
        (f"{name} < {last}", f"{offset} + {name}", 1)
        for name, last, offset in zip(index_cols, max_indexes, offsets)
    ]
    indices = ", ".join(
        f"if({is_set}, int({index}), NULL)" for is_set, index, _ in entries
    )
    values = ", ".join(
        f"if({is_set}, double({value}), NULL)" for is_set, _, value in entries
    )
    return {
        "vector_size": F.lit(size),
        "vector_indices": F.expr(f"array_compact(array({indices}))"),
        "vector_values": F.expr(f"array_compact(array({values}))"),
    }
