"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from latebird.session import shuffle_partitions
from latebird.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Keys with at least this many rows are salted, most frequent first. Unsalted keys still join correctly.
HOT_KEY_ROWS = 10_000
MAX_SALTED_KEYS = 1_000

# Maximum size of the Bloom filter built from the join keys of a table that is too large to broadcast.
MAX_BITMAP_BYTES = 64 << 20

# Number of bits per bucket (page) in Spark's bitmap functions.
_PAGE_BITS = 1 << 15
_BITS_PER_KEY = 64

_HOT_KEY_SAMPLE_FRACTION = 0.01
_HASH_ENTRY_BYTES = 32


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(dtype, StructType):
        n_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            F.lit(0),
        )
    elif isinstance(dtype, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(8).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return F.coalesce(n_bytes, F.lit(0)) + 16


def _estimate_table_size(table: DataFrame) -> tuple[int, int]:
    rows = table.select(F.struct("*").alias("row"))
    n_rows, n_bytes = rows.select(
        F.count("*"), F.sum(_estimate_value_bytes(F.col("row"), table.schema))
    ).first()
    return n_rows, (n_bytes or 0) + n_rows * _HASH_ENTRY_BYTES


def _find_hot_keys(df: DataFrame, key_expr: Column) -> list:
    counts = (
        df.select(key_expr.alias("value"))
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("value")
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION)
    return [
        row.value for row in hot_keys.orderBy(F.desc("count")).take(MAX_SALTED_KEYS)
    ]


def _salted_join(
    facts: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*key)
    is_hot = key_hash.isin(_find_hot_keys(facts, key_hash))
    n_salts = F.when(is_hot, shuffle_partitions(facts.sparkSession)).otherwise(1)
    salted = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, key: Sequence[str], n_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling them, into possible matches and definite non-matches for ``table``.

    Each key in ``table`` is hashed to one of ``n_bits`` bits, and only the bitmap is broadcast. The join key
    columns must have the same types on both sides so that equal keys have equal hashes.
    """
    bit_index = F.pmod(F.xxhash64(*key), n_bits) + 1
    position_cols = {
        "_page": F.bitmap_bucket_number(bit_index),
        "_bit": F.bitmap_bit_position(bit_index).cast("int"),
    }
    bitmaps = (
        table.withColumns(position_cols)
        .groupBy("_page")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    probed = facts.withColumns(position_cols).join(
        F.broadcast(materialize(bitmaps)), "_page", "left"
    )
    is_set = F.expr(
        "bit_get(int(conv(hex(substring(_bitmap, shiftright(_bit, 3) + 1, 1)), 16, 10)), _bit % 8) <=> 1"
    )
    return tuple(
        probed.filter(condition).drop(*position_cols, "_bitmap")
        for condition in (is_set, ~is_set)
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    screen: bool | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join against a lookup ``table`` with unique keys.

    The table is scanned first to estimate its size, so it should be cheap to recompute. A small table is broadcast.
    Otherwise both sides are shuffled, and hot keys are salted across all partitions. With ``screen``, the default
    for all but left joins, a Bloom filter excludes unmatched facts from the shuffle; it is skipped when there are
    more keys than bits. With the filter, a left or anti join reads ``facts`` twice, so it must be deterministic.
    """
    n_keys, n_bytes = _estimate_table_size(table)
    if n_bytes <= max_broadcast_bytes:
        return facts.join(F.broadcast(table), list(key), how)
    n_bits = min(n_keys * _BITS_PER_KEY, 8 * MAX_BITMAP_BYTES)
    screen = how != "left" if screen is None else screen
    if (
        not screen
        or n_keys > n_bits
        or facts.select(*key).dtypes != table.select(*key).dtypes
    ):
        return _salted_join(facts, table, key, how)
    candidates, unmatched = split_by_bloom_filter(facts, table, key, n_bits)
    joined = _salted_join(candidates, table, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def backward_fill(
    df: DataFrame, value_col: str, key: Sequence[str], time_col: str
) -> DataFrame:
    """Fill nulls with the key's next non-null value in time, like a forward as-of join without pairing rows.

    Requires one row per non-null key and timezone-naive timestamp. Each key's rows are split into one-minute
    buckets that are filled independently; only the first value of each bucket is propagated to earlier ones.
    """
    keys = [*key, "_minute"]
    minute = F.expr(
        f"unix_date(date({time_col})) * 1440L + hour({time_col}) * 60 + minute({time_col})"
    )
    bucketed = df.withColumn("_minute", minute)
    later_minutes = (
        Window.partitionBy(*key)
        .orderBy(F.desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = (
        bucketed.groupBy(*keys)
        .agg(
            F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(time_col))).alias(
                "first"
            )
        )
        .select(
            *keys, F.last("first", ignorenulls=True).over(later_minutes).alias("_later")
        )
    )
    minute_window = Window.partitionBy(*keys).orderBy(F.desc(time_col))
    return (
        bucketed.withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(minute_window)
        )
        .join(fill_values, keys)
        .withColumn(value_col, F.coalesce(value_col, "_later"))
        .select(*df.columns)
    )
