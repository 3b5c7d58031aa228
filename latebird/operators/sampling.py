"""Deterministic sampling and splitting based on a seed and row content, independent of row order."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import quoted, row_hash
from latebird.operators.ordering import count_duplicates, expand_duplicates

_BITS_PER_PASS = 12
MAX_ROWS_TO_SORT = 50_000


def _find_sample_threshold(
    hashed: DataFrame, fraction: float, max_rows_to_sort: int
) -> tuple[int, int, int] | None:
    """Return the cutoff hash for the lowest ``fraction``, the number of rows tied at it, and how many to sample.

    Uses radix selection over histograms of increasingly long prefixes, so only hashes near the cutoff are sorted.
    """
    shift, n_candidates, n_needed = 64, math.inf, None
    while shift:
        shift = max(shift - _BITS_PER_PASS, 0) if n_candidates > max_rows_to_sort else 0
        prefix = F.shiftright("_draw", shift)
        histogram = sorted(hashed.groupBy(prefix).count().collect())
        if n_needed is None:
            n_needed = round(
                Fraction(str(fraction)) * sum(count for _, count in histogram)
            )
        if not n_needed:
            return None
        for cutoff, n_candidates in histogram:
            if n_candidates >= n_needed:
                break
            n_needed -= n_candidates
        hashed = hashed.filter(prefix == cutoff)
    return cutoff, n_candidates, n_needed


def exact_sample(
    df: DataFrame, fraction: float, seed: int, max_rows_to_sort: int = MAX_ROWS_TO_SORT
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounding the sample size half to even.

    Each row, including each duplicate, gets its own 64-bit content-based hash, and the lowest hashes are selected.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    columns = [quoted(name) for name in df.columns]
    sample_hash = F.col("_draw")
    row_counts = count_duplicates(df.withColumn("_hash", row_hash(df.columns, seed)))
    hashed = expand_duplicates(row_counts).withColumn(
        "_draw", F.xxhash64("_hash", "copy")
    )
    threshold = _find_sample_threshold(hashed, fraction, max_rows_to_sort)
    if not threshold:
        return df.limit(0)
    cutoff, n_tied, n_needed = threshold
    if n_tied == n_needed:
        return hashed.filter(sample_hash <= cutoff).select(*columns)
    selected_ties = (
        hashed.filter(sample_hash == cutoff).orderBy(*columns).limit(n_needed)
    )
    return (
        hashed.filter(sample_hash < cutoff).unionByName(selected_ties).select(*columns)
    )


def _hash(key: str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def hash_uniform(key: str, seed: int, salt: str = "sample") -> Column:
    """Hash the ``key`` column to a uniform value in [0, 1). Each ``salt`` gives independent values.

    Filtering for values below a fraction samples approximately that fraction of the rows without a shuffle.
    """
    return F.pmod(_hash(key, seed, salt), 1 << 32) / (1 << 32)


def assign_fold(key: str, n_folds: int, seed: int, train_share: float = 1.0) -> Column:
    """Assign a zero-based fold to training rows and null to all other rows, based on a hash of the ``key`` column."""
    is_training = hash_uniform(key, seed, "subset") < train_share
    return F.when(is_training, F.pmod(_hash(key, seed, "fold"), n_folds).cast("int"))
