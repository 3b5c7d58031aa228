"""Exact pairwise sums for many integer columns, computed by matrix multiplication within each task.

Thirteen columns would need several hundred SQL aggregates, far beyond Spark's whole-stage codegen limit. Instead,
each task multiplies its Arrow batches with NumPy and emits one row of partial sums per pair for Spark to aggregate.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import quoted, require_integers

# The sum of 2^20 products of 16-bit digits is below 2^53, so float64 arithmetic is exact.
_DIGIT_BITS = 16
_ROWS_PER_PRODUCT = 1 << 20


class PairwiseSums(NamedTuple):
    """Matrices of Python integers. Entry ``[i, j]`` covers the rows where columns i and j are both non-null."""

    counts: np.ndarray
    totals: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _split_digits(values: np.ndarray) -> list[np.ndarray]:
    digits = []
    while np.abs(values).max() >> _DIGIT_BITS:
        digits.append(values & ((1 << _DIGIT_BITS) - 1))
        values = values >> _DIGIT_BITS
    return [digit.astype(float) for digit in (*digits, values)]


def _exact_matmul(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    return sum(
        (a @ b.T).astype(np.int64).astype(object) << (_DIGIT_BITS * (i + j))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    )


def _batch_sums(batch: pa.RecordBatch) -> np.ndarray:
    validity = [
        np.array(
            [
                column.is_valid().to_numpy(zero_copy_only=False)
                for column in batch.columns
            ],
            dtype=float,
        )
    ]
    filled = np.array(
        [column.fill_null(0).to_numpy() for column in batch.columns], dtype=np.int64
    )
    values = _split_digits(filled)
    squares = _split_digits(filled * filled)
    operands = [
        (validity, validity),
        (values, validity),
        (squares, validity),
        (values, values),
    ]
    return np.array([_exact_matmul(left, right) for left, right in operands])


def _partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = sum(
        _batch_sums(batch.slice(start, _ROWS_PER_PRODUCT))
        for batch in batches
        for start in range(0, batch.num_rows, _ROWS_PER_PRODUCT)
    )
    if isinstance(sums, np.ndarray):
        arrays = [
            pa.array(list(map(Decimal, matrix.flat)), pa.decimal128(38))
            for matrix in sums
        ]
        yield pa.record_batch(
            [pa.array(range(sums[0].size), pa.int32()), *arrays],
            ["pair", *PairwiseSums._fields],
        )


def compute_pairwise_sums(df: DataFrame, columns: Sequence[str]) -> PairwiseSums:
    """Compute each ordered pair's row count, its first column's sum and sum of squares, and its sum of products."""
    require_integers(df, columns)
    schema = ", ".join(
        ["pair int", *(f"{name} decimal(38)" for name in PairwiseSums._fields)]
    )
    partial_sums = df.select(*map(quoted, columns)).mapInArrow(_partition_sums, schema)
    sums = PairwiseSums(
        *np.zeros((len(PairwiseSums._fields), len(columns), len(columns)), dtype=object)
    )
    for pair, *values in (
        partial_sums.groupBy("pair").agg(*map(F.sum, PairwiseSums._fields)).collect()
    ):
        for matrix, value in zip(sums, values):
            matrix.flat[pair] = int(value)
    return sums
