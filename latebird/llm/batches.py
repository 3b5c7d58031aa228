"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

_CONVERSION_BATCH_SIZE = 32


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges, each no larger than ``limit`` plus the size of its last row."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a NumPy buffer as an Arrow binary array, split at ``offsets`` given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_SIZE):
            yield from batch.slice(start, _CONVERSION_BATCH_SIZE).to_pylist()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[list[dict]]:
    """Yield each group's rows from a partition sorted by ``key_cols``. Much cheaper than a UDF call per small group."""
    return (
        list(group) for _, group in groupby(iter_rows(batches), itemgetter(*key_cols))
    )
