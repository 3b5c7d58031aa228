"""Hierarchical best-fit packing of token pieces into training sequences.

Partitions of bounded size are packed independently using best-fit decreasing. Nearly full bins are final.
Underfull bins are promoted up a partition merge tree, where each becomes an item in the next best-fit round.
Packing uses only the lengths; the tokens are joined to their placements at the end.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm.pieces import CONTEXT_TOKENS
from latebird.operators.joins import lookup
from latebird.sources.storage import materialize, materialize_steps

PARTITION_ITEMS = 100_000
FAN_IN = 16
FILL_THRESHOLD = 0.99

_PLACEMENT_SCHEMA = (
    "item long, bin long, offset long, fill long, goes_up boolean, part long"
)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that fits it. Return the items' bin ids and offsets.

    A bin's id is the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack_round(
    items: DataFrame, capacity: int, fill_threshold: float, max_promoted: int
) -> DataFrame:
    """Pack each ``part`` independently. A bin takes the id of its first item, whose row flags it for promotion."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("tie_break", "ascending")])
        ids = table["item"].to_numpy()
        lengths = table["length"].fill_null(0).to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"Every piece must have a length from 1 to {capacity}")
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths, len(ids)).astype(np.int64)
        underfull = np.flatnonzero((fills > 0) & (fills < fill_threshold * capacity))
        is_promoted = np.zeros(len(ids), bool)
        is_promoted[
            underfull[np.argsort(fills[underfull], kind="stable")[:max_promoted]]
        ] = True
        columns = {
            "item": ids,
            "bin": ids[bins],
            "offset": offsets,
            "fill": fills,
            "goes_up": is_promoted,
        }
        return pa.table(columns | {"part": table["part"]})

    return materialize(
        items.groupBy("part").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def _assign_bins(
    items: DataFrame,
    n_parts: int,
    capacity: int,
    fill_threshold: float,
    max_promoted: int,
) -> DataFrame:
    """Run packing rounds recursively and return the final ``bin`` and ``offset`` of each ``item``."""
    placements = _pack_round(items, capacity, fill_threshold, max_promoted)
    if n_parts == 1:
        return placements.select("item", "bin", "offset")
    promoted_bins = placements.filter("goes_up").selectExpr(
        "item", "fill AS length", "item AS tie_break", f"part DIV {FAN_IN} AS part"
    )
    parent_placements = _assign_bins(
        promoted_bins,
        math.ceil(n_parts / FAN_IN),
        capacity,
        fill_threshold,
        max_promoted,
    )
    return placements.join(
        parent_placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack(
    pieces: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    partition_items: int = PARTITION_ITEMS,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that sequences are contiguous and within ``capacity``.

    Existing columns with those names are replaced and others pass through. Every row is placed exactly once,
    including duplicates; length ties are broken by a row hash. Raises if a ``length`` is null or not between 1 and
    ``capacity``. No task packs much more than ``partition_items``: each partition promotes up to ``1 / FAN_IN`` of
    that many bins, emptiest first, and its other bins are final. Best fit leaves at most one of them half empty.
    """
    row_struct = F.struct("*")
    with_ids = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        F.xxhash64(row_struct).alias("tie_break"),
        row_struct.alias("piece"),
    )
    materialized = materialize(with_ids)
    n_parts = max(math.ceil(materialized.count() / partition_items), 1)
    items = materialized.selectExpr(
        "item",
        "bigint(piece.length) AS length",
        "tie_break",
        f"pmod(xxhash64(item), {n_parts}) AS part",
    )
    spark = pieces.sparkSession
    max_promoted = math.ceil(partition_items / FAN_IN)
    placements = materialize_steps(
        spark,
        lambda: _assign_bins(items, n_parts, capacity, fill_threshold, max_promoted),
    )
    packed = lookup(materialized, placements, ["item"], "inner", screen=False)
    return packed.select("piece.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id, length, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
