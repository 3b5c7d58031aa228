"""Near-duplicate detection with SetSketch registers.

Texts with the same word sequence collapse into one node. Nodes whose registers match across a band share an LSH
bucket. Within a bucket, a likelihood estimate from all registers selects the pairs to verify on full shingle sets.

Buckets are never collected in full or expanded into pairs. Candidates are compared in tiles of bounded size, which
return only the edges needed to connect them, in two rounds. First, each node is compared with its hub, the smallest
node in its buckets, which connects large duplicate clusters in linear time. Then buckets that still span multiple
components are tiled to cover all their unconnected pairs, so no edge is missed.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm.batches import iter_sorted_groups
from latebird.llm.components import find_connected_components
from latebird.llm.corpus import filter_kept_rows, row_key, repartition_if_small
from latebird.llm.set_sketch import REGISTER, SetSketcher
from latebird.llm.tiles import SimilarityConfig, Tile, tokenize_words
from latebird.operators.joins import lookup
from latebird.session import shuffle_partitions
from latebird.sources.storage import materialize, materialize_steps

BLOCK_DOCUMENTS = 200

# A tile holds at most two blocks. A document's weight in a block is 1, plus 1 per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 2000
_ROWS_PER_BATCH = 10_000

# In the hub round, smaller tiles spread a large cluster over more tasks without further replicating member texts.
_HUB_TILE_SIZE = 48


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    sketcher = SetSketcher(similarity.n_registers)
    for batch in batches:
        digests, shingle_counts, registers = [], [], []
        for text in batch["text"]:
            words = tokenize_words(text.as_py())
            shingles = similarity.shingles(words)
            digests.append(hashlib.sha256(b" ".join(words)).digest()[:16])
            shingle_counts.append(len(shingles))
            registers.append(sketcher.sketch(shingles).tobytes())
        sketches = {
            "words": digests,
            "n_shingles": shingle_counts,
            "registers": registers,
        }
        yield pa.record_batch({"row_key": batch["row_key"]} | sketches)


def _apply_per_tile(
    df: DataFrame, func: Callable[[list[dict]], Iterable], left_col: str, right_col: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile`` and return its integer pairs as two columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = []
        for tile in iter_sorted_groups(batches, "tile"):
            pairs += func(tile)
            if len(pairs) >= _ROWS_PER_BATCH:
                yield pa.record_batch(
                    list(map(list, zip(*pairs))), [left_col, right_col]
                )
                pairs = []
        if pairs:
            yield pa.record_batch(list(map(list, zip(*pairs))), [left_col, right_col])

    # This stage is compute-heavy for its data size, so set the partition count explicitly.
    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        process_partition, f"{left_col} long, {right_col} long"
    )


def _verify_candidate_edges(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_rows = assignments.join(candidates, "node")
    return _apply_per_tile(
        tile_rows, lambda tile: Tile(tile, similarity).links(), "one", "other"
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket, band, hub, node, share`` for each member of every LSH bucket with more than one node."""
    band_bytes = similarity.band_size * REGISTER.itemsize
    postings = nodes.selectExpr(
        "*", f"explode(sequence(0, {similarity.n_bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "node",
        f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT_UNIT} AS share",
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return lookup(
        postings,
        materialize(buckets.filter("size > 1").drop("size")),
        ["bucket"],
        "inner",
    )


def _assign_tiles_by_hub(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each node to tiles with its smallest hub. Large clusters span tiles that overlap to stay connected."""
    node_hubs = materialize(
        members.filter("node != hub")
        .groupBy("node", "share")
        .agg(F.min("hub").alias("hub"))
    )
    n_tiles_expr = f"if(sum(share) <= {block_size}, 1, ceil(2 * sum(share) / {block_size})) AS n_tiles"
    hubs = materialize(node_hubs.groupBy("hub").agg(F.expr(n_tiles_expr)))
    tiles_expr = "array_distinct(array(pmod(xxhash64(node, 1), n_tiles), pmod(xxhash64(node, 2), n_tiles)))"
    assignments = node_hubs.join(hubs, "hub").selectExpr(
        "hub", "node", f"explode({tiles_expr}) AS number"
    )
    assignments = assignments.union(
        hubs.selectExpr("hub", "hub AS node", "explode(sequence(0, n_tiles - 1))")
    )
    return assignments.selectExpr(
        "xxhash64(hub, number) AS tile", "node", "node AS label"
    )


def _assign_tiles_by_bucket(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Assign each bucket's nodes to tiles so that every pair from different components shares a tile.

    A large bucket is split into blocks, with separate blocks for its largest component. Every pair of blocks shares
    a tile, except pairs within that component, which are already connected.
    """
    labelled = lookup(members, roots, ["node"]).withColumn(
        "label", F.coalesce("root", "node")
    )
    buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("share").alias("share"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("share", "label")).alias("main"),
            F.sum("share").alias("total"),
        )
        .filter("total > main.share")
        .selectExpr(
            "bucket",
            "main.label AS main",
            f"total <= {2 * block_size} AS fits_one_tile",
            f"ceil((total - main.share) / {block_size}) AS n_rest",
            f"ceil(main.share / {block_size}) AS n_main",
        )
    )
    block_expr = "if(label = main, n_rest + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_rest))"
    paired_blocks_expr = (
        "array_remove(sequence(0, n_rest + if(label = main, 0, n_main) - 1), own)"
    )
    return (
        lookup(labelled, materialize(buckets), ["bucket"], "inner")
        .withColumn("own", F.expr(f"if(fits_one_tile, 0, {block_expr})"))
        .withColumn(
            "partner",
            F.expr(f"explode(if(fits_one_tile, array(own), {paired_blocks_expr}))"),
        )
        .selectExpr(
            "xxhash64(bucket, least(own, partner), greatest(own, partner)) AS tile",
            "band",
            "node",
            "label",
        )
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is the smallest node in its component."""
    members = materialize(_find_shared_buckets(nodes, similarity))
    candidate_nodes = materialize(
        nodes.join(members.select("node").distinct(), "node", "left_semi").drop("words")
    )
    texts = lookup(
        docs.select(row_key(), "text"), candidate_nodes, ["row_key"], "inner"
    )
    candidates = materialize(texts.drop("row_key").dropDuplicates(["node"]))
    hub_assignments = _assign_tiles_by_hub(members, min(block_size, _HUB_TILE_SIZE))
    roots = find_connected_components(
        _verify_candidate_edges(hub_assignments, candidates, similarity)
    )

    def prefilter_tile(rows: list[dict]) -> list[tuple[int, int]]:
        rows_to_verify = Tile(rows, similarity).worth_reading(
            min(row["band"] for row in rows)
        )
        return [(row["tile"], row["node"]) for row in rows_to_verify]

    sketches = lookup(
        _assign_tiles_by_bucket(members, roots, block_size),
        candidate_nodes.drop("row_key"),
        ["node"],
        "inner",
    )
    assignments = lookup(
        materialize(_apply_per_tile(sketches, prefilter_tile, "tile", "node")),
        roots,
        ["node"],
    )
    assignments = assignments.selectExpr(
        "tile", "node", "coalesce(root, node) AS label"
    )
    return find_connected_components(
        roots.union(_verify_candidate_edges(assignments, candidates, similarity))
    )


def _flag_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    schema = "row_key struct<doc_id: long, hash: long>, words binary, n_shingles long, registers binary"
    sketched = repartition_if_small(docs.select(row_key(), "text")).mapInArrow(
        partial(_compute_sketches, similarity=similarity), schema
    )
    rows = materialize(sketched.withColumn("node", F.monotonically_increasing_id()))
    first_row = F.min(
        F.struct(
            F.isnull("row_key.doc_id").alias("no_id"),
            "row_key",
            "node",
            "n_shingles",
            "registers",
        )
    )
    grouped = (
        rows.filter("n_shingles > 0")
        .groupBy("words")
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
    )
    nodes = materialize(grouped.select("words", "copies", "first.*"))
    roots = materialize_steps(
        docs.sparkSession,
        lambda: _find_component_roots(
            docs, nodes.drop("copies", "no_id"), similarity, block_size
        ),
    )

    labelled = lookup(nodes.drop("registers"), roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    components = labelled.groupBy("root").agg(
        F.expr("min(struct(no_id, row_key)).row_key AS keeper"), F.sum("copies")
    )
    canonical_keys = materialize(
        components.filter(F.col("sum(copies)") > 1).select("root", "keeper")
    )
    canonical_by_digest = materialize(
        lookup(labelled, canonical_keys, ["root"], "inner").select("words", "keeper")
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return lookup(rows.drop("registers"), canonical_by_digest, ["words"]).select(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (F.col("row_key") == canonical_key).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` for each ``(doc_id, text)`` row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at or above the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept; null ids sort last.
    Texts that are null or have no words are never linked. Identical rows get the same result.
    ``block_documents`` bounds the work per task and does not affect the result.
    """
    return _flag_duplicates(docs, similarity, block_documents).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    return filter_kept_rows(docs, _flag_duplicates(docs, similarity, BLOCK_DOCUMENTS))
