"""Approximate nearest neighbours by inner product, with a sharded permutation index.

Each vector is represented by its nearest pivots in order. Query blocks are sent to every shard, where the posting
lists of their pivots give footrule distances. The closest candidates are reranked on the original vectors, and the
per-shard top results are merged. Shards and blocks are hash-partitioned by id, so duplicate vectors cause no skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.llm.corpus import share
from latebird.llm.permutation_index import Shard, fit_pivots
from latebird.session import shuffle_partitions
from latebird.sources.storage import materialize

N_NEIGHBOURS = 20

_MIN_QUERIES_PER_BLOCK = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. The pivots and rerank fraction are fitted on ``sample_rows`` rows, but every row is indexed."""

    n_pivots: int = 1024
    prefix_length: int = 64
    sample_rows: int = 8192
    recall: float = 0.98
    shard_rows: int = 16_384
    block_queries: int = 16_384
    least_candidates_per_neighbour: int = 5


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per list."""
    lists = pa.chunked_array(
        lists if isinstance(lists, pa.ChunkedArray) else [lists]
    ).combine_chunks()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


@dataclass(frozen=True)
class PermutationIndex:
    """A materialized table of ``vec_id, vector, permutation`` and the broadcast pivots it refers to."""

    entries: DataFrame
    pivots: Broadcast
    n_rows: int
    settings: IndexSettings

    def search(self, is_query: Column, k: int = N_NEIGHBOURS) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for each row matching ``is_query``, excluding the row itself.

        Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision inner product of the
        original vectors. Ranks start at 1 for the highest score, and ties are broken by ascending ``vec_id``.
        """
        pivots = self.pivots
        min_candidates = self.settings.least_candidates_per_neighbour * k + 1

        def search_shard(queries: pa.Table, entries: pa.Table) -> pa.Table:
            results = {
                "query_id": [np.empty(0, np.int64)],
                "vec_id": [np.empty(0, np.int64)],
                "score": [np.empty(0)],
            }
            if len(queries) and len(entries):
                ids, vectors, permutations = _unpack(
                    entries, pivots.value.points.shape[1], pivots.value.prefix_length
                )
                shard = Shard(pivots.value, vectors, permutations)
                for query_id, query, permutation in zip(
                    *_unpack(queries, vectors.shape[1], permutations.shape[1])
                ):
                    rows = shard.candidates(permutation, min_candidates)
                    rows = rows[ids[rows] != query_id]
                    scores = np.einsum("ij,j->i", vectors[rows], query)
                    top_k = np.lexsort((ids[rows], -scores))[:k]
                    results["query_id"].append(np.full(len(top_k), query_id))
                    results["vec_id"].append(ids[rows[top_k]])
                    results["score"].append(scores[top_k])
            return pa.table(
                {name: np.concatenate(parts) for name, parts in results.items()}
            )

        spark = self.entries.sparkSession
        queries = self.entries.filter(is_query)
        n_shards = max(math.ceil(self.n_rows / self.settings.shard_rows), 1)
        # The index is replicated once per block, so use smaller blocks only when needed to keep all cores busy.
        n_queries = queries.count()
        n_cores = spark.sparkContext.defaultParallelism
        min_blocks = min(
            math.ceil(n_cores / n_shards), n_queries // _MIN_QUERIES_PER_BLOCK
        )
        n_blocks = max(
            math.ceil(n_queries / self.settings.block_queries), min_blocks, 1
        )
        n_tasks = min(n_shards * n_blocks, shuffle_partitions(spark))
        query_blocks = _replicate_across_blocks(
            queries, "block", n_blocks, "shard", n_shards, n_tasks
        )
        shards = _replicate_across_blocks(
            self.entries, "shard", n_shards, "block", n_blocks, n_tasks
        )
        results = query_blocks.cogroup(shards).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _unpack(
    rows: pa.Table, width: int, prefix_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        _to_padded_matrix(rows["vector"], width),
        _to_padded_matrix(rows["permutation"], prefix_length),
    )


def _replicate_across_blocks(
    df: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
    n_tasks: int,
):
    """Hash rows into ``n_buckets`` buckets, replicate each ``n_replicas`` times, and group by ``shard, block``."""
    replicated = df.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}",
        f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
    )
    return replicated.repartition(n_tasks, "shard", "block").groupBy("shard", "block")


def build_index(
    embeddings: DataFrame,
    k: int = N_NEIGHBOURS,
    settings: IndexSettings = IndexSettings(),
) -> PermutationIndex:
    """Index ``(vec_id, embedding)`` rows, calibrated so that searches for ``k`` neighbours reach ``settings.recall``.

    A row is excluded if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_filter_valid_embeddings(embeddings))
    n_rows, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample_hash = F.xxhash64("vec_id", F.lit("sample"))
    sampled = vectors.filter(
        F.pmod(sample_hash, max(n_rows, 1)) < 2 * settings.sample_rows
    ).orderBy(sample_hash)
    sample = (
        _to_padded_matrix(
            sampled.limit(settings.sample_rows).toArrow()["vector"], width
        )
        if n_rows
        else np.ones((1, 1))
    )
    sample_k = max(math.ceil(k * len(sample) / max(n_rows, 1)), 2)
    fitted = fit_pivots(
        sample, settings.n_pivots, settings.prefix_length, sample_k, settings.recall
    )
    pivots = share(spark, fitted)

    def find_nearest_pivots(batch: pa.Array) -> pa.Array:
        permutations = pivots.value.permutations(_to_padded_matrix(batch, width))
        return pa.ListArray.from_arrays(
            np.arange(len(permutations) + 1) * permutations.shape[1],
            permutations.ravel(),
        )

    entries = vectors.withColumn(
        "permutation", F.arrow_udf(find_nearest_pivots, "array<short>")("vector")
    )
    return PermutationIndex(materialize(entries), pivots, n_rows, settings)
