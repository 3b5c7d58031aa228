"""Tests for approximate nearest neighbour search, using brute-force search as the reference."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from latebird.llm.neighbours import IndexSettings, build_index
from latebird.llm.permutation_index import Shard, fit_pivots
from latebird.llm.queries import nearest_embeddings
from tests.llm.support import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours_df, vectors, k=20):
    """Return recall@k, asserting that each query has k neighbours in rank order with exact scores."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], abs=1e-9
        )
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        exact_ranking = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(exact_ranking[exact_ranking != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_inverted_index_computes_footrule_distance():
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    pivots = fit_pivots(vectors, n_pivots=30, prefix_length=6, n_wanted=3, recall=0.9)
    permutations = pivots.permutations(vectors)
    positions = np.minimum(np.argsort(-vectors @ pivots.points.T).argsort(), 6)
    expected = np.abs(positions - positions[77]).sum(axis=1)
    assert (
        Shard(pivots, vectors, permutations).footrule(permutations[77]).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "uneven lengths", "a third are copies"]
)
def test_recall_across_multiple_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(15, 32))[rng.integers(15, size=6000)]
    elif kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, size=(6000, 1))
    elif kind == "a third are copies":
        vectors[::3] = vectors[0]
    settings = IndexSettings(sample_rows=2000, shard_rows=2500, block_queries=120)
    index = build_index(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA),
        settings=settings,
    )
    assert index.entries.count() == 6000 and index.pivots.value.rerank_share < 0.3
    assert recall(index.search(F.col("vec_id") % 20 == 0), vectors) >= 0.93


def test_search_skips_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (7, [3.0, 0.0]),
        (5, [3.0]),
        (9, [1.0, 2.0]),
        (3, [-1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), ["vector", "shard", "score", "rank"]
    )
    result = build_index(embeddings).search(F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 9, 5),
        (0, 2, 5, 3),
        (0, 3, 7, 3),
        (0, 4, 3, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        build_index(table(spark, rows, EMBEDDINGS_SCHEMA))
        .search(F.col("vec_id") % 20 == 0)
        .collect()
        == []
    )


def test_recall_on_realistic_data(spark, realistic):
    vectors = np.array(
        pq.read_table(f"{realistic}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert recall(nearest_embeddings(spark, realistic), vectors) >= 0.93
