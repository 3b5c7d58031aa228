"""Tests for near-duplicate detection, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from latebird.llm import set_sketch
from latebird.llm.components import find_connected_components
from latebird.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from latebird.llm.queries import near_duplicate_documents
from latebird.llm.tiles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_dedup(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a] and 0.7 < len(shingles[b]) / len(shingles[a]) < 1.4
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    roots = reference_connected_components(shingles, edges)
    return Counter(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def make_numbered_set(start, stop):
    return {b"%d" % n for n in range(start, stop)}


def test_merged_sketches_equal_sketch_of_union():
    sketch = set_sketch.SetSketcher(64).sketch
    assert (
        set_sketch.merge(
            sketch(make_numbered_set(0, 900)), sketch(make_numbered_set(700, 3000))
        )
        == sketch(make_numbered_set(0, 3000))
    ).all()
    assert not sketch(set()).any()


@pytest.mark.parametrize(
    "start, stop", [(0, 1000), (100, 1100), (0, 4000), (500, 1300), (1000, 2000)]
)
def test_jaccard_estimate_maximises_likelihood_and_approximates_exact_value(
    start, stop
):
    set_a = make_numbered_set(0, 1000)
    set_b = make_numbered_set(start, stop)
    a, b = map(set_sketch.SetSketcher(2000).sketch, (set_a, set_b))
    (estimate,) = set_sketch.estimate_jaccard(
        a, len(set_a), b[None], np.array([len(set_b)])
    )
    u, v = np.array([len(set_a), len(set_b)]) / (len(set_a) + len(set_b))
    j = np.linspace(0, min(u / v, v / u), 2001)[1:-1]
    log_likelihood = (
        (a > b).sum() * np.log(u - v * j)
        + (a < b).sum() * np.log(v - u * j)
        + (a == b).sum() * np.log(j)
    )
    assert estimate == pytest.approx(j[log_likelihood.argmax()], abs=0.002)
    assert estimate == pytest.approx(len(set_a & set_b) / len(set_a | set_b), abs=0.04)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1400)),
        (7, 7),
        (2000, 2001),
        (2001, 2000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = find_connected_components(table(spark, edges, "a long, b long"))
    assert collect_multiset(result) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("width, block", [(2, 200), (2, 6), (5, 6)])
def test_near_duplicates_match_brute_force(spark, width, block):
    rng = random.Random(width)
    dense_base, sparse_base, shared_prefix, chain_words, long_words = (
        random_words(rng, n) for n in (150, 150, 60, 100, 30_000)
    )
    texts = (
        [apply_random_edits(rng, dense_base, 2) for _ in range(150)]
        + [dense_base] * 50
        + [long_words, apply_random_edits(rng, long_words, 40), long_words[:20_000]]
    )
    texts += [apply_random_edits(rng, sparse_base, 22 // width) for _ in range(80)] + [
        sparse_base
    ]
    texts += [
        shared_prefix + random_words(rng, rng.randrange(4, 40)) for _ in range(80)
    ]
    texts += [
        chain_words := apply_random_edits(rng, chain_words, 12 // width)
        for _ in range(40)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-100, 9000), len(texts)), texts))
    result = find_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=width), block
    )
    assert collect_multiset(result) == brute_force_dedup(rows, width)


def test_dedup_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (5, nine_words),
        (3, nine_words[:-2].upper()),
        (3, nine_words[:-2].upper()),
        (None, nine_words),
        (7, "a b c d e f"),
        (7, "z"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (8, None), (9, " "), (None, "y")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[1], *rows[4:], (8, None), (9, " "), (None, "y")]
    )


def test_find_near_duplicates_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_near_duplicates_match_brute_force_on_realistic_data(spark, realistic):
    rows = zip(
        *pq.read_table(f"{realistic}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert collect_multiset(
        near_duplicate_documents(spark, realistic)
    ) == brute_force_dedup(rows, 2)
