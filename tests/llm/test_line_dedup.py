"""Tests for line deduplication, using a brute-force reference that compares each line with all earlier lines."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from latebird.llm.line_dedup import _JaccardBounds, _build_token_sets, dedup_lines
from latebird.llm.queries import documents_without_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    apply_random_edits,
    random_words,
    uses_python_workers,
    table,
    with_conflicting_columns,
)


def brute_force_dedup(rows, percent=80):
    seen_token_sets, result = [], Counter()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            tokens = frozenset(line.encode().split())
            candidates = (
                seen
                for seen in seen_token_sets
                if percent * len(seen) <= 100 * len(tokens)
            )
            if not any(
                (100 + percent) * len(tokens & seen)
                >= percent * (len(tokens) + len(seen))
                for seen in candidates
            ):
                retained_lines.append(line)
            if tokens:
                seen_token_sets.append(tokens)
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_dedup_lines_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    sizes = (1, 2, 4, 5, 9, 10, 30, 70, 140, 400)
    originals = [
        random_words(rng, n, vocab_size) for n in sizes for vocab_size in (12, 900)
    ]
    lines = [
        apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 3))
        for words in originals
        for _ in range(25)
    ]
    lines += [apply_random_edits(rng, originals[13], 2) for _ in range(250)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS], start=-20))
    assert collect_multiset(
        dedup_lines(table(spark, rows), percent)
    ) == brute_force_dedup(rows, percent)


def test_dedup_lines_matches_hand_computed_result(spark):
    rows = [
        (None, "p q"),
        (1, "a b c d\n\nd  c\tb a\r"),
        (2, "a b c d e\n\nb c d e\nq p"),
        (3, "x y z\nx y z"),
        (3, "x y z\nx y z"),
        (4, "a b c\n \nA B C D"),
    ]
    result = dedup_lines(with_conflicting_columns(table(spark, rows)))
    assert not uses_python_workers(result)
    assert collect_multiset(result) == {
        (None, "p q", 1, 0): 1,
        (1, "a b c d\n", 3, 1): 1,
        (2, "", 4, 3): 1,
        (3, "x y z", 2, 1): 2,
        (4, "a b c\n \nA B C D", 3, 0): 1,
    }


def test_compares_long_lines_without_truncation(spark):
    words = [f"w{n}" for n in range(60_000)]
    lines = [words[:50_000], words[:40_000], words[10_001:50_000]]
    result = dedup_lines(table(spark, list(enumerate(map(" ".join, lines)))))
    assert collect_multiset(result.select("doc_id", "n_removed")) == Counter(
        [(0, 0), (1, 1), (2, 0)]
    )


def test_detects_duplicates_at_exact_threshold_across_line_lengths(spark):
    def make_line(n, n_shared, n_unique, side):
        return " ".join(
            [
                *(f"{n}s{i}" for i in range(n_shared)),
                *(f"{n}{side}rare{i}" for i in range(n_unique)),
            ]
        )

    token_counts = [
        (4 * k, n_unique, k - n_unique)
        for k in range(1, 60)
        for n_unique in {0, k // 2, k}
    ]
    texts = [
        f"{make_line(n, n_shared, a, 'a')}\n{make_line(n, n_shared, b, 'b')}"
        for n, (n_shared, a, b) in enumerate(token_counts)
    ]
    assert collect_multiset(
        dedup_lines(table(spark, list(enumerate(texts)))).select("n_removed")
    ) == {(1,): len(token_counts)}


def test_token_rarity_lookup_is_not_projected_into_every_row(spark):
    token_sets = _build_token_sets(table(spark, [(1, "a b")]), _JaccardBounds(80))
    assert (
        " AS rarities"
        not in token_sets._jdf.queryExecution().optimizedPlan().toString()
        and not uses_python_workers(token_sets)
    )


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(table(spark, [])).isEmpty()


def test_dedup_lines_matches_brute_force_on_realistic_data(spark, realistic):
    rows = zip(
        *pq.read_table(f"{realistic}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert collect_multiset(
        documents_without_repeated_lines(spark, realistic)
    ) == brute_force_dedup(rows)
