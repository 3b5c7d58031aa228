"""End-to-end tests for the corpus pipeline stages."""

import random

import pytest

import corpus_pipeline
from latebird.operators.joins import MAX_BROADCAST_BYTES, lookup
from latebird.sources.storage import materialize
from tests.llm.support import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words=200):
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def ids_after_each_stage(spark, docs):
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, "unused"))
        assert name == "best_fit_packing" or result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(
            sorted(
                -1 if doc_id is None else doc_id
                for (doc_id,) in docs.select("doc_id").collect()
            )
        )
    return ids_by_stage


@pytest.mark.parametrize(
    "lang, broadcast_limit",
    [("en", MAX_BROADCAST_BYTES), (None, MAX_BROADCAST_BYTES), ("en", 0)],
)
def test_each_stage_removes_only_expected_documents(
    spark, monkeypatch, lang, broadcast_limit
):
    # A broadcast limit of 0 forces this small input to use the same join strategy as a large corpus.
    monkeypatch.setattr(lookup, "__defaults__", ("left", broadcast_limit))
    texts = [
        generate_text(1),
        generate_text(1).upper(),
        generate_text(2),
        generate_text(2) + " the end",
        generate_text(3),
        None,
        "",
        "1 2 3",
        generate_text(4, 1200),
    ]
    rows = [(n, text, lang, None, None) for n, text in enumerate(texts)]
    rows += [rows[4], (None, generate_text(5), None, "web", 0)]
    assert ids_after_each_stage(
        spark, with_conflicting_columns(table(spark, rows, SCHEMA))
    ) == [
        [-1, 0, 1, 2, 3, 4, 4, 8],
        [-1, 1, 2, 3, 4, 8],
        [-1, 1, 2, 4, 8],
        [-1, 1, 2, 4, 8, 8],
    ]


def test_all_stages_handle_empty_input(spark):
    assert ids_after_each_stage(spark, table(spark, [], SCHEMA)) == [[]] * 4


def test_packs_most_documents_into_nearly_full_sequences(spark, realistic):
    metric_exprs = (
        "count(DISTINCT doc_id)",
        "sum(length) / count(DISTINCT sequence_id)",
        "every(length(ids) = 4 * length)",
    )
    n_documents, mean_sequence_length, has_ids = (
        corpus_pipeline.run(spark, realistic).selectExpr(*metric_exprs).first()
    )
    assert 800 < n_documents < 927 and mean_sequence_length > 2020 and has_ids
