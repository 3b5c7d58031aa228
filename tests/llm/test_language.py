"""Tests for language identification: Viterbi decoding against brute force, and accuracy on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from latebird.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from latebird.llm.queries import document_languages
from latebird.llm.viterbi import viterbi_decode
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"

# Synthetic test sentences.
ENGLISH = "the weather was fine and they thought that they would walk through the woods with their children"
GERMAN = "das Wetter war schön und sie dachten dass sie mit ihren Kindern durch den Wald spazieren würden"
RUSSIAN = "погода была хорошая и они решили погулять по лесу со своими детьми"
HINDI = "मौसम अच्छा था और उन्होंने बच्चों के साथ जंगल में घूमने की सोची"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (HINDI, "hi"),
        (None, "en"),
        ("1", "xx"),
    ]
    return fit_language_model(table(spark, [*rows, (GERMAN, None)], LABELLED_SCHEMA))


def predict_languages(spark, model, texts, **options):
    docs = table(spark, list(enumerate(texts))).select(
        "doc_id", identify_language(spark, model, "text", **options)
    )
    return [prediction for _, prediction in sorted(docs.collect())]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_decode_finds_highest_scoring_path(penalty):
    lengths = np.array([3, 0, 6, 1, 6, 2, 0, 5])
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    labels = viterbi_decode(scores, lengths, penalty)

    def score_path(path, start):
        emission_score = sum(
            scores[label, position] for position, label in enumerate(path, start)
        )
        return emission_score - penalty * np.count_nonzero(np.diff(path))

    for start, stop in pairwise([0, *lengths.cumsum()]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(labels[start:stop], start) == pytest.approx(best_score)


def test_splits_multilingual_text_into_spans(spark, model):
    text = f"🙂 {ENGLISH}, {ENGLISH.upper()}! 42 {GERMAN}. {RUSSIAN} ({HINDI})"
    (prediction,) = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.stop]) for span in prediction.spans] == [
        ("en", f"{ENGLISH}, {ENGLISH.upper()}"),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("hi", HINDI),
    ]
    assert prediction.lang == "en" and 0.4 < prediction.score < 0.5


def test_switch_penalty_suppresses_single_word_span_unless_script_differs(spark, model):
    texts = [f"{ENGLISH} spazieren {ENGLISH}", f"{ENGLISH} и {ENGLISH}"]
    assert [
        len(prediction.spans) for prediction in predict_languages(spark, model, texts)
    ] == [1, 3]
    assert len(predict_languages(spark, model, texts, switch_penalty=2.0)[0].spans) == 3


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ?", "\u0301", "漢字", f"{GERMAN} " * 3000]
    predictions = predict_languages(spark, model, texts)
    assert [prediction.lang == "und" for prediction in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    assert (
        predictions[-2].lang,
        predictions[-2].score,
        predictions[-1].lang,
        predictions[-1].score,
    ) == ("de", 0, "de", 1)


def test_filter_keeps_high_confidence_texts_and_preserves_schema(spark, model):
    rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, RUSSIAN),
        (2, None),
        (3, "404"),
        (4, "漢字漢字漢字 the"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes and sorted(
        row.text for row in filtered_df.collect()
    ) == [ENGLISH, ENGLISH, RUSSIAN]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert [
        (prediction.lang, prediction.score)
        for prediction in predict_languages(spark, empty_model, [ENGLISH])
    ] == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []


def test_accuracy_on_held_out_documents(spark, realistic):
    labels_df = spark.read.parquet(f"{realistic}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, realistic)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    n, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n > 300 and accuracy > 0.97
