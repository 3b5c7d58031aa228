"""Language identification with support for mixed-language texts.

Each word's script narrows down its candidate languages, which are scored by naive Bayes over hashed character
n-grams. Viterbi decoding with a language-switch penalty turns those scores into spans, and the language covering
the most letters is the text's primary language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.llm.batches import (
    split_ranges_by_size,
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
)
from latebird.llm.corpus import share, repartition_if_small, null_as_empty
from latebird.llm.scripts import MARK, N_SCRIPT_CODES, NO_LETTER, build_script_table
from latebird.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5

# A language is considered to use a script if at least this fraction of its words are in that script.
MIN_SCRIPT_SHARE = 0.02

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_MAX_EVIDENCE_PER_WORD = 8.0
_EXCLUDED_SCORE = -1e4
_SCORED_BYTES_PER_CALL = 8 << 20

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, stop: long, lang: string>>"


class _WordBatch:
    """A batch of texts tokenized into lowercase words: runs of same-script letters and their combining marks."""

    def __init__(self, texts: pa.Array, scripts: np.ndarray):
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *lowered, ""]).encode("utf-32-le"), "<u4"
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in lowered]) + 1
        script_ids = scripts[code_points]
        if (script_ids == MARK).any():
            script_ids = script_ids[
                np.maximum.accumulate(
                    np.where(script_ids == MARK, 0, np.arange(len(script_ids)))
                )
            ]
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        start_indices = np.flatnonzero(script_ids[boundaries] != NO_LETTER)
        word_starts = boundaries[start_indices]
        self.per_text = np.diff(np.searchsorted(word_starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start = word_starts - text_starts[self.text]
        self.length = boundaries[start_indices + 1] - word_starts
        encoded = to_binary_array(
            code_points[script_ids != NO_LETTER], lengths_to_offsets(self.length)
        ).dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        data, offsets = get_string_buffers(encoded.dictionary)
        self._letters = data.view("<u4")
        self._offsets = offsets // 4
        self.script_of_spelling = scripts[self._letters[self._offsets[:-1]]]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the vocabulary ids and feature ids of all n-grams for each n. Words are zero-padded at both ends."""
        padded = np.insert(self._letters, np.repeat(self._offsets, 2)[1:-1], 0)
        vocab_ids = np.repeat(
            np.arange(len(self._offsets) - 1), np.diff(self._offsets) + 2
        )
        hashes = np.ones(len(padded) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ padded[offset:]) * np.uint32(
                0x9E3779B1
            )
            within_word = vocab_ids[offset:] == vocab_ids[: len(hashes)]
            yield vocab_ids[offset:][within_word], (
                hashes[within_word] >> (32 - _FEATURE_BITS)
            ).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model parameters with one row per language. At most 64 MB, regardless of corpus size."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    scripts: np.ndarray

    def _word_scores(self, words: _WordBatch) -> np.ndarray:
        scores = np.zeros(
            (len(self.languages), len(words.script_of_spelling)), np.float32
        )
        for vocab_ids, feature_ids in words.ngrams():
            for total, weights in zip(scores, self.log_probabilities):
                total += (
                    np.bincount(vocab_ids, weights[feature_ids], len(total))
                    / _MAX_NGRAM_LENGTH
                )
        is_candidate = self.uses_script[:, words.script_of_spelling]
        scores -= scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores, -_MAX_EVIDENCE_PER_WORD),
            np.float32(_EXCLUDED_SCORE),
        )
        return np.take(scores * is_candidate.any(axis=0), words.spelling, axis=1)

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Predict the language, score and spans of each text. Texts must be non-null."""
        words = _WordBatch(texts, self.scripts)
        language_names = pa.array(self.languages)
        scores = self._word_scores(words)
        labels = viterbi_decode(scores, words.per_text, switch_penalty)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text, values, len(texts))

        known_letters = (
            words.length
            * self.uses_script.any(axis=0)[words.script_of_spelling][words.spelling]
        )
        letter_counts = np.stack(
            [
                sum_by_text(known_letters * (labels == label))
                for label in range(len(language_names))
            ]
        )
        primary_labels = letter_counts.argmax(axis=0)
        logits = np.stack(
            [
                sum_by_text(row)
                for row in scores * (labels == primary_labels[words.text])
            ]
        )
        likelihoods = np.exp(logits - logits.max(axis=0))
        confidence = likelihoods[
            primary_labels, np.arange(len(texts))
        ] / likelihoods.sum(axis=0)
        coverage = letter_counts.max(axis=0) / np.maximum(sum_by_text(words.length), 1)

        first_word = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(words.text, prepend=-1)
        )
        last_word = np.append(first_word, len(labels))[1:] - 1
        fields = [
            words.start[first_word],
            words.start[last_word] + words.length[last_word],
            language_names.take(labels[first_word]),
        ]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(words.text[first_word], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(fields, ["start", "stop", "lang"]),
        )
        language = pc.if_else(
            words.per_text > 0, language_names.take(primary_labels), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [language, coverage * confidence, spans], ["lang", "score", "spans"]
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and words per script, by language. Script feature ids follow the n-gram ids."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals.setdefault(language, np.zeros(_N_FEATURES + N_SCRIPT_CODES))
            for start, stop in split_ranges_by_size(
                pc.binary_length(texts).to_numpy(), _SCORED_BYTES_PER_CALL // 4
            ):
                words = _WordBatch(texts[start:stop], scripts)
                word_counts = np.bincount(words.spelling)
                counts[_N_FEATURES:] += np.bincount(
                    words.script_of_spelling, word_counts, N_SCRIPT_CODES
                )
                for vocab_ids, feature_ids in words.ngrams():
                    counts[:_N_FEATURES] += np.bincount(
                        feature_ids, word_counts[vocab_ids], _N_FEATURES
                    )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "n": counts[nonzero],
            }
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on all ``(text, lang)`` rows with a non-null ``lang``. Null text is treated as empty.

    With no labelled rows, the model contains only ``und``. Raises ``ValueError`` above ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), null_as_empty()
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = languages or [UNDETERMINED]
    scripts = build_script_table()
    count_features = partial(_count_features, scripts=scripts)
    partial_counts = repartition_if_small(labelled).mapInArrow(
        count_features, "lang string, feature long, n double"
    )
    language, feature, n = (
        partial_counts.groupBy("lang", "feature").sum("n").toArrow().columns
    )
    counts = np.zeros((len(languages), _N_FEATURES + N_SCRIPT_CODES))
    counts[
        pc.index_in(language, pa.array(languages)).to_numpy(), feature.to_numpy()
    ] = n.to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(1, keepdims=True), 1)
        for part in np.hsplit(counts, [_N_FEATURES])
    )
    log_probabilities = np.log(ngram_freqs + _SMOOTHING / _N_FEATURES).astype(
        np.float32
    )
    return LanguageModel(
        languages, log_probabilities, script_freqs >= MIN_SCRIPT_SHARE, scripts
    )


def identify_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct column of ``lang``, ``score`` and ``spans``, predicted independently for each full text.

    Each span has ``start`` and ``stop`` code point offsets and a ``lang``. The score, from 0 to 1, is the fraction
    of letters in the primary language times the model's confidence in it. Ties are broken alphabetically.
    Null text or text without letters returns ``und`` with score 0. Letters in a script unknown to the model count
    towards no language, so a text with only such letters gets the first language with score 0.
    """
    shared_model = share(spark, model)
    bytes_per_call = _SCORED_BYTES_PER_CALL // max(len(model.languages), 4)

    def predict_language(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes)
        chunks = (
            texts.take(order[start:stop])
            for start, stop in split_ranges_by_size(sizes[order], bytes_per_call)
        )
        return pa.concat_arrays(
            [shared_model.value.label(chunk, switch_penalty) for chunk in chunks]
        ).take(order.argsort())

    return F.arrow_udf(predict_language, _PREDICTION_SCHEMA)(
        F.coalesce(text, F.lit(""))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score`` in a known language, preserving all columns."""
    prediction = identify_language(docs.sparkSession, model, "text")
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
