"""Tokenize documents and split them into pieces that fit a model's context window."""

import json
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from latebird.llm.batches import (
    split_ranges_by_size,
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
)
from latebird.llm.corpus import share, repartition_if_small, null_as_empty
from latebird.llm.word_cache import (
    TEXT_BYTES_PER_CALL,
    TOKEN_IDS,
    WordCache,
    find_word_starts,
)

CONTEXT_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_RUN = 200


class _TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids_of(text), np.int32) for text in texts.to_pylist()],
            TOKEN_IDS,
        )


class _WordEncoder(_TextEncoder):
    """Encodes runs of words with a byte-level tokenizer, recovering word boundaries from token byte lengths."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.special_starts = b""
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._n_bytes[token_id] = len(token.content.encode())
            self.special_starts += token.content.encode()[:1]

    def __call__(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        # The first word of a text could merge with the preceding word, so it always starts a new run.
        is_run_start = ~np.isin(
            offsets[:-1], find_word_starts(data, self.special_starts)
        ) | (np.diff(offsets) == 1)
        is_run_start[::_WORDS_PER_RUN] = True
        runs = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise([*offsets[:-1][is_run_start], len(data)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, runs)), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets), ids
        )


def _encodes_words_separately(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes each word independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _load_encoder(path: str) -> WordCache | _TextEncoder:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    if not _encodes_words_separately(json.loads(tokenizer_json)):
        return _TextEncoder(tokenizer_json)
    word_encoder = _WordEncoder(tokenizer_json)
    return WordCache(word_encoder, word_encoder.special_starts)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
    stop = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    binary_ids = to_binary_array(ids, lengths_to_offsets(stop - start)).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        stop - start,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int = 0,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Tokenize each row of ``(doc_id, text)`` into ``doc_id, piece, start, length, ids``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. As in that library, a special token that appears
    literally in a text is encoded as its id. ``eos_id`` is appended to every document, so a null or empty text yields
    only that token. Only documents longer than ``max_tokens`` are split: the first piece holds the remainder and the
    others are full. ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned
    32-bit integers. Null and duplicate ``doc_id`` values pass through unchanged.
    """
    encoder = share(docs.sparkSession, _load_encoder(tokenizer_path))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_CALL
            ):
                doc_ids, texts = batch[start:stop].columns
                yield _split_into_pieces(
                    doc_ids, encoder.value.encode(texts), eos_id, max_tokens
                )

    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), null_as_empty())
    ).mapInArrow(tokenize, _PIECES_SCHEMA)
