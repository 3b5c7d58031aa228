"""Byte-level BPE as column functions. Encoding and decoding are row-wise and need no shuffle."""

import base64
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from latebird.llm.batches import split_ranges_by_size, get_string_buffers
from latebird.llm.corpus import share
from latebird.llm.transducer import MergeTransducer, Utf8StreamDecoder
from latebird.llm.word_cache import TEXT_BYTES_PER_CALL, TOKEN_IDS, WordCache

# Pre-tokenization pattern: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_FEED = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary as a mapping from token bytes to rank, which is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class _WordEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = MergeTransducer(ranks)
        # This engine has the same Unicode tables as tiktoken. The regex package matches more letters and digits.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def __call__(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words.cast(pa.large_string()).to_pylist():
            for piece, _ in self._splitter.pre_tokenize_str(word):
                ids += self._transducer.encode(piece.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def _decode_token_stream(ids: pa.Array, vocab: pa.Array) -> str:
    decoder, parts = Utf8StreamDecoder(), []
    for start in range(0, len(ids), _TOKENS_PER_FEED):
        tokens = vocab.take(ids[start : start + _TOKENS_PER_FEED])
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        parts.append(decoder.feed(get_string_buffers(tokens)[0].tobytes()))
    return "".join([*parts, decoder.close()])


def _encode(encoder: Broadcast, texts: pa.Array) -> pa.Array:
    ranges = split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_CALL
    )
    chunks = [encoder.value.encode(texts[start:stop]) for start, stop in ranges]
    return pa.chunked_array(chunks, TOKEN_IDS).combine_chunks()


def _decode(vocab: Broadcast, rows: pa.Array) -> pa.Array:
    return pa.array(
        (
            _decode_token_stream(row.values, vocab.value) if row.is_valid else None
            for row in rows
        ),
        pa.string(),
    )


class BytePairCodec:
    """BPE encoder and decoder for a single vocabulary, which is broadcast once. Has no special tokens."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._encoder = share(spark, WordCache(_WordEncoder(ranks)))
        self._spellings = share(
            spark,
            pa.array(
                map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids. Null or empty text gives an empty array."""
        encoder = self._encoder
        return F.arrow_udf(lambda texts: _encode(encoder, texts), "array<int>")(
            F.coalesce(text, F.lit(""))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, preserving nulls. Invalid UTF-8 becomes U+FFFD; unknown ids raise an error."""
        vocab = self._spellings
        return F.arrow_udf(lambda rows: _decode(vocab, rows), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker per task, not two."""
        encoder, vocab = self._encoder, self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(encoder, texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(vocab, ids)], ["ids", "decoded"]
            )

        return F.arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
            F.coalesce(text, F.lit(""))
        )
