"""Word-level tokenization cache. Most words in a corpus are repeats, so each distinct word is tokenized once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latebird.llm.batches import to_binary_array, get_string_buffers

TOKEN_IDS = pa.list_(pa.int32())

# Bytes of text to pass to the cache per call. Its working memory is about ten times this size.
TEXT_BYTES_PER_CALL = 2 << 20

# UTF-8 lead bytes of control characters and all Unicode whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def find_word_starts(data: np.ndarray, excluded_lead_bytes: bytes) -> np.ndarray:
    """Return the byte offset in UTF-8 text of each space or line feed followed by a visible character.

    Byte-level BPE pre-tokenization always splits there and handles the two sides independently. Special tokens are
    extracted before that split, so their first bytes must be included in ``excluded_lead_bytes``.
    """
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    can_start_word = ~np.isin(
        np.arange(256), list(_WHITESPACE_LEAD_BYTES + excluded_lead_bytes)
    )
    return separators[can_start_word[data[separators + 1]]]


def split_words(
    texts: pa.Array, excluded_lead_bytes: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts losslessly, returning a flat array of words and each text's offset into it."""
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_word_starts(data, excluded_lead_bytes)] = True
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte falls in the next text.
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Encodes texts word by word, passing only cache misses to ``encode_words``.

    The cache is broadcast empty, fills up in each worker process and is shared by that worker's tasks. Above
    ``max_bytes`` it evicts the newest words, which tend to be the rarest. Eviction affects speed but not results.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        excluded_lead_bytes: bytes = b"",
        max_bytes: int = 16 << 20,
    ):
        self._encode_words = encode_words
        self._not_before = excluded_lead_bytes
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        words, text_offsets = split_words(texts, self._not_before)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        # The cache arrays are copied as they grow, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(distinct_words), -1)
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids
