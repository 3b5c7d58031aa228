"""Tests for chunking documents and packing the chunks efficiently into sequences without losing tokens."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from latebird.llm.corpus import get_tokenizer_path
from latebird.llm.packing import assemble_sequences, pack_best_fit, pack
from latebird.llm.pieces import tokenize_into_pieces
from latebird.llm.queries import packed_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    table,
    with_conflicting_columns,
)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def count_gapless_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        feasible_loads = [load for load in bin_loads.values() if load + length <= 20]
        assert offset == bin_loads.get(bin_id, 0) == max(feasible_loads, default=0)
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_tokenizer_ids_and_only_first_chunk_is_partial(spark, name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        "'s",
        "'",
        "a",
        "the",
        "1",
        ".",
        "é",
        "\xa0",
        "\u3000",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, " a" * 15, " a" * 16, " a" * 31]
    rows = [*enumerate(texts), (None, "no id"), (3, "again"), (3, "again")]
    result = tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows)),
        get_tokenizer_path(name),
        max_tokens=16,
    )
    assert collect_multiset(result) == Counter(reference_chunks(rows, name, 16))


def test_repacking_across_partitions_reclaims_unused_capacity(spark):
    rng = random.Random(2)
    rows = [(n % 1500, rng.randint(1, 30)) for n in range(3000)]
    chunks_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, length long"),
        ["item", "piece", "bin", "offset"],
    )
    packed_df = pack(chunks_df, capacity=500, partition_items=48)
    assert (
        collect_multiset(packed_df.select("doc_id", "length")) == Counter(rows)
        and packed_df.first().item == "own item"
    )
    assert (
        count_gapless_sequences(packed_df, 500)
        <= 1.08 * sum(length for _, length in rows) / 500
    )


def test_chunks_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack(
        table(spark, [(51,)] * 500, "length long"), capacity=100, partition_items=20
    )
    assert count_gapless_sequences(packed_df, 100) == packed_df.count() == 500


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_length_raises(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 100"):
        pack(table(spark, [(5,), (length,)], "length long"), capacity=100)


def test_sequences_contain_each_document_at_its_offset(spark):
    rows = [(n, "word " * n) for n in range(20)]
    packed_df = pack(
        tokenize_into_pieces(
            table(spark, rows), get_tokenizer_path("byte_bpe_50k.json"), max_tokens=32
        ),
        32,
    )
    token_ids_by_doc = {}
    for sequence in assemble_sequences(packed_df).collect():
        for doc_id, start, stop in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        ):
            token_ids_by_doc[doc_id] = sequence.ids[4 * start : 4 * stop]
    assert token_ids_by_doc == {
        chunk[0]: chunk[-1] for chunk in reference_chunks(rows, "byte_bpe_50k.json", 32)
    }


def test_pack_handles_empty_input(spark):
    assert pack(
        tokenize_into_pieces(table(spark, []), get_tokenizer_path("byte_bpe_50k.json"))
    ).isEmpty()


def test_sequence_count_is_near_optimal_on_realistic_data(spark, realistic):
    rows = zip(
        *pq.read_table(f"{realistic}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(rows, "byte_bpe_50k.json", 2048)
    ]
    packed_df = packed_documents(spark, realistic)
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    assert count_gapless_sequences(packed_df, 2048) <= 1.01 * math.ceil(
        sum(chunk[3] for chunk in expected) / 2048
    )
