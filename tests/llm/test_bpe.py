"""Test byte-level BPE against tiktoken and streaming UTF-8 decoding against Python's decoder."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from latebird.llm.bpe import SPLIT_PATTERN, BytePairCodec, _WordEncoder, read_ranks
from latebird.llm.corpus import get_tokenizer_path
from latebird.llm.queries import token_round_trip
from latebird.llm.transducer import MergeTransducer, Utf8StreamDecoder
from latebird.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, collect_multiset, table


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return read_ranks(get_tokenizer_path(request.param))


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_with_small_cache(ranks):
    reference_encode = tiktoken_encoder(ranks)
    cache = WordCache(_WordEncoder(ranks), max_bytes=2000)
    edge_case_text = st.text(" \n\t\r'stlvea1.-=é\xa0\u2009\u3000\x85\x1c中🙂")

    @settings(max_examples=300, deadline=None)
    @given(st.lists(edge_case_text | st.text(st.characters(max_codepoint=0x52F))))
    @example(["a\n\n", "b  ", "c"])
    def assert_matches_reference(texts):
        assert cache.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_assigned_and_unassigned_code_points_match_tiktoken():
    ranks = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    actual = WordCache(_WordEncoder(ranks)).encode(pa.array(texts)).to_pylist()
    reference_encode = tiktoken_encoder(ranks)
    assert [
        text for text, ids in zip(texts, actual) if ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize("alphabet", ["a", "=", "ab", "0123456789", "etaoinshr"])
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, alphabet):
    piece = "".join(random.Random(0).choices(alphabet, k=20_000))
    transducer = MergeTransducer(ranks, max_arcs=500)
    state = b""
    tokens = []
    max_lookahead = 0
    for byte in piece.encode():
        state, emitted = transducer.feed(state, bytes([byte]))
        tokens += emitted
        max_lookahead = max(max_lookahead, len(state))
    assert [*tokens, *transducer.finish(state)] == tiktoken_encoder(ranks)(piece)
    assert max_lookahead <= 2 * max(map(len, ranks))


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.close()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_and_long_texts_round_trip(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    texts = [*EDGE_CASE_TEXTS, "a", "🙂 schön, 日本 " * 40_000]
    encoded = table(spark, list(enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    rows = (
        encoded.withColumn("decoded", codec.decode("ids")).orderBy("doc_id").collect()
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.ids for row in rows] == list(
        map(tiktoken_encoder(ranks), (text or "" for text in texts))
    )
    assert table(spark, []).select(codec.decode(codec.encode("text"))).collect() == []


def test_decode_nulls_invalid_utf8_and_unknown_ids(spark, ranks):
    decoded = BytePairCodec(spark, ranks).decode("ids")
    df = table(
        spark, [(None,), ([],), ([ranks[b"a"], ranks[b"\xc3"]],)], "ids array<int>"
    )
    assert collect_multiset(df.select(decoded)) == Counter(
        [(None,), ("",), ("a\ufffd",)]
    )
    with pytest.raises(PythonException, match="IndexError"):
        table(spark, [([10**6],)], "ids array<int>").select(decoded).collect()


def test_document_digests_match_tiktoken(spark, realistic):
    encode = tiktoken_encoder(read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken")))
    expected = Counter()
    for doc in pq.read_table(f"{realistic}/documents.parquet").to_pylist():
        ids = encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected[doc["doc_id"], len(ids), *digests] += 1
    assert collect_multiset(token_round_trip(spark, realistic)) == expected
