import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import bpe, queries
from riskmill.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    MergeCache,
    Vocabulary,
    decode_ids,
    encode_texts,
    merge_bytes,
)
from riskmill.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
)
from tests.support import assert_same_rows, create_df, records, values

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u3000",
    "a",
    "É",
    "7",
    "½",
    "!",
    "😀",
    "中",
    "\u0301",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.key_of_slot) == list(range(size))
    assert table.find([*keys, b"", b"absent"]).tolist() == [*range(size), -1, -1]


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(b"aaa", ranks) == [3, 0] and merge_bytes(b"aab", ranks) == [0, 2]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text(st.characters(max_codepoint=0x7FF))
    )
)
def test_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert Encoder(vocabulary).encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_mixed_whitespace_splitting_matches_tiktoken(vocabulary, expected_ids):
    whitespace = [
        chr(codepoint) for codepoint in range(0x3100) if chr(codepoint).isspace()
    ]
    texts = [
        f"a{left} {right}{suffix}"
        for left in ["", *whitespace]
        for right in whitespace
        for suffix in ("", "b", " b", "\n\n")
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_merge_cache_is_bounded_and_correct(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_MERGES", 3)
    cache = MergeCache(vocabulary.ranks)
    for word in [f" zq{'xv' * length}" for length in range(40)] * 2:
        ids = expected_ids(word)
        assert cache[word.encode()] == struct.pack(f"<{len(ids)}I", *ids)
        assert len(cache) <= 3 and max(map(len, cache)) <= bpe.REMEMBERED_BYTES


def test_custom_split_pattern_allows_tokens_spanning_spaces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a b": 256}
    assert Encoder(Vocabulary(ranks, r"[^,]+|,")).encode(
        pa.array(["a b,a b"])
    ).to_pylist() == [[256, ord(","), 256]]


def test_edge_case_and_long_texts_round_trip_exactly(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "many words, " * 200_000,
    ]
    rows = collect_sorted_by_id(
        decode_ids(encode_texts(documents(spark, texts), vocabulary), vocabulary)
    )
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert encode_texts(create_df(spark, [], DOCUMENTS_SCHEMA), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = create_df(
        spark,
        zip([None, [64, None], [64, 10**6], [-1], [], [64]]),
        "token_ids array<int>",
    )
    assert values(decode_ids(token_ids_df, vocabulary), "decoded") == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})


def test_sample_document_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        compute_digests(**row)
        for row in records("SELECT doc_id, text FROM documents", sample_dir)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
