"""Tests for tree-reduction BPE: parity with tiktoken, algebraic properties and round trips."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarspark.llm import bpe, queries
from scholarspark.llm.chunks import SPLIT_PATTERN
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    plain_bpe,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, input_rows, collect_rows


@pytest.fixture(scope="module")
def codec() -> bpe.TreeCodec:
    return bpe.TreeCodec(bpe.read_ranks(bpe.DEFAULT_RANKS))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("  \n'stheran1.é\xa0あ", max_size=60)
        | st.text(st.characters(max_codepoint=0x7FF)),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(plain_bpe().encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_joins_match_tiktoken_with_cascading_merges(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    reference = tiktoken.Encoding(
        "random", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        "".join(rng.choices("ab", k=rng.randint(1, 9))) * rng.randint(1, 40)
        for _ in range(200)
    ]
    assert bpe.TreeCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None)
@given(st.tuples(*[st.text("thean", max_size=12)] * 3))
def test_join_is_associative_with_empty_encoding_as_identity(codec, pieces):
    first, second, third = (codec.encode_piece(piece.encode()) for piece in pieces)
    assert codec.join(codec.join(first, second), third) == codec.join(
        first, codec.join(second, third)
    )
    assert codec.join((), first) == codec.join(first, ()) == first


def test_encodes_very_long_regex_match(codec):
    text = " " + "ab" * 20_001 + "=" * 30_001
    assert codec.encode(pa.array([text])).to_pylist() == [
        plain_bpe().encode_ordinary(text)
    ]


@pytest.mark.parametrize("lead", ["", " "])
@pytest.mark.parametrize("unit", ["a", ".", "0", "ha", "哈", "\U0001f602"])
def test_long_repeated_sequence_merges_few_bytes(unit, lead):
    class CountingCodec(bpe.TreeCodec):
        merged = 0

        def _merge(self, data: bytes) -> bpe.Tokens:
            self.merged += len(data)
            return super()._merge(data)

    counting_codec = CountingCodec(bpe.read_ranks(bpe.DEFAULT_RANKS))
    text = lead + unit * 20_003
    assert list(
        counting_codec.encode_piece(text.encode())
    ) == plain_bpe().encode_ordinary(text)
    assert counting_codec.merged < 2_000


def test_edge_case_documents_round_trip_across_separate_jobs(spark):
    rows = make_edge_case_documents()
    encoded = bpe.encode_documents(
        with_conflicting_columns(documents(spark, rows), "IDS", "decoded")
    )
    assert_same_rows(
        [
            {"ids": plain_bpe().encode_ordinary(row["text"] or ""), "a.b": "mine"}
            for row in rows
        ],
        encoded,
    )
    expected = [
        {"doc_id": row["doc_id"], "decoded": (row["text"] or "").encode()}
        for row in rows
    ]
    assert_same_rows(expected, bpe.decode_documents(encoded))
    assert bpe.decode_documents(bpe.encode_documents(documents(spark, []))).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = table(
        spark,
        [{"ids": ids} for ids in (None, [0, None], [-1], [10**9], [], [0])],
        "ids array<int>",
    )
    decoded = collect_rows(bpe.decode_documents(ids_df.coalesce(1)))
    assert [row["decoded"] for row in decoded] == [None] * 4 + [b"", b"!"]


def test_sample_document_digests_match_reference(spark, typical_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := plain_bpe().encode_ordinary(row["text"])),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }
        for row in input_rows(typical_dir, "documents")
    ]
    assert_same_rows(expected, queries.bpe_round_trip(spark, typical_dir))


def test_rejects_ranks_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.TreeCodec({b"a": 0})
