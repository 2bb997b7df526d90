"""Tests that BPE encoding matches tiktoken and that decoding is lossless."""

import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerefine.llm import corpus
from lakerefine.llm.bpe import SPLIT_PATTERN, ByteBpe, decode, encode, encode_and_decode
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None, max_examples=25)
@given(st.lists(st.text(" \n\t\x1c\x85'aaelrst07é語😀.="), min_size=1))
def test_encode_matches_tiktoken_on_generated_texts(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encode_matches_tiktoken_across_basic_multilingual_plane(
    vocabulary, expected_ids
):
    assigned_chars = [
        c for c in map(chr, range(2**16)) if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c}'s 1{c}2  {c}\n\nx" for c in assigned_chars]
    actual = zip(texts, vocabulary.encode(pa.array(texts)).to_pylist())
    assert [text for text, ids in actual if ids != expected_ids(text)] == []


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    merged_tokens = [
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *dict.fromkeys(merged_tokens)]
    vocabulary = ByteBpe.of({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    expected = list(map(build_tiktoken_encoder(vocabulary), words))
    assert vocabulary.encode(pa.array(words)).to_pylist() == expected


def test_edge_case_rows_round_trip_losslessly(spark, vocabulary, expected_ids):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, ids := expected_ids(text), len(ids), text.encode())
        for doc_id, text in texts
    ]
    single_pass_df = encode_and_decode(docs_df, vocabulary)
    two_step_df = encode(docs_df, vocabulary).withColumn(
        "decoded", decode(F.col("token_ids"), vocabulary)
    )
    for result_df in (single_pass_df, two_step_df):
        assert_rows(
            result_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
        )
    assert_columns_preserved(single_pass_df, ["n_tokens"])
    assert_rows(encode_and_decode(documents(spark, []), vocabulary), [])


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_ids_and_treats_null_list_as_empty(vocabulary, unknown):
    assert vocabulary.decode(
        pa.array([None, [0]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"!"]
    with pytest.raises(ValueError, match="vocabulary"):
        vocabulary.decode(pa.array([[unknown]], pa.list_(pa.int32())))
