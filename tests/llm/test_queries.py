"""Tests for the digests and flags that the queries derive from operator output."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from lakerefine.llm import corpus, queries
from tests.llm.texts import random_sentence
from tests.support import assert_rows

LONG_TEXT = random_sentence("query", 2500)
TEXTS = {1: LONG_TEXT, 2: f"é{LONG_TEXT}", 3: None, 4: "Two Words"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table = pa.table({"doc_id": list(TEXTS), "text": list(TEXTS.values())})
    pq.write_table(table, path / "documents.parquet")
    return str(path)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_simhash_fingerprints_are_16_hex_digits(spark, folder):
    expected = [(3, "0" * 16, 3), (4, xxhash.xxh64_hexdigest(b"two words", 42), 4)]
    assert_rows(
        queries.simhash_classes(spark, folder).filter("component_id > 1"), expected
    )


def test_only_long_texts_exceed_token_limit(spark, folder):
    result_df = queries.token_counts(spark, folder).select("doc_id", "over_limit")
    assert_rows(result_df, [(1, True), (2, True), (3, False), (4, False)])


def test_token_ids_are_hashed_as_comma_separated_decimals(spark, folder):
    token_ids = corpus.vocabulary().encode(pa.array(TEXTS.values())).to_pylist()
    expected = [(len(row), sha256_hex(",".join(map(str, row)))) for row in token_ids]
    assert_rows(
        queries.bpe_round_trip(spark, folder).select("n_tokens", "ids_sha256"), expected
    )


def test_repeated_passages_hashes_retained_bytes(spark, folder):
    assert_rows(
        queries.repeated_passages(spark, folder),
        [
            (1, len(LONG_TEXT), 0, 0, sha256_hex(LONG_TEXT)),
            (2, len(LONG_TEXT) + 2, len(LONG_TEXT), 1, sha256_hex("é")),
            (3, 0, 0, 0, sha256_hex("")),
            (4, 9, 0, 0, sha256_hex("Two Words")),
        ],
    )
