"""Tests that token counts match the reference libraries and are cached per text and tokenizer."""

import pyarrow.parquet as pq
import sentencepiece
import tokenizers

from lakerefine.llm import corpus, token_counts
from lakerefine.llm.token_counts import Tokenizer, count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, disable_broadcast_joins

ROWS = [*EDGE_CASE_ROWS, (1, "a <s> in <|endoftext|> a text")]


def reference_token_counts(rows, encode):
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch
):
    tokenizer = corpus.load_counting_tokenizer()
    cache_path = str(tmp_path / "cache")
    encode = sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer.definition
    ).encode
    first_run_df = count_tokens(documents(spark, ROWS[:4]), tokenizer, cache_path)
    assert_rows(first_run_df, reference_token_counts(ROWS[:4], encode))
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    with disable_broadcast_joins(spark):
        assert_rows(
            count_tokens(docs_df, tokenizer, cache_path),
            reference_token_counts(ROWS, encode),
        )
    assert pq.read_table(cache_path).num_rows == len({text or "" for _, text in ROWS})

    monkeypatch.delattr(token_counts, "_count")
    assert_rows(
        count_tokens(docs_df, tokenizer, cache_path),
        reference_token_counts(ROWS, encode),
    )


def test_cached_counts_are_not_shared_between_tokenizers(spark, tmp_path):
    tokenizer_path = corpus.find_tokenizer_file("byte_bpe_50k.json")
    docs_df = documents(spark, ROWS[-3:])
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path))
    count_tokens(docs_df, corpus.load_counting_tokenizer(), str(tmp_path))
    expected = reference_token_counts(
        ROWS[-3:],
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False),
    )
    assert_rows(
        count_tokens(docs_df, Tokenizer.load(tokenizer_path), str(tmp_path)), expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(
        count_tokens(
            documents(spark, []), corpus.load_counting_tokenizer(), str(tmp_path)
        ),
        [],
    )
