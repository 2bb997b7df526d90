"""Tests for language identification, with enough synthetic languages for a multi-byte bitmask."""

import numpy as np
import pyarrow as pa
import pytest

from lakerefine.llm.language_id import LanguageFilters, fit_filters, identify_language
from lakerefine.sources.literal import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

LANGUAGE_ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwжя語"[2 * n : 2 * n + 5] for n in range(11)
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, random_sentence(n, 200, LANGUAGE_ALPHABETS[lang]), lang)
        for lang in LANGUAGE_ALPHABETS
        for n in range(4)
    ]
    rows += [(doc_id, text, "twin") for doc_id, text, lang in rows if lang == "l0"] * 2
    rows += [(1, None, "l1"), (2, "text", None), (None, "123", "digits")]
    return fit_filters(create_local_df(spark, rows, LABELLED_SCHEMA).coalesce(2))


def test_identifies_unseen_texts_and_breaks_ties_by_language_frequency(spark, filters):
    rows = [
        (n, random_sentence("new", 15, alphabet).upper())
        for n, alphabet in enumerate(LANGUAGE_ALPHABETS.values())
    ]
    rows.append(
        (
            99,
            random_sentence(1, 50, LANGUAGE_ALPHABETS["l3"])
            + random_sentence(2, 30_000, LANGUAGE_ALPHABETS["l9"]),
        )
    )
    result_df = identify_language(documents(spark, rows), filters).select(
        "doc_id", "lang_pred"
    )
    assert_rows(
        result_df, [(0, "twin"), *list(enumerate(LANGUAGE_ALPHABETS))[1:], (99, "l9")]
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    result_df = identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), filters
    )
    rows = collect_tuples(result_df.select("doc_id", "lang_pred", "score"))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in rows
    )
    undetermined = {
        (doc_id, score) for doc_id, lang, score in rows if lang not in filters.languages
    }
    assert undetermined == {(doc_id, 0.0) for doc_id in range(1001, 1005)}
    assert_columns_preserved(result_df, ["lang_pred", "score"])


def test_predict_corrects_for_false_positives_of_nearly_saturated_filter(filters):
    lang_index = filters.languages.index("l2")
    true_bits = filters.slices[0] >> lang_index & 1
    noise_bits = (np.random.default_rng(0).random(len(true_bits)) < 0.95).astype(
        np.uint8
    )
    text = pa.array([random_sentence("unseen", 2000, LANGUAGE_ALPHABETS["l2"] + "xyz")])
    for false_positive_rates, expected_lang in (
        ([0.0, 0.0], "noise"),
        ([0.01, 0.95**2], "l2"),
    ):
        combined_filters = LanguageFilters(
            ("l2", "noise"),
            (true_bits | noise_bits << 1)[None],
            np.array(false_positive_rates),
        )
        assert combined_filters.predict(text)[0]["lang_pred"].as_py() == expected_lang


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = fit_filters(create_local_df(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_language(documents(spark, [(1, "a")]), empty_filters),
        [(1, "a", "und", 0.0)],
    )
    assert_rows(identify_language(documents(spark, []), empty_filters), [])
