"""Tests that sampling rates meet the domain targets, including for mixed-domain documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakerefine.llm.domains import fit_classifier
from lakerefine.llm.mixing import fit_mixture, resample
from lakerefine.sources.literal import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

DOMAIN_ALPHABETS = {"code": "uvwxyz", "news": "abcdef"}
LABELS = [(n, "code" if n % 5 == 0 else "news") for n in range(300)]
SINGLE_DOMAIN_DOCS = [
    (n, random_sentence(n, 20 + n % 30, DOMAIN_ALPHABETS[domain]))
    for n, domain in LABELS
]
MIXED_DOMAIN_DOCS = [
    (500 + n, random_sentence(n, 20, "uvwxyz") + random_sentence(n, 15 + n, "abcdef"))
    for n in range(10)
]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*LABELS, (1001, None), (None, "x")]
    labels_df = create_local_df(spark, rows, "doc_id long, domain string")
    return fit_classifier(
        documents(spark, SINGLE_DOMAIN_DOCS + EDGE_CASE_ROWS), labels_df, examples=100
    )


def test_expected_tokens_meet_targets_and_resampling_follows_rates(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            SINGLE_DOMAIN_DOCS
            + MIXED_DOMAIN_DOCS
            + EDGE_CASE_ROWS[:5]
            + EDGE_CASE_ROWS[6:],
        )
    )
    mixture = fit_mixture(
        docs_df, classifier, {"code": 3, "news": 1}, total_tokens=8000
    )
    doc_ids, token_counts, posteriors, rates, copies = map(
        np.array, zip(*collect_tuples(mixture.rates))
    )

    assert all(
        classifier.domains[posteriors[doc_id].argmax()] == domain
        for doc_id, domain in LABELS
    )
    assert (
        np.allclose(posteriors.sum(axis=1), 1)
        and posteriors[300:310].max(axis=1).min() < 0.8
    )
    assert rates.min() >= 0 and np.allclose(
        rates * token_counts @ posteriors, [6000, 2000], rtol=0.005
    )
    assert np.allclose(copies * token_counts @ posteriors, [6000, 2000], rtol=0.25)
    resampled_df = resample(docs_df, mixture)
    assert resampled_df.columns == docs_df.columns
    assert_rows(
        resampled_df.select("doc_id", "rate"),
        [(doc_id, "mine") for doc_id in np.repeat(doc_ids, copies)],
    )


def test_unreachable_target_is_capped_at_max_rate_and_logged(spark, classifier, caplog):
    options = {"total_tokens": 300, "max_rate": 2, "tokens": F.lit(1)}
    mixture = fit_mixture(
        documents(spark, SINGLE_DOMAIN_DOCS), classifier, {"code": 1}, **options
    )
    assert mixture.expected == pytest.approx({"code": 120, "news": 0}, abs=2)
    assert "The mixture gives" in caplog.text


def test_counts_long_texts_in_full_and_uses_single_domain_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    classifier = fit_classifier(
        docs_df, create_local_df(spark, [], "doc_id long, domain string")
    )
    expected = [
        (doc_id, len((text or "").encode().split()), [1.0], 1.0, 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(fit_mixture(docs_df, classifier).rates, expected)


def test_handles_empty_input_and_rejects_invalid_weights(spark, classifier):
    assert_rows(fit_mixture(documents(spark, []), classifier).rates, [])
    for weights in ({"poems": 1}, {"code": -1, "news": 2}, {}):
        with pytest.raises(ValueError, match="weights"):
            fit_mixture(documents(spark, []), classifier, weights)


def test_downsampling_keeps_all_documents_when_targets_are_already_met(
    spark, classifier
):
    docs_df = documents(spark, SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS)
    mixture = fit_mixture(docs_df, classifier, flattening=1, max_rate=1)
    assert_rows(resample(docs_df, mixture), SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS)


def test_downsampling_preserves_minority_domain_and_meets_target_shares(
    spark, classifier
):
    weights = {"code": 1, "news": 1}
    mixture = fit_mixture(
        documents(spark, SINGLE_DOMAIN_DOCS), classifier, weights, max_rate=1
    )
    assert mixture.rates.filter("doc_id % 5 = 0 AND rate < 0.98").isEmpty()
    assert mixture.expected["news"] == pytest.approx(
        mixture.expected["code"], rel=0.005
    )
    assert mixture.expected == pytest.approx(mixture.wanted, rel=0.005)


def test_downsampling_with_infeasible_shares_does_not_empty_corpus(
    spark, classifier, caplog
):
    identical_docs_df = documents(
        spark, [(doc_id, MIXED_DOMAIN_DOCS[5][1]) for doc_id in range(20)]
    )
    mixture = fit_mixture(
        identical_docs_df, classifier, {"code": 4, "news": 1}, max_rate=1
    )
    assert (
        mixture.rates.filter("rate < 0.3").isEmpty()
        and "The mixture gives" in caplog.text
    )
