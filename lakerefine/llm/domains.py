"""A softmax classifier that predicts a text's domain probabilities from hashed byte bigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import (
    flatten_bytes,
    flatten_values,
    list_array,
    offsets_to_row_indices,
)
from lakerefine.llm.frames import bounded_sample, batched_text_udf, text_or_empty

FEATURE_BITS = 9
TRAINING_STEPS = 200
L2_PENALTY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has one row per feature plus a final intercept row, and one column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> pa.Array:
        logits = _extract_features(texts) @ self.weights[:-1] + self.weights[-1]
        return _matrix_to_list_array(_softmax(logits))


def fit_classifier(
    docs_df: DataFrame, labels_df: DataFrame, examples: int = 10_000
) -> DomainClassifier:
    """Train on at most ``examples`` documents, joined to their ``domain`` labels on ``doc_id``.

    Label rows containing nulls are dropped. With no training data, the only domain is ``all``.
    """
    labels_df = labels_df.select("doc_id", F.col("domain").cast("string")).dropna()
    labels_df = F.broadcast(bounded_sample(labels_df, examples))
    sample_df = docs_df.select("doc_id", "text").join(labels_df, "doc_id")
    features_udf = batched_text_udf(
        lambda texts: _matrix_to_list_array(_extract_features(texts)), "array<float>"
    )
    # Keep one row per label, even if the documents contain duplicate ids.
    train_data = sample_df.select(
        "doc_id", "domain", features_udf(text_or_empty()).alias("x")
    )
    train_data = (
        train_data.groupBy("doc_id", "domain").agg(F.max("x").alias("x")).toArrow()
    )
    if not train_data.num_rows:
        return DomainClassifier(("all",), np.zeros((2**FEATURE_BITS + 1, 1)))
    train_data = train_data.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    domains, y = np.unique(train_data["domain"].to_numpy(), return_inverse=True)
    x = flatten_values(train_data["x"])[0].reshape(train_data.num_rows, -1)
    return DomainClassifier(
        tuple(domains), _fit_softmax(x, np.eye(len(domains), dtype="f")[y])
    )


def domain_posteriors(classifier: DomainClassifier) -> Column:
    """Return an array of probabilities for each full ``text``, in domain order and summing to 1."""
    return batched_text_udf(classifier.posteriors, "array<double>")(text_or_empty())


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed byte bigram frequencies, giving each text unit L2 norm."""
    data, offsets = flatten_bytes(texts)
    prev_bytes = np.roll(data, 1)
    prev_bytes[offsets[offsets < len(data)]] = 0
    buckets = (prev_bytes.astype(np.uint32) << 8 | data) * np.uint32(0x9E3779B1) >> (
        32 - FEATURE_BITS
    )
    flat_indices = offsets_to_row_indices(offsets) << FEATURE_BITS | buckets
    counts = np.bincount(flat_indices, minlength=len(texts) << FEATURE_BITS).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None]).astype(np.float32)


def _fit_softmax(x: np.ndarray, y_one_hot: np.ndarray) -> np.ndarray:
    """Fit by Nesterov descent, preconditioned with a Hessian bound so no step size is needed."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    ridge = L2_PENALTY * len(x) + 0.01
    preconditioner = np.linalg.inv((x.T @ x) / 2 + ridge * np.eye(x.shape[1]))
    weights = lookahead = np.zeros((x.shape[1], y_one_hot.shape[1]))
    for step in range(TRAINING_STEPS):
        gradient = (
            x.T @ (_softmax(x @ lookahead.astype(x.dtype)) - y_one_hot)
            + ridge * lookahead
        )
        weights, prev_weights = lookahead - preconditioner @ gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
