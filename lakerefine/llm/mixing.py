"""Resample a corpus to target domain weights, using soft (probabilistic) domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r t p[d]`` tokens to domain ``d``. The rates are fitted by projected gradient descent on the
squared error between the domain totals and their targets. Each step is one Spark aggregation that
returns one value per domain.

A document's gradient is the dot product of its posteriors and that per-domain vector. The step
vectors therefore determine any document's rate, so rates can be applied without a join or shuffle.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.domains import DomainClassifier, domain_posteriors
from lakerefine.llm.frames import (
    WORD_PATTERN,
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
)
from lakerefine.sources.scratch import materialize

log = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 16
# Downsampling one domain also removes other domains' tokens from multi-domain documents. A token
# budget limited by max_rate is relaxed by that amount, up to this fraction.
MAX_RELAXATION = 0.1


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` tokens per domain.

    Attributes:
        rates: Per-row ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.
            ``copies`` is the stochastically rounded rate, so its expected value equals the rate.
        steps: For each step and domain, the rate decrement for a document entirely in that domain.
    """

    classifier: DomainClassifier
    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    steps: list[list[float]]
    max_rate: float


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    *,
    flattening: float = 0.5,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit per-row sampling rates in ``[0, max_rate]`` that give each domain its target token share.

    Null text is treated as empty: it has no tokens but still gets a rate. Identical texts get the
    same rate, and duplicate rows are counted separately. If the targets are infeasible, logs a
    warning and returns the closest fit.

    Args:
        weights: Relative target weight per domain; omitted domains get 0. Defaults to each domain's
            current token count raised to the power ``flattening``, which upweights small domains.
        total_tokens: Token budget. Defaults to the corpus size, capped by what the scarcest domain
            supports under ``max_rate``, so a corpus already at the target shares is unchanged.
        tokens: Per-document token count, if known. Defaults to the word count.
        tolerance: Stop when no domain total changes by more than this fraction of the mean target.
    """
    domains = classifier.domains
    if weights is not None and not (
        set(weights) <= set(domains) and _are_valid_weights(weights)
    ):
        raise ValueError(f"weights must be for {domains}, not negative, and not all 0")
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    checkpoint_df = materialize(
        docs.select(
            "doc_id",
            F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
            domain_posteriors(classifier).alias("posteriors"),
            F.lit(1.0).alias("rate"),
        )
    )
    available = _domain_tokens(checkpoint_df, len(domains))
    shares = (
        np.array([weights.get(d, 0) for d in domains])
        if weights
        else available**flattening
    )
    shares = shares / (shares.sum() or 1)
    min_budget = max_budget = total_tokens
    if total_tokens is None:
        cap = max_rate * _max_feasible_tokens(available, shares)
        min_budget, max_budget = min(available.sum(), (1 - MAX_RELAXATION) * cap), min(
            available.sum(), cap
        )
    targets = max_budget * shares

    # Dividing each residual by the available tokens bounds the curvature by 1, so full steps are safe.
    steps, checkpoint_step, totals = [], 0, available
    while len(steps) < max_steps:
        steps.append(((totals - targets) / np.maximum(available, 1)).tolist())
        current_df = checkpoint_df.withColumn(
            "rate",
            _apply_gradient_steps(F.col("rate"), steps[checkpoint_step:], max_rate),
        )
        if len(steps) - checkpoint_step == STEPS_PER_CHECKPOINT:
            checkpoint_df = current_df = materialize(current_df)
            checkpoint_step = len(steps)
        totals, prev_totals = _domain_tokens(current_df, len(domains)), totals
        targets = (
            np.clip(_max_feasible_tokens(totals, shares), min_budget, max_budget)
            * shares
        )
        if np.abs(totals - prev_totals).max() <= tolerance * targets.mean():
            break
    targets, totals = (
        dict(zip(domains, values.tolist())) for values in (targets, totals)
    )
    if any(abs(totals[d] - targets[d]) > 0.01 * max_budget for d in domains):
        log.warning("The mixture gives %s tokens, not %s", totals, targets)
    rates = current_df.withColumn("copies", _copies(F.col("rate")))
    return Mixture(classifier, rates, targets, totals, steps, max_rate)


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row ``copies`` times. The random draw depends only on ``doc_id``."""
    posteriors = domain_posteriors(mixture.classifier).alias("posteriors")
    copies = _copies(_apply_gradient_steps(F.lit(1.0), mixture.steps, mixture.max_rate))
    packed_df = docs.select(pack_row(docs), "doc_id", posteriors)
    return unpack_row(
        packed_df.select("row", F.explode(F.array_repeat(F.lit(0), copies)))
    )


def _are_valid_weights(weights: Mapping[str, float]) -> bool:
    return all(0 <= weight < math.inf for weight in weights.values()) and any(
        weights.values()
    )


def _max_feasible_tokens(tokens: np.ndarray, shares: np.ndarray) -> float:
    """Return the largest token total at which every non-empty domain can meet its share."""
    limits = (count / share for count, share in zip(tokens, shares) if count and share)
    return min(limits, default=math.inf)


def _domain_tokens(df: DataFrame, n_domains: int) -> np.ndarray:
    sum_exprs = (
        f"coalesce(sum(rate * n_tokens * posteriors[{d}]), 0)" for d in range(n_domains)
    )
    return np.array(df.selectExpr(*sum_exprs).first())


def _apply_gradient_steps(
    rate: Column, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Apply gradient steps to the rate, clipping it to ``[0, max_rate]`` after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = sum(step[d] * F.col("posteriors")[d] for d in range(len(steps[0])))
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(
        F.from_json(F.lit(json.dumps(steps)), "array<array<double>>"), rate, apply_step
    )


def _copies(rate: Column) -> Column:
    return F.floor(rate + deterministic_uniform(F.col("doc_id"), "mixing")).cast("int")
