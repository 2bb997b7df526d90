"""Learn a toxicity lexicon for any language from document-level labels.

Spark counts words and stems in toxic and clean texts to select candidate terms. Many candidates
only co-occur with a toxic term, so a noisy-OR model selects those that best explain the toxic
labels. Fuzzy matches in clean texts are then allowlisted, and the scores are calibrated.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import flatten_values, offsets_to_row_indices
from lakerefine.llm.frames import bounded_sample, text_or_empty
from lakerefine.llm.toxicity import THRESHOLD, Lexicon, find_terms, build_features
from lakerefine.sources.literal import create_local_df
from lakerefine.sources.scratch import staged

MAX_CANDIDATE_TERMS = 5000
MAX_ALLOWLIST_WORDS = 50_000
# Cap the weights so that a term cannot explain away another that always co-occurs with it.
MIN_WEIGHT, MAX_WEIGHT = 0.1, 0.6
# Pseudocount added to each term's clean-text count to shrink rare and redundant terms' weights.
UNCERTAINTY_PENALTY = 2.0
# Minimum log-likelihood ratio of a term's association with toxic texts, relative to chance.
MIN_SIGNIFICANCE = 8
ITERATIONS = 150
RIDGE_PENALTY = 0.1

_WORDS_SQL = (
    r"array_distinct(regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{Nd}]{3,}', 0))"
)
_STEM_LENGTHS_SQL = "filter(sequence(4, 10), n -> n < length(word))"


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 8000
) -> Lexicon:
    """Learn a lexicon from up to ``examples_per_class`` full, deduplicated documents per class.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are dropped. If
    either class has no examples, the lexicon is empty and gives every text the same low score.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    class_counts = dict(labels.groupBy("toxic").count().collect())
    toxic_df = bounded_sample(labels.filter("toxic"), examples_per_class)
    clean_df = bounded_sample(labels.filter("NOT toxic"), examples_per_class)
    sample_df = docs.select("doc_id", text_or_empty().alias("text"))
    sample_df = (
        sample_df.join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with staged(sample_df.repartition(2 * parallelism)) as sample_df:
        class_stats = (
            sample_df.groupBy("toxic")
            .agg(F.count("*"), F.sum(F.length("text") + 1))
            .collect()
        )
        if len(class_stats) < 2:
            return Lexicon(())
        (_, num_clean, clean_chars), (_, num_toxic, toxic_chars) = sorted(class_stats)
        clean_weight = class_counts[False] / num_clean * num_toxic / class_counts[True]
        words_df = sample_df.selectExpr(
            "xxhash64(text) AS text", "toxic", f"explode({_WORDS_SQL}) AS word"
        )
        candidates = _find_candidate_terms(
            words_df, clean_weight, toxic_chars / (toxic_chars + clean_chars)
        )
        lexicon = Lexicon.of(_fit_noisy_or(words_df, candidates))
        with staged(
            sample_df.select("toxic", find_terms(lexicon).alias("found"))
        ) as matches_df:
            return _calibrate_lexicon(
                _with_allowlist(lexicon, matches_df), matches_df, clean_weight
            )


def _find_candidate_terms(
    words_df: DataFrame, clean_weight: float, base_rate: float
) -> dict[str, float]:
    """Return words and stems found mostly in toxic texts, with their weighted clean-text counts.

    ``base_rate`` is the fraction of a neutral term's occurrences expected to be in toxic texts.
    """
    counts_df = words_df.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    # A stem needs several distinct next letters; otherwise it is just a prefix of a single word.
    next_letter_bit_sql = "shiftleft(1L, ascii(substr(word, n + 1)))"
    forms_df = counts_df.selectExpr(
        "*", f"explode(array_append({_STEM_LENGTHS_SQL}, NULL)) AS n"
    )
    terms_df = forms_df.groupBy(
        F.expr("coalesce(left(word, n) || '*', word)").alias("term")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.expr(f"bit_or({next_letter_bit_sql}) FILTER (WHERE toxic > 0) AS next"),
    )
    log_likelihood_ratio_sql = (
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}D)"
        f" + coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"
    )
    candidates_df = (
        terms_df.filter(
            f"toxic >= clean * {clean_weight}D AND toxic > {base_rate}D * (toxic + clean)"
        )
        .filter(
            f"coalesce(bit_count(next) >= 3, true) AND {log_likelihood_ratio_sql} >= {MIN_SIGNIFICANCE}"
        )
        .orderBy(F.expr(log_likelihood_ratio_sql).desc(), "term")
        .limit(MAX_CANDIDATE_TERMS)
    )
    return {row.term: row.clean * clean_weight for row in candidates_df.collect()}


def _fit_noisy_or(
    words_df: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Fit a noisy-OR model, where any one term can make a text toxic, by expectation maximisation.

    Returns the selected terms, each weighted by the toxic texts attributed to it relative to its
    clean-text count. Each toxic text is attributed equally to the matches it contains.
    """
    term_ids_df = create_local_df(
        words_df.sparkSession, enumerate(candidates), "number int, term string"
    )
    forms_sql = (
        f"array_append(transform({_STEM_LENGTHS_SQL}, n -> left(word, n) || '*'), word)"
    )
    occurrences = words_df.filter("toxic").selectExpr(
        "text", f"explode({forms_sql}) AS term"
    )
    occurrences = occurrences.join(F.broadcast(term_ids_df), "term").groupBy("text")
    occurrences = (
        occurrences.agg(F.sort_array(F.collect_list("number")).alias("terms"))
        .toArrow()
        .sort_by("text")
    )
    term_ids, offsets = flatten_values(occurrences["terms"])
    text_ids = offsets_to_row_indices(offsets)

    clean_counts = np.array([*candidates.values()])
    smoothed_counts = (
        np.bincount(term_ids, minlength=len(candidates))
        + clean_counts
        + UNCERTAINTY_PENALTY
    )
    weights = np.full(len(candidates), 0.1)
    for _ in range(ITERATIONS):
        toxic_probs = 1 - 0.99 * np.exp(
            np.bincount(text_ids, np.log1p(-weights)[term_ids])
        )
        weights = (
            weights
            * np.bincount(term_ids, 1 / toxic_probs[text_ids], len(candidates))
            / smoothed_counts
        )
        weights = weights.clip(max=MAX_WEIGHT)
    is_selected = weights >= MIN_WEIGHT
    text_ids = text_ids[is_selected[term_ids]]
    term_ids = term_ids[is_selected[term_ids]]
    attribution = np.bincount(
        term_ids, 1 / np.bincount(text_ids)[text_ids], len(candidates)
    )
    return dict(
        compress(
            zip(
                candidates, (attribution / (attribution + clean_counts + 0.5)).tolist()
            ),
            is_selected,
        )
    )


def _with_allowlist(lexicon: Lexicon, matches_df: DataFrame) -> Lexicon:
    """Allowlist the words in clean texts that match a term inexactly.

    The more allowlisted words a term has, the lower the weight of its other fuzzy matches.
    """
    false_positives_df = (
        matches_df.filter("NOT toxic")
        .select(F.inline("found.matches"))
        .filter("edits > 0")
    )
    counts_df = (
        false_positives_df.groupBy("term", "word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    allowlist_rows = counts_df.limit(MAX_ALLOWLIST_WORDS).collect()
    allowlist_counts = Counter(row.term for row in allowlist_rows)
    terms = [
        term._replace(
            misspelt_weight=term.misspelt_weight / (1 + allowlist_counts[term.text])
        )
        for term in lexicon.terms
    ]
    return Lexicon(tuple(terms), frozenset(row.word for row in allowlist_rows))


def _calibrate_lexicon(
    lexicon: Lexicon, matches_df: DataFrame, clean_weight: float
) -> Lexicon:
    """Fit a logistic regression by damped Newton steps, regularised towards the current calibration.

    Toxic texts without a match carry no information about matches, so they only set the score floor.
    """
    exact_matches = F.filter("found.matches", lambda match: match.edits == 0)
    features = F.array(*build_features(exact_matches, F.col("found.n_words")))
    table = matches_df.select("toxic", F.size(exact_matches) > 0, features).toArrow()
    is_toxic = table[0].to_numpy()
    has_match = table[1].to_numpy()
    x = flatten_values(table[2])[0].reshape(len(is_toxic), -1)
    sample_weights = np.where(is_toxic, has_match, clean_weight)
    floor = (is_toxic & ~has_match).sum() / np.where(is_toxic, 1, clean_weight).sum()
    prior = weights = np.array(lexicon.calibration)
    for _ in range(50):
        probs = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (sample_weights * (probs - is_toxic)) + RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (
            x.T * sample_weights * probs * (1 - probs)
        ) @ x + RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    calibration = tuple(weights.round(6).tolist())
    return replace(
        lexicon, calibration=calibration, floor=min(float(floor), THRESHOLD / 3)
    )
