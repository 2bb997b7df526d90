"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakerefine.llm.characters import to_padded_strings
from lakerefine.llm.frames import batched_text_udf, pack_row, text_or_empty, unpack_row
from lakerefine.llm.fuzzy_lexicon import FuzzyMatcher

THRESHOLD = 0.3
CONTEXT_CHARS = 80
MISSPELT_SHARE = 0.6
# Multipliers applied to a match's evidence in each type of context.
QUOTED, REPORTED, ADDRESSED = 0.05, 0.1, 1.5

# Markers of reported speech or word mentions, and of direct address, in en, de, fr and es.
REPORTED_SPEECH_PATTERN = (
    "said|says|wrote|writes|called|calling|quoted|the word|the term"
    "|sagte|schrieb|nannte|das wort|a dit|a écrit|le mot|dijo|escribió|llamó|la palabra"
)
DIRECT_ADDRESS_PATTERN = "you|your|du bist|dich|dein|ihr seid|tu|toi|vous|tú|eres|usted"

_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<"
    "term: string, word: string, edits: int, weight: double, before: string, after: string>>"
)


class Term(NamedTuple):
    """A word or ``stem*``, with the probability of toxicity given an exact or a fuzzy match."""

    text: str
    weight: float
    misspelt_weight: float


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms, either manually curated or learned (see ``lexicon_learning``).

    Attributes:
        harmless: Allowlist of lowercase words to exclude from fuzzy matches.
        calibration: Log-odds coefficients for the features from :func:`build_features`.
        floor: Baseline probability of toxicity that no term captures.
    """

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()
    calibration: tuple[float, ...] = (0.0, 1.5, 0.0)
    floor: float = 0.0

    @classmethod
    def of(
        cls, weights: Mapping[str, float], allowlist: frozenset[str] = frozenset()
    ) -> "Lexicon":
        if not all(0 < weight < 1 for weight in weights.values()):
            raise ValueError("the weight of a term lies between 0 and 1")
        sorted_terms = sorted(weights.items(), key=lambda item: (-item[1], item[0]))
        return cls(
            tuple(Term(t, w, w * MISSPELT_SHARE) for t, w in sorted_terms),
            frozenset(allowlist),
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and matched ``terms``.

    Each row is scored independently, on its full text and no other column. Null or empty text gets
    the same score as any text with no matches.
    """
    matches_df = docs.select(pack_row(docs), find_terms(lexicon).alias("found"))
    score = _score(F.col("found"), lexicon)
    terms = F.array_sort(F.array_distinct("found.matches.term"))
    return unpack_row(
        matches_df,
        {"score": score, "predicted": (score >= threshold).cast("int"), "terms": terms},
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    # Without the explode, the optimizer would re-evaluate the UDF for each reference in the filter.
    matches_df = docs.select(
        pack_row(docs), F.explode(F.array(find_terms(lexicon))).alias("found")
    )
    return unpack_row(matches_df.where(_score(F.col("found"), lexicon) < threshold))


def find_terms(lexicon: Lexicon) -> Column:
    """Return a struct of ``n_words`` and the lexicon ``matches`` in ``text``, with context."""
    matcher = FuzzyMatcher.of([term.text for term in lexicon.terms])
    result_type = to_arrow_type(StructType.fromDDL(_MATCHES_SCHEMA))
    return batched_text_udf(
        partial(_match_terms, lexicon, matcher, result_type), _MATCHES_SCHEMA
    )(text_or_empty())


def build_features(matches: Column, n_words: Column) -> list[Column]:
    """Return the model features: intercept, log total evidence and log evidence density."""
    evidence = F.aggregate(
        matches,
        F.lit(0.0),
        lambda acc, match: acc - F.log1p(-match.weight) * _context_factor(match),
    )
    return [
        F.lit(1.0),
        F.log(evidence + 0.05),
        F.log1p(100 * evidence / (n_words + 100)),
    ]


def _score(match_result: Column, lexicon: Lexicon) -> Column:
    weighted_features = zip(
        lexicon.calibration,
        build_features(match_result.matches, match_result.n_words),
        strict=True,
    )
    log_odds = sum(weight * feature for weight, feature in weighted_features)
    return 1 - (1 - lexicon.floor) / (1 + F.exp(log_odds))


def _context_factor(match: Column) -> Column:
    has_open_quote = match.before.rlike(
        r"""([“„«‘]|[\s(:]["'](?=\S|\z))[^"“”«»\n]*\z"""
    )
    has_close_quote = match.after.rlike(r"""\A[^"„«\n]*([”“»]|["'’](?![\p{L}\p{N}]))""")
    is_quoted = has_open_quote & has_close_quote | match.before.rlike(r"\n *>[^\n]*\z")
    is_reported = match.before.rlike(
        rf"(?iU)\b({REPORTED_SPEECH_PATTERN})\b[^.!?\n]*\z"
    )
    is_direct_address = match.before.rlike(
        rf"(?iU)\b({DIRECT_ADDRESS_PATTERN})\b[^.!?\n]*\z"
    )
    is_direct_address |= match.after.rlike(
        rf"(?iU)\A[^.!?\n]*\b({DIRECT_ADDRESS_PATTERN})\b"
    )
    speech_factor = F.when(is_reported, REPORTED).otherwise(1.0)
    return (
        F.when(is_quoted, QUOTED * speech_factor)
        .when(is_direct_address, ADDRESSED)
        .otherwise(speech_factor)
    )


def _match_terms(
    lexicon: Lexicon, matcher: FuzzyMatcher, result_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    padded_texts = to_padded_strings(texts)
    candidates = matcher.find(padded_texts)
    matches = [[] for _ in padded_texts]
    columns = np.stack(
        [
            candidates.texts,
            candidates.starts,
            candidates.stops,
            candidates.terms,
            candidates.edits,
        ]
    )
    for row, start, stop, term_index, edits in columns.T.tolist():
        text = padded_texts[row]
        term = lexicon.terms[term_index]
        word = text[start:stop].lower()
        if any(map(str.isalpha, word)) and not (edits and word in lexicon.harmless):
            weight = term.misspelt_weight if edits else term.weight
            context = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[stop : stop + CONTEXT_CHARS],
            )
            matches[row].append((term.text, word, edits, weight, *context))
    return pa.array(list(zip(candidates.words_per_text.tolist(), matches)), result_type)
