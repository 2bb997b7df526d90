"""Detect license statements anywhere in a document using only Spark SQL functions.

Texts and templates are split into overlapping windows of word shingles. Each window gets one
MinHash value per band, and a join on those values retrieves candidate templates for each position
in a text. Candidates are verified by containment: the fraction of the template's shingles present
around that position. Only the words around a candidate are shuffled, never the full texts.

Each band has a single row, because a three-word notice fills only an eighth of a window. This costs
no precision here: a band collides only if the window and the template share a shingle.
"""

from __future__ import annotations

import math
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import text_or_empty
from lakerefine.operators.joins import can_broadcast

TEMPLATES_FILE = Path(__file__).with_name("license_templates.toml")
SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = 6

_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0) AS words"
_SHINGLE_ARGS_SQL = ", ".join(f"words[i + {offset}]" for offset in range(SHINGLE_WORDS))
_SHINGLE_STARTS_SQL = f"sequence(0, size(words) - {SHINGLE_WORDS})"
_SHINGLES_SQL = f"array_distinct(transform({_SHINGLE_STARTS_SQL}, i -> concat_ws(' ', {_SHINGLE_ARGS_SQL})))"


class LicenseTemplate(NamedTuple):
    license: str
    family: str
    text: str


def load_templates(path: str | Path = TEMPLATES_FILE) -> list[LicenseTemplate]:
    licenses = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return [
        LicenseTemplate(name, entry.get("family", name), text)
        for name, entry in licenses.items()
        for text in entry["texts"]
    ]


def bands_needed(
    num_shingles: int, min_containment: float, max_miss_rate: float
) -> int:
    """Return the number of bands needed to retrieve a template of ``num_shingles`` shingles.

    The bound holds wherever the shingles occur in a text: at least one template window contains
    the average number of shared shingles or more. Each of these is equally likely to have the
    minimum hash in both that window and its text window, which makes the band collide.
    """
    min_shared = math.ceil(
        min_containment * num_shingles / math.ceil(num_shingles / WINDOW)
    )
    collision_prob = min_shared / (min(num_shingles, WINDOW) + WINDOW - 1)
    return math.ceil(math.log(max_miss_rate) / math.log1p(-collision_prob))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-3,
) -> DataFrame:
    """Return the sorted ``licenses`` and their corresponding ``containments`` for each ``doc_id``.

    A template matches if at least ``min_containment`` of its shingles occur in one passage, ignoring
    case and punctuation. The probability that the bands miss such a passage is below
    ``max_miss_rate``. Only the top-scoring license in each family is reported, including ties. Null
    or empty text has no licenses. Rows with the same ID, including a null ID, are treated as one
    document. All other columns are dropped.
    """
    templates = load_templates() if templates is None else templates
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    matches_df = _match_templates(texts_df, templates, min_containment, max_miss_rate)
    best_matches_df = matches_df.groupBy("doc_id", "license", "family").agg(
        F.max("share").alias("share")
    )
    is_best_in_family_sql = (
        "forall(found, b -> b.family != a.family OR b.share <= a.share)"
    )
    return (
        best_matches_df.select(
            "doc_id", F.struct("license", "family", "share").alias("match")
        )
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("found"))
        .selectExpr("doc_id", f"filter(found, a -> {is_best_in_family_sql}) AS best")
        .selectExpr("doc_id", "best.license AS licenses", "best.share AS containments")
    )


def _match_templates(
    texts_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    max_miss_rate: float,
) -> DataFrame:
    spark = texts_df.sparkSession
    templates_col = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(templates_col).alias("template", "t")
    )
    templates_df = templates_df.selectExpr(
        "template", "t[0] AS license", "t[1] AS family", "t[2] AS text"
    )
    templates_df = templates_df.selectExpr("*", _WORDS_SQL).withColumn(
        "span", F.size("words") + WINDOW
    )
    shingle_counts = [
        n - SHINGLE_WORDS + 1 for (n,) in templates_df.select(F.size("words")).collect()
    ]
    if not shingle_counts or min(shingle_counts) < 1:
        raise ValueError(
            f"templates are needed, each of at least {SHINGLE_WORDS} words"
        )
    num_bands = max(
        bands_needed(count, min_containment, max_miss_rate) for count in shingle_counts
    )
    if len(templates) > 1 and not can_broadcast(
        spark, 24 * num_bands * sum(shingle_counts)
    ):
        split_dfs = (
            _match_templates(texts_df, templates[i::2], min_containment, max_miss_rate)
            for i in (0, 1)
        )
        return next(split_dfs).union(next(split_dfs))

    index_df = _minhash_bands(templates_df.drop("words"), 1, num_bands).select(
        "value", "template", "span"
    )
    # Align each hit's context to a multiple of the span so that nearby hits can be deduplicated.
    context_sql = (
        "slice(words, greatest(start DIV span - 1, 0) * span + 1, 3 * span) AS words"
    )
    candidates_df = _minhash_bands(texts_df, STRIDE, num_bands).join(
        F.broadcast(index_df.distinct()), "value"
    )
    candidates_df = candidates_df.selectExpr(
        "doc_id", "template", context_sql
    ).distinct()
    template_shingles_df = templates_df.selectExpr(
        "template", "license", "family", f"{_SHINGLES_SQL} AS wanted"
    )
    containment_sql = (
        f"size(array_intersect(wanted, {_SHINGLES_SQL})) / size(wanted) AS share"
    )
    scored_df = candidates_df.join(F.broadcast(template_shingles_df), "template")
    scored_df = scored_df.selectExpr("doc_id", "license", "family", containment_sql)
    return scored_df.filter(F.col("share") >= min_containment)


def _minhash_bands(texts_df: DataFrame, stride: int, num_bands: int) -> DataFrame:
    """Return one row per window and band, with the window's ``start`` and its MinHash ``value``.

    These rows are never materialised: they exist only as variables in generated code until the
    downstream join filters out nearly all of them.
    """
    hashes_sql = f"transform({_SHINGLE_STARTS_SQL}, i -> xxhash64({_SHINGLE_ARGS_SQL}))"
    member_exprs = [
        f"hashes[least(start + {i}, size(hashes) - 1)] AS member{i}"
        for i in range(WINDOW)
    ]
    seeds_sql = ", ".join(f"xxhash64({band})" for band in range(num_bands))
    permuted_hashes_sql = ", ".join(
        f"xxhash64(member{i} ^ seed)" for i in range(WINDOW)
    )
    return (
        texts_df.selectExpr("*", _WORDS_SQL)
        .selectExpr(
            "*", f"if(size(words) >= {SHINGLE_WORDS}, {hashes_sql}, NULL) AS hashes"
        )
        .selectExpr(
            "*", f"explode(sequence(0, array_size(hashes) - 1, {stride})) AS start"
        )
        .selectExpr("*", *member_exprs)
        .selectExpr("*", f"explode(array({seeds_sql})) AS seed")
        .selectExpr("*", f"least({permuted_hashes_sql}) AS value")
    )
