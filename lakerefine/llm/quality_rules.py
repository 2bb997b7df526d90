"""Line-level quality filtering: remove lines that fail a rule, then check how much text was lost."""

from collections import Counter
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import struct_array
from lakerefine.llm.frames import (
    WORD_PATTERN,
    batched_text_udf,
    pack_row,
    text_or_empty,
    unpack_row,
)
from lakerefine.operators.joins import GroupFacts

SHORT_LINE_LENGTH = 120
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Patterns for lines consisting of a single menu entry, and for common web page notices.
MENU_ENTRY_PATTERN = (
    "home|menu|search|next|previous|back|share|print|contact( us)?|about( us)?|log ?(in|out)"
    "|sign (in|up|out)|read more|back to top|skip to (main )?content"
)
NOTICE_PATTERN = (
    "all rights reserved|cookie policy|uses? cookies|privacy policy|terms of (use|service)"
    "|enable javascript|subscribe to our|follow us on|click here|lorem ipsum"
)

# Spark SQL predicates that are true when ``line`` fails. The first match is the removal reason.
LINE_RULES = {
    "navigation": rf"""
        regexp_count(line, r' [|>»›•·] ') >= greatest(2, length(line) / 40)
        OR length(line) <= 30 AND line RLIKE r'(?i)^\W*({MENU_ENTRY_PATTERN})\W*$'""",
    "boilerplate": f"length(line) <= {SHORT_LINE_LENGTH} AND lower(line) RLIKE '{NOTICE_PATTERN}'",
    "punctuation": r"""
        length(line) <= 40 AND line NOT RLIKE r'[.!?…:。！？؟।]'
        OR regexp_count(line, r'[\p{P}\p{S}&&[^.,]]') >= greatest(4, length(line) * 0.15)""",
}
_WORD_STATISTICS = ("n_words", "word_chars", "n_repeat_words")


def find_boilerplate_lines(docs: DataFrame, min_texts: int = 20) -> GroupFacts:
    """Build a lookup of corpus-specific boilerplate lines, such as page headers.

    Holds the hash of every line that contains a word and appears in at least ``min_texts`` distinct
    texts. Duplicate texts count once, and the threshold ignores line length and corpus size.
    """
    word_lines_expr = f"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    hashes_expr = f"transform({word_lines_expr}, line -> xxhash64(line))"
    texts = docs.selectExpr("xxhash64(text) AS text", f"{hashes_expr} AS lines")
    # Use explode_outer because a plain explode makes the optimizer compute the hashes twice.
    lines = texts.select("text", F.explode_outer("lines").alias("line")).dropna()
    occurrences = lines.groupBy("text", "line").count()
    counts = occurrences.groupBy("line").agg(
        F.count("*").alias("texts"), F.sum("count").alias("uses")
    )
    return GroupFacts.of(counts.filter(F.col("texts") >= min_texts), ["line"], "uses")


def clean_lines(
    docs: DataFrame,
    boilerplate: GroupFacts | None = None,
    rules: Mapping[str, str] = LINE_RULES,
    max_loss: float = 0.5,
) -> DataFrame:
    """Add the cleaned text, a pass/fail flag and quality metrics, without dropping any rows.

    ``clean_text`` excludes lines that fail a rule or match the ``boilerplate`` lookup from
    :func:`find_boilerplate_lines`; lines without words are retained. ``removed_lines`` counts the
    removed lines by reason, and ``lost_share`` is the fraction of non-newline characters removed.
    ``kept`` is false if that fraction is strictly greater than ``max_loss``, or if ``base_failed``
    is true (fewer than ten words, or more than 20% repeated words).

    These metrics cover the full input text: ``n_words``, ``word_chars``, ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words in 5-grams that occur more than once). Null text is treated as empty
    and is not kept. Each row is evaluated independently.
    """
    rules = {**rules, "common_line": "is_common"}
    cases = " ".join(
        f"WHEN {rule} THEN {index}" for index, rule in enumerate(rules.values())
    )
    reason_expr = f"CASE WHEN line NOT RLIKE r'{WORD_PATTERN}' THEN NULL {cases} END"
    reasons_expr = f"zip_with(lines, common, (line, is_common) -> {reason_expr})"
    word_stats_udf = batched_text_udf(
        _word_statistics, ", ".join(f"{n} long" for n in _WORD_STATISTICS)
    )
    evaluated_df = (
        _with_boilerplate_flags(docs, boilerplate)
        .withColumn("words", word_stats_udf(_row_text()))
        .withColumn("text", _row_text())
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("reasons", F.expr(reasons_expr))
        .withColumn(
            "worded", F.expr(f"filter(lines, line -> line RLIKE r'{WORD_PATTERN}')")
        )
    )
    removed_lines = F.zip_with(
        "lines", "reasons", lambda line, reason: F.when(reason.isNotNull(), line)
    )
    retained_lines = F.zip_with(
        "lines", "reasons", lambda line, reason: F.when(reason.isNull(), line)
    )
    word_stats = F.col("words")
    n_line_chars = F.length("text") - F.size("lines") + 1
    lost_share = F.length(F.array_join(removed_lines, "")) / F.greatest(
        n_line_chars, F.lit(1)
    )
    is_repetitive = (
        100 * word_stats.n_repeat_words > MAX_REPEAT_PERCENT * word_stats.n_words
    )
    base_failed = (word_stats.n_words < MIN_WORDS) | is_repetitive
    removed_counts = (
        F.size("reasons") - F.size(F.array_remove("reasons", n))
        for n in range(len(rules))
    )
    output_columns = {
        "n_words": word_stats.n_words,
        "word_chars": word_stats.word_chars,
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("worded") - F.size(F.array_distinct("worded"))).cast(
            "long"
        ),
        "n_repeat_words": word_stats.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= max_loss),
        "lost_share": lost_share,
        "removed_lines": F.map_from_arrays(
            F.lit(list(rules)), F.array(*removed_counts)
        ),
        "clean_text": F.array_join(retained_lines, "\n"),
    }
    return unpack_row(evaluated_df, output_columns)


def _with_boilerplate_flags(
    docs: DataFrame, boilerplate: GroupFacts | None
) -> DataFrame:
    """Return each packed ``row`` with ``common``: per-line flags up to the last boilerplate match.

    The join key is the line hash. Texts are shuffled only if the matches are too large to broadcast.
    """
    packed_df = docs.select(pack_row(docs))
    empty_flags = F.array().cast("array<boolean>")
    if boilerplate is None:
        return packed_df.withColumn("common", empty_flags)
    packed_df = packed_df.withColumn("content", F.unhex(F.sha2(_row_text(), 256)))
    lines = packed_df.select(
        "content", F.posexplode(F.split(_row_text(), "\n")).alias("place", "line")
    )
    matches = boilerplate.attach(lines.withColumn("line", F.xxhash64("line")))
    positions = F.sort_array(F.collect_set("place"))
    copies = (F.count("*") / F.size(positions)).cast("long")
    texts = matches.groupBy("content").agg(
        positions.alias("places"), copies.alias("copies")
    )
    joined_df = GroupFacts.of(texts, ["content"], "copies").attach(packed_df, "left")
    gap_expr = "place - coalesce(get(places, n - 1), -1) - 1"
    flags_expr = f"flatten(transform(places, (place, n) -> array_repeat(false, {gap_expr}) || array(true)))"
    return joined_df.select(
        "row", F.coalesce(F.expr(flags_expr), empty_flags).alias("common")
    )


def _row_text() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def _word_statistics(texts: pa.Array) -> pa.Array:
    stats = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.split()
        stats.append(
            (
                len(words),
                len(b"".join(words).decode(errors="replace")),
                _repeated(words),
            )
        )
    return struct_array(
        **dict(zip(_WORD_STATISTICS, np.array(stats, np.int64).T.copy()))
    )


def _repeated(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + np.minimum(np.diff(starts), REPEAT_WINDOW).sum()
