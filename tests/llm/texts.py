"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.sources.literal import create_local_df

# Column names the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row result score LANG_PRED found block bucket id bytes own first fingerprint count lines words"
    " kept n_tokens rate posteriors copies content holder spans value start term toxic a.b"
).split()


def random_sentence(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a sentence of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return (
        " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths) + "."
    )


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n\x0b\x0c\r"),
    (1004, "1234 !?"),
    (1005, "İstanbul ΟΔΟΣ 語彙 😀 é\x00 a b c\x1cd"),
    (1006, random_sentence("long", 30_000)),
    (1007, "z" * 20_000),
    (1008, random_sentence("twice", 30)),
    (1008, random_sentence("twice", 30)),
    (1008, random_sentence("same id", 30)),
    (None, random_sentence("no id", 30)),
    (-(2**63), random_sentence("twice", 30)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(
    result_df: DataFrame, overwritten: Iterable[str] = ()
) -> None:
    """Assert that input columns are unchanged, except for the operator's documented outputs."""
    columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert set(result_df.select(columns).first()) == {"mine"}
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
