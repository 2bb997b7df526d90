"""Join helpers that broadcast based on measured size and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    all_of,
    key_hash,
    quote_identifiers,
    quote_identifier,
    estimate_row_bytes,
)
from lakerefine.sources.scratch import materialize, materialize_with_size

BROADCAST_SETTING = "spark.lakerefine.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HOT_GROUPS = 10_000
_KEYS_PER_WORD = 4
_WORD_ROW_BYTES = 24


def can_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    return measured_bytes <= _broadcast_limit(spark)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def hint_shuffle_join(
    build_df: DataFrame, measured_bytes: int, num_partitions: int
) -> DataFrame:
    """Hint a shuffle hash join if each build-side partition fits in memory, else sort-merge.

    A hash join streams the larger side without sorting it. ``build_df`` must have unique join keys:
    these distribute evenly, so the total size bounds the size of each partition.
    """
    fits_in_memory = can_broadcast(
        build_df.sparkSession, measured_bytes // num_partitions
    )
    return build_df.hint("shuffle_hash" if fits_in_memory else "merge")


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast or shuffle join hint based on the measured size."""
    materialized_df, size_bytes = materialize_with_size(rows)
    if can_broadcast(rows.sparkSession, size_bytes):
        return F.broadcast(materialized_df)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hint_shuffle_join(materialized_df, size_bytes, num_partitions)


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Inner or left join on same-named key columns, using null-safe equality by default."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        all_of(
            f"{quote_identifier(key)} {operator} {alias}"
            for key, alias in aliases.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` with a broadcast semi-join on ``keys_df`` to reduce a downstream shuffle.

    The size of ``keys_df`` is measured eagerly. If it is too large to broadcast, all rows are kept.
    """
    size_bytes = keys_df.agg(F.sum(estimate_row_bytes(keys_df.schema))).first()[0] or 0
    if not can_broadcast(rows.sparkSession, size_bytes):
        return rows
    return join_on(rows, F.broadcast(keys_df), keys_df.columns, "left_semi")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like :func:`prefilter`, but use a Bloom filter for keys that may be too many to broadcast.

    Key types must match on both sides. Each key sets four bits of one 64-bit word, and only the
    words are broadcast. At the broadcast limit, more keys only raise the false positive rate.
    """
    required_words = keys_df.count() // _KEYS_PER_WORD + 1
    num_words = min(
        required_words, _broadcast_limit(rows.sparkSession) // _WORD_ROW_BYTES
    )
    if num_words < 1:
        return rows
    word_index = F.pmod(key_hash(keys_df.columns), F.lit(num_words))
    bit_hash = key_hash(keys_df.columns, seed=1)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))" for n in range(4)
    )
    hashes = {"_word": word_index, "_bits": bit_hash}
    bloom_df = (
        keys_df.withColumns(hashes)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({mask}) AS _marks"))
    )
    joined_df = rows.withColumns(hashes).join(F.broadcast(bloom_df), "_word")
    return joined_df.filter(f"(_marks | {mask}) = _marks").select(
        quote_identifiers(rows.columns)
    )


@dataclass(frozen=True)
class GroupFacts:
    """A lookup table with one row per group, such as statistics, to join back to the detail rows.

    The join is inherently skewed. The table is broadcast if it fits. Otherwise only the hot groups
    are: each has over ``1 / HOT_GROUPS`` of the rows, so there are fewer than ``HOT_GROUPS`` of
    them. Their rows are salted so that they don't skew the shuffle join for the remaining groups.
    """

    facts: DataFrame
    keys: tuple[str, ...]
    size_column: str
    total_rows: int
    broadcast: bool

    @classmethod
    def of(cls, facts: DataFrame, keys: Sequence[str], size_column: str) -> GroupFacts:
        """Materialize and measure ``facts``. ``size_column`` holds each group's row count."""
        observation = Observation()
        materialized_df, size_bytes = materialize_with_size(
            facts.observe(observation, F.sum(size_column).alias("total"))
        )
        use_broadcast = can_broadcast(facts.sparkSession, size_bytes)
        return cls(
            materialized_df,
            tuple(keys),
            size_column,
            observation.get["total"] or 0,
            use_broadcast,
        )

    def updated(self, facts: DataFrame) -> GroupFacts:
        """Return a copy with new values for the same groups, reusing the measured size."""
        return replace(self, facts=facts if self.broadcast else materialize(facts))

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup to ``rows``, scanning them once. ``how="left"`` keeps unmatched rows."""
        if self.broadcast:
            return join_on(rows, F.broadcast(self.facts), self.keys, how)
        keys = quote_identifiers(self.keys)
        values = F.struct(
            *quote_identifiers(
                name for name in self.facts.columns if name not in self.keys
            )
        )
        is_hot = F.col(self.size_column) > self.total_rows / HOT_GROUPS
        hot_df = self.facts.filter(is_hot).select(*keys, values.alias("_hot_facts"))
        lookup_df = self.facts.select(
            *keys, F.lit(-1).alias("_salt"), values.alias("_facts")
        )
        salt = F.when(F.isnull("_hot_facts"), -1).otherwise(F.spark_partition_id())
        salted_df = join_on(rows, F.broadcast(hot_df), self.keys, "left").withColumn(
            "_salt", salt
        )
        joined_df = join_on(salted_df, lookup_df, [*self.keys, "_salt"], "left")
        joined_df = joined_df.withColumn("_facts", F.coalesce("_hot_facts", "_facts"))
        if how == "inner":
            joined_df = joined_df.filter("_facts IS NOT NULL")
        return joined_df.select(*quote_identifiers(rows.columns), "_facts.*")
