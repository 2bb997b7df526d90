"""Upserts into a Parquet table by business key.

An upsert rewrites only the partitions where rows are added or removed. It first estimates the size
of the batch's keys. If they are small enough to broadcast, existing rows are rewritten without a
shuffle. Larger batches use a shuffle join, which has no hot keys because keys are unique on both
sides. :mod:`lakerefine.sources.bucketed_table` avoids that shuffle too.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    quote_identifiers,
    all_not_null,
    estimate_row_bytes,
)
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.joins import can_broadcast, join_on, hint_shuffle_join
from lakerefine.sources.scratch import staged
from lakerefine.sources.table import Partition, RefusedBatch, Table, AffectedPartitions

log = logging.getLogger(__name__)


class DuplicateKeys(RefusedBatch):
    reason = "repeated_keys"


@dataclass(frozen=True)
class BatchStats:
    """The partitions that a batch touches and the estimated size of its keys.

    Attributes:
        filled_partitions: The subset of ``partitions`` with at least one upsert, not just deletes.
    """

    partitions: set[Partition]
    filled_partitions: set[Partition]
    key_bytes: int
    has_null_keys: bool

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str],
        keep: Column | None = None,
    ) -> BatchStats:
        """Compute batch statistics in one column-pruned scan. Rows failing ``keep`` are deletes."""
        has_upserts = F.lit(True) if keep is None else F.bool_or(keep)
        key_bytes = F.sum(estimate_row_bytes(batch_df.schema[name] for name in keys))
        has_null_keys = F.bool_or(~all_not_null(keys))
        partition_stats = (
            batch_df.groupBy(quote_identifiers(partition_by))
            .agg(has_upserts, key_bytes, has_null_keys)
            .collect()
        )
        return cls(
            partitions={tuple(partition) for *partition, _, _, _ in partition_stats},
            filled_partitions={
                tuple(partition)
                for *partition, has_new_rows, _, _ in partition_stats
                if has_new_rows
            },
            key_bytes=sum(size or 0 for *_, size, _ in partition_stats),
            has_null_keys=any(has_nulls for *_, has_nulls in partition_stats),
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per key.

    Every upsert method creates the table if it does not exist and returns the affected partitions.
    A batch is evaluated up to three times, so it must be deterministic. Wrap batches that are
    expensive to compute in :meth:`staged`.

    Attributes:
        keys: The columns that identify a record.
        null_safe: Whether to compare keys with null-safe equality. Otherwise, as in SQL MERGE, a
            key containing a null never matches and is inserted again by every batch that has it.
        keys_fix_partition: Assume that a key always maps to the same partition. Otherwise, the
            keys of all other partitions are scanned for rows that have moved.
        many_partitions: Rebalance new rows by partition before writing, so that each task does not
            write a small file to every partition. Spark splits oversized partitions.
    """

    keys: tuple[str, ...]
    null_safe: bool = False
    keys_fix_partition: bool = False
    many_partitions: bool = False

    def upsert(
        self,
        batch_df: DataFrame,
        *,
        check_keys: bool = True,
        within: BatchStats | None = None,
    ) -> AffectedPartitions:
        """Replace existing rows that match a batch row by key, and insert the other batch rows.

        Raises :class:`RefusedBatch` before writing on a schema mismatch or duplicate keys.

        Args:
            check_keys: Disable to avoid a shuffle if the batch is already deduplicated or grouped.
            within: Precomputed statistics for a superset of the batch's keys, to avoid a scan.
        """
        self.prepare_for(batch_df)
        if check_keys:
            self._require_unique_keys(batch_df)
        if not self.exists():
            return self._create(batch_df)
        stats = (
            within if within and self.keys_fix_partition else self.footprint(batch_df)
        )
        return self._swap(self._keys_to_join(batch_df, stats), batch_df, stats)

    def upsert_parts(
        self, batch_df: DataFrame, *other_dfs: DataFrame
    ) -> AffectedPartitions:
        """Upsert a deduplicated batch split across several DataFrames in a single write."""
        return self.upsert(_union(batch_df, *other_dfs), check_keys=False)

    def upsert_or_delete(self, batch_df: DataFrame, keep: Column) -> AffectedPartitions:
        """Upsert rows of a deduplicated batch that satisfy ``keep``, and delete its other keys."""
        self.prepare_for(batch_df)
        if not self.exists():
            return self._create(batch_df.filter(keep))
        stats = self.footprint(batch_df, keep)
        return self._swap(
            self._keys_to_join(batch_df, stats), batch_df.filter(keep), stats
        )

    def upsert_deduped(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        within: BatchStats | None = None,
    ) -> AffectedPartitions:
        """Deduplicate by key, keeping the row with the highest ``order_by`` values, and upsert."""
        self.prepare_for(df)
        deduped_df = dedupe(df, self.keys, order_by)
        if not self.exists():
            return self._create(deduped_df)
        return self._upsert_winners(df, deduped_df, within)

    def upsert_if_greater(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> AffectedPartitions:
        """Like :meth:`upsert_deduped`, but include existing rows in the deduplication.

        With a version or delivery date first in ``order_by``, the upsert is idempotent and batches
        may arrive out of order.
        """
        if not self.exists():
            return self.upsert_deduped(df, order_by)
        self.prepare_for(df)
        stats = self.footprint(df)
        deduped_df = dedupe(self.lookup(df, stats).unionByName(df), self.keys, order_by)
        return self._upsert_winners(df, deduped_df, stats)

    def lookup(self, df: DataFrame, stats: BatchStats | None) -> DataFrame:
        """Return existing rows whose key appears in ``df``, using its precomputed ``stats``."""
        existing_df = self.read(
            stats.partitions if stats and self.keys_fix_partition else None
        )
        keys_df = self._keys_to_join(df, stats, repeat=True)
        return _union(*self._sift(existing_df, keys_df, stats, "left_semi"))

    def staged(
        self, batch_df: DataFrame, *other_dfs: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Materialize a deduplicated batch for the duration of a ``with`` block."""
        return staged(_union(batch_df, *other_dfs))

    def matching_nulls(self) -> Self:
        """Return a view with null-safe key matching that shares this object's file listing."""
        view = copy.copy(self)
        vars(view)["null_safe"] = True
        return view

    def footprint(
        self, batch_df: DataFrame, keep: Column | None = None
    ) -> BatchStats | None:
        """Return batch statistics, or ``None`` for an unpartitioned table, which needs none."""
        if not self.partition_by:
            return None
        return BatchStats.of(batch_df, self.keys, self.partition_by, keep)

    def _write_first(self, df: DataFrame) -> None:
        super()._write_first(self._arranged(df))

    def _upsert_winners(
        self, df: DataFrame, deduped_df: DataFrame, stats: BatchStats | None
    ) -> AffectedPartitions:
        """Upsert ``deduped_df``, which has one row per key in ``df``, evaluating it only once."""
        if self.partition_by and not self.keys_fix_partition:
            # Duplicates can span partitions, and only the surviving row's partition gets a new row.
            with staged(deduped_df) as staged_df:
                return self.upsert(staged_df, check_keys=False)
        stats = stats or self.footprint(df)
        return self._swap(self._keys_to_join(df, stats, repeat=True), deduped_df, stats)

    def _swap(
        self, keys_df: DataFrame, new_df: DataFrame, stats: BatchStats | None
    ) -> AffectedPartitions:
        """Delete existing rows that match ``keys_df`` and insert ``new_df``."""
        existing_df = self.read()
        if stats is None:
            self.overwrite(
                self._join(existing_df, keys_df, "left_anti").unionByName(new_df)
            )
            log.info("Merged a batch into %s", self.path)
            return None

        partitions_with_deletes, partitions_to_clear = self._partitions_losing_rows(
            existing_df, keys_df, stats
        )
        partitions_to_rewrite = (
            stats.filled_partitions | partitions_with_deletes
        ) - partitions_to_clear
        if partitions_to_rewrite:
            existing_df = existing_df.filter(self.within(partitions_to_rewrite))
            retained_df, *null_key_dfs = self._sift(
                existing_df, keys_df, stats, "left_anti"
            )
            self._rewrite(retained_df, _union(new_df, *null_key_dfs))
        self.clear_partitions(partitions_to_clear)
        log.info(
            "Merged a batch into %d partitions of %s",
            len(partitions_to_rewrite | partitions_to_clear),
            self.path,
        )
        return stats.partitions | partitions_with_deletes

    def _rewrite(self, retained_df: DataFrame, new_df: DataFrame) -> None:
        self._swap_in(retained_df.unionByName(self._arranged(new_df)))

    def _keys_to_join(
        self, batch_df: DataFrame, stats: BatchStats | None, *, repeat: bool = False
    ) -> DataFrame:
        """Select the batch's join keys, with a join hint based on their estimated size."""
        keys_df = batch_df.select(quote_identifiers(self.keys))
        if stats is None:
            return keys_df.distinct() if repeat else keys_df
        if self._broadcasts(stats.key_bytes):
            return F.broadcast(keys_df)
        unique_keys_df = self._beside_stored_rows(
            keys_df.distinct() if repeat else keys_df
        )
        return hint_shuffle_join(unique_keys_df, stats.key_bytes, self._tasks)

    def _beside_stored_rows(self, keys_df: DataFrame) -> DataFrame:
        """Co-partition the keys with the existing rows, if their partitioning is known."""
        return keys_df

    def _broadcasts(self, key_bytes: int) -> bool:
        return can_broadcast(self.spark, key_bytes)

    @property
    def _tasks(self) -> int:
        """The number of tasks in a shuffle join."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Distribute new rows across write tasks."""
        return (
            df.hint("rebalance", *quote_identifiers(self.partition_by))
            if self.many_partitions
            else df
        )

    def _partitions_losing_rows(
        self, existing_df: DataFrame, keys_df: DataFrame, stats: BatchStats
    ) -> tuple[set[Partition], set[Partition]]:
        """Return the partitions with deletes but no new rows, and the subset that become empty."""
        if self.keys_fix_partition:
            delete_only_partitions = stats.partitions - stats.filled_partitions
            if not delete_only_partitions:
                return set(), set()
            candidates_df = existing_df.filter(self.within(delete_only_partitions))
        else:
            candidates_df = existing_df.filter(~self.within(stats.filled_partitions))
        if candidates_df.isEmpty():
            return set(), set()
        is_matched = F.col("_matched").isNotNull()
        partition_deletes = (
            self._join(
                candidates_df, keys_df.withColumn("_matched", F.lit(True)), "left"
            )
            .groupBy(quote_identifiers(self.partition_by))
            .agg(F.bool_or(is_matched).alias("_loses_some"), F.bool_and(is_matched))
            .filter("_loses_some")
            .collect()
        )
        return (
            {tuple(partition) for *partition, _, _ in partition_deletes},
            {
                tuple(partition)
                for *partition, _, all_deleted in partition_deletes
                if all_deleted
            },
        )

    def _require_unique_keys(self, batch_df: DataFrame) -> None:
        matchable_df = (
            batch_df if self.null_safe else batch_df.filter(all_not_null(self.keys))
        )
        key_counts_df = matchable_df.groupBy(quote_identifiers(self.keys)).agg(
            F.count("*").alias("_copies")
        )
        num_duplicate_keys = key_counts_df.filter("_copies > 1").count()
        if num_duplicate_keys:
            raise DuplicateKeys(
                f"{self.path}: {num_duplicate_keys} values of {self.keys} repeat in the batch"
            )

    def _sift(
        self,
        existing_df: DataFrame,
        keys_df: DataFrame,
        stats: BatchStats | None,
        how: str,
    ) -> list[DataFrame]:
        """Semi or anti join, handling null keys separately as null-safe joins can't use buckets."""
        if stats is None:
            return [self._join(existing_df, keys_df, how)]
        joined_df = join_on(existing_df, keys_df, self.keys, how, null_safe=False)
        if not (self.null_safe and stats.has_null_keys):
            return [joined_df]
        keys_not_null = all_not_null(self.keys)
        return [
            joined_df.filter(keys_not_null),
            self._join(
                existing_df.filter(~keys_not_null), keys_df.filter(~keys_not_null), how
            ),
        ]

    def _join(self, existing_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return join_on(existing_df, keys_df, self.keys, how, null_safe=self.null_safe)


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
