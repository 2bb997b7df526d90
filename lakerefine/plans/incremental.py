"""Incremental quality checks and mart aggregation, with cost proportional to changed partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.cleaning import Cleaning
from lakerefine.operators.marts import Mart, merge_subtotals, summarize
from lakerefine.quality.contract import Check, Contract
from lakerefine.sources.bookmark import Bookmark, versions
from lakerefine.sources.files import Location, digest
from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.table import Table

log = logging.getLogger(__name__)


def enforce_on_table(contract: Contract, table: KeyedTable, bookmark: Bookmark) -> None:
    """Raise a ``QualityError`` if the stored table violates the contract.

    Partitions recorded as validated in ``bookmark`` are skipped when the changed partitions are
    enough to decide every check. Failures are always evaluated and reported on the full table.
    """
    if not table.partition_by or not all(
        _supports_incremental_check(c, table) for c in contract.checks
    ):
        contract.enforce(table.read(), keyed_by=table.keys)
        return
    current_versions = versions(contract, table)
    changed_partitions = bookmark.pending(current_versions)
    if changed_partitions == set() and not bookmark.lost_any(current_versions):
        log.info("%s has not changed since it passed its checks", contract.table)
        return
    if changed_partitions and all(
        check.passed
        for check in contract.evaluate(
            table.read(changed_partitions), keyed_by=table.keys
        ).collect()
    ):
        log.info(
            "%s passed its checks in %d changed partitions",
            contract.table,
            len(changed_partitions),
        )
    else:
        contract.enforce(table.read(), keyed_by=table.keys)
    bookmark.save(current_versions)


def summarize_table(
    source: Table,
    marts: Sequence[Mart],
    subtotals_dir: Location,
    cleaning: Cleaning | None = None,
) -> DataFrame:
    """Apply :func:`summarize` to a stored table, using only valid rows if ``cleaning`` is given.

    Per-partition subtotals are stored in a small table under ``subtotals_dir`` and recomputed only
    for changed partitions. Unlike applying deltas, this is idempotent, never drifts, and recovers
    when a NaN is corrected.
    """
    current_versions = versions((marts, cleaning), source)
    location = subtotals_dir / digest(source.path, repr(marts), repr(cleaning))
    bookmark = Bookmark(location / "_bookmark")
    changed_partitions = bookmark.pending(current_versions)

    df = source.read(changed_partitions)
    subtotals_df = summarize(
        cleaning.accepted(df) if cleaning else df, marts, source.partition_by
    )
    if not source.partition_by:
        return subtotals_df
    table = Table(source.spark, location.uri, subtotals_df.schema, source.partition_by)
    table.finish_swaps()
    stale_partitions = (
        current_versions if changed_partitions is None else changed_partitions
    )
    if stale_partitions and table.exists():
        # Placeholder rows belong to no mart and force an overwrite of partitions with no totals left.
        placeholders_df = source.spark.sql("SELECT 1").select(
            F.inline(table.partition_values(stale_partitions))
        )
        subtotals_df = subtotals_df.unionByName(
            placeholders_df, allowMissingColumns=True
        )
    if stale_partitions:
        table.replace_partitions(subtotals_df)
        bookmark.save(current_versions)
    return merge_subtotals(table.read(current_versions), marts)


def _supports_incremental_check(check: Check, table: KeyedTable) -> bool:
    """Return whether checking only changed partitions is enough for a table that passed before."""
    if check.metric.name in ("row_count", "min"):
        return check.op in (">", ">=")
    requires_zero = check.op in ("=", "<=") and check.threshold == 0
    if check.metric.name == "duplicate_count":
        covers_key = set(table.keys) <= set(check.metric.columns)
        return requires_zero and covers_key and table.keys_fix_partition
    return requires_zero and check.metric.name == "missing_count"
