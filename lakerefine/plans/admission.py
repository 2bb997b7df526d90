"""Validate deliveries before ingestion so that failed ones never reach bronze."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    quote_identifiers,
    all_not_null,
    quote_identifier,
)
from lakerefine.operators.dedupe import dedupe
from lakerefine.plans.lake import Lake
from lakerefine.plans.plan import Plan
from lakerefine.quality.contract import Check, QualityError
from lakerefine.quality.metrics import Metric
from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.literal import create_local_df
from lakerefine.sources.scratch import staged
from lakerefine.sources.table import Partition, AffectedPartitions

log = logging.getLogger(__name__)

_INGEST_RESULT_SCHEMA = (
    "batch_rows bigint, null_key_rows bigint, accepted boolean,"
    " inserted_rows bigint, updated_rows bigint, stored_rows bigint"
)
_COMPLETE_KEY_COLUMN = "_whole_key"


def ingest_deliveries(lake: Lake, raw_df: DataFrame, delivery_column: str) -> DataFrame:
    """Upsert deliveries that pass the bronze contract, oldest first, and quarantine the rest.

    Returns one row per date in ``delivery_column``, with the deduplicated and null-key row counts,
    whether it was accepted, the insert and update counts, and the resulting bronze row count.
    """
    plan, results = lake.plan, []
    lake.bronze.finish_swaps()
    partition_counts = (
        _count_rows_by_partition(lake.bronze) if lake.bronze.exists() else {}
    )
    deduped_df = plan.dated(dedupe(raw_df, [*plan.keys, delivery_column], plan.prefer))
    with staged(deduped_df, delivery_column) as deliveries_df:
        reports = _validate_deliveries(plan, deliveries_df, delivery_column)
        for day in sorted(reports, key=lambda day: (day is not None, day)):
            report, day_filter = reports[day], F.col(
                quote_identifier(delivery_column)
            ).eqNullSafe(day)
            counts = {
                c.metric: int(c.observed)
                for c in report
                if c.column_names == _COMPLETE_KEY_COLUMN
            }
            batch_rows, null_key_rows = counts["row_count"], counts["missing_count"]
            accepted = all(check.passed for check in report)
            inserted, updated, total = 0, 0, sum(partition_counts.values())
            if accepted:
                partition_counts = _merge(
                    lake.bronze, deliveries_df.filter(day_filter), partition_counts
                )
                inserted = sum(partition_counts.values()) - total
                updated, total = batch_rows - inserted, total + inserted
            else:
                log.error(
                    "%s is refused: %s", day, QualityError(report[0].table_name, report)
                )
                lake.set_aside(raw_df.filter(day_filter), str(day))
            results.append(
                (day, batch_rows, null_key_rows, accepted, inserted, updated, total)
            )
    return create_local_df(
        lake.spark,
        results,
        f"{quote_identifier(delivery_column)} date, {_INGEST_RESULT_SCHEMA}",
    )


def _merge(
    table: KeyedTable, batch_df: DataFrame, partition_counts: dict[Partition, int]
) -> dict[Partition, int]:
    """Upsert a deduplicated batch and refresh the row counts of the affected partitions."""
    footprint = table.footprint(batch_df) if table.exists() else None
    table.upsert(batch_df, check_keys=False, within=footprint)
    if footprint and table.keys_fix_partition:
        return partition_counts | _count_rows_by_partition(table, footprint.partitions)
    return _count_rows_by_partition(table)


def _count_rows_by_partition(
    table: KeyedTable, partitions: AffectedPartitions = None
) -> dict[Partition, int]:
    counts = (
        table.read(partitions)
        .groupBy(quote_identifiers(table.partition_by))
        .count()
        .collect()
    )
    return {tuple(partition): row_count for *partition, row_count in counts}


def _validate_deliveries(
    plan: Plan, deliveries_df: DataFrame, delivery_column: str
) -> dict[date | None, list[Row]]:
    """Return a quality report per delivery. Deliveries are independent, so one scan covers all.

    Two extra checks that always pass collect the total and null-key row counts.
    """
    count_checks = [
        Check(Metric(name, (_COMPLETE_KEY_COLUMN,)), ">=", 0)
        for name in ("row_count", "missing_count")
    ]
    bronze_contract = plan.contracts["bronze"]
    contract = replace(bronze_contract, checks=(*bronze_contract.checks, *count_checks))
    flagged_df = deliveries_df.withColumn(
        _COMPLETE_KEY_COLUMN, F.when(all_not_null(plan.keys), True)
    )
    reports = defaultdict(list)
    for check in contract.evaluate(
        flagged_df, per=[delivery_column], keyed_by=plan.keys
    ).collect():
        reports[check[delivery_column]].append(check)
    return reports
