"""Repair jobs that roll back bad deliveries and reprocess quarantined rows.

Both jobs are idempotent and can be retried after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    quote_identifiers,
    all_not_null,
    quote_identifier,
)
from lakerefine.operators.joins import GroupFacts, join_on
from lakerefine.plans.lake import Lake
from lakerefine.plans.plan import Plan
from lakerefine.sources.scratch import staged
from lakerefine.sources.table import Partition, Table


def withdraw(
    lake: Lake,
    history_df: DataFrame,
    delivery_column: str,
    delivery_dates: Collection[date],
) -> None:
    """Roll back the given deliveries in all layers, as if they had never been loaded.

    Stored rows from other deliveries need no change. Each deleted key is restored from its latest
    remaining delivery in the raw ``history_df``, or the latest valid one for silver.
    Both layers share a single scan of the history.
    """
    layers = {"_in_bronze": lake.bronze, "_in_silver": lake.silver}
    is_withdrawn = (
        F.col(quote_identifier(delivery_column))
        .isin(list(delivery_dates))
        .eqNullSafe(True)
    )
    for table in layers.values():
        table.finish_swaps()
    with staged(
        _find_matching_keys(is_withdrawn, layers, lake.plan)
    ) as affected_keys_df:
        if partitions_by_flag := _partitions_per_flag(
            affected_keys_df, layers, lake.plan
        ):
            remaining_df = lake.delivered_versions(
                history_df.filter(~is_withdrawn), delivery_column, affected_keys_df
            )
            with staged(remaining_df) as versions_df:
                for flag, partitions in partitions_by_flag.items():
                    keys_df, valid_only = (
                        affected_keys_df.filter(flag),
                        layers[flag] is lake.silver,
                    )
                    restored_df = lake.latest_of(
                        versions_df, delivery_column, keys_df, valid=valid_only
                    )
                    layers[flag].delete_where(
                        is_withdrawn, instead=restored_df, within=partitions
                    )
    lake.sync_gold(lake.silver)


def release(
    lake: Lake,
    repairs_df: DataFrame,
    repair_columns: Mapping[str, str],
    version_column: str,
) -> None:
    """Fill null key columns of quarantined rows, upsert the rows and remove them from quarantine.

    Repairs match rows on the key as delivered, including nulls. ``repair_columns`` maps each key
    column to the ``repairs_df`` column holding its fill value. The non-null value with the highest
    ``version_column`` is used, with ties broken by the highest value. Rows whose key is still
    incomplete remain in quarantine unchanged.
    """
    keys, quarantine = lake.plan.keys, lake.quarantine
    quarantine.finish_swaps()
    quarantined_df = quarantine.read()
    latest_value_aggs = (
        F.max(
            F.when(
                F.isnotnull(column),
                F.struct(
                    quote_identifier(version_column), F.col(column).alias("value")
                ),
            )
        )
        for column in quote_identifiers(repair_columns[key] for key in keys)
    )
    fill_values = F.struct(
        *(agg["value"].alias(key) for key, agg in zip(keys, latest_value_aggs))
    )
    latest_repairs_df = repairs_df.groupBy(quote_identifiers(keys)).agg(
        fill_values.alias("_supplied")
    )
    null_key_counts_df = (
        quarantined_df.filter(~all_not_null(keys))
        .groupBy(quote_identifiers(keys))
        .agg(F.count("*").alias("_rows"))
    )
    repaired_keys = {
        key: F.coalesce(quote_identifier(key), f"_supplied.{quote_identifier(key)}")
        for key in keys
    }
    has_complete_key = F.array_min(F.array(*map(F.isnotnull, repaired_keys.values())))
    repair_lookup = GroupFacts.of(
        join_on(null_key_counts_df, latest_repairs_df, keys).filter(has_complete_key),
        keys,
        "_rows",
    )
    if not repair_lookup.total_rows:
        return

    joined_df = repair_lookup.attach(quarantined_df, "left")
    is_repaired = F.isnotnull("_supplied")
    repaired_df = (
        joined_df.filter(is_repaired)
        .withColumns(repaired_keys)
        .select(quote_identifiers(lake.raw_schema.names))
    )
    with staged(lake.plan.bronze_rows(repaired_df)) as batch_df:
        lake.load_bronze_and_silver(batch_df)
    lake.sync_gold(lake.silver)
    affected_partitions = (
        joined_df.filter(is_repaired)
        .select(quote_identifiers(quarantine.partition_by))
        .distinct()
        .collect()
    )
    partition_filter = quarantine.within(
        [tuple(partition) for partition in affected_partitions]
    )
    remaining_df = joined_df.filter(partition_filter & ~is_repaired).select(
        quote_identifiers(quarantined_df.columns)
    )
    quarantine.delete_where(partition_filter, instead=remaining_df)


def _find_matching_keys(
    condition: Column, layers: Mapping[str, Table], plan: Plan
) -> DataFrame:
    """Return the distinct keys and partitions of rows matching ``condition``, flagged per layer."""
    columns = quote_identifiers(dict.fromkeys([*plan.keys, *plan.partition_by]))
    layer_dfs = (
        table.read().filter(condition).select(*columns, F.lit(flag).alias("_layer"))
        for flag, table in layers.items()
    )
    flags = (F.bool_or(F.col("_layer") == flag).alias(flag) for flag in layers)
    return reduce(DataFrame.union, layer_dfs).groupBy(columns).agg(*flags)


def _partitions_per_flag(
    keys_df: DataFrame, flags: Collection[str], plan: Plan
) -> dict[str, set[Partition]]:
    """Map each flag, in order, to the partitions where it is set. Flags never set are omitted."""
    rows = (
        keys_df.select(*flags, *quote_identifiers(plan.partition_by))
        .distinct()
        .collect()
    )
    partitions_by_flag = {
        flag: {row[len(flags) :] for row in rows if row[flag]} for flag in flags
    }
    return {
        flag: partitions
        for flag, partitions in partitions_by_flag.items()
        if partitions
    }
