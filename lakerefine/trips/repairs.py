"""Repairs to a loaded lake: schema evolution, delivery rollback, and quarantine release."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_not_null
from lakerefine.plans.lake import Lake
from lakerefine.plans.repairs import release, withdraw
from lakerefine.sources.scratch import materialize
from lakerefine.sources.table import Table
from lakerefine.trips.data import (
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    PLAN,
    RAW_TRIPS,
    KEY_REPAIRS,
    SUPPLIED_KEY_COLUMNS,
    TRIP_UPDATES,
    VENDOR,
    WIDENED_TRIPS,
    aggregate_count_and_revenue,
    create_lake,
    pickup_date,
    read_table,
    read_trips,
)

FAULTY_DELIVERIES = (date(2024, 4, 4), date(2024, 4, 6), date(2024, 4, 7))


def bronze_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery with a new column, then reopen the lake from its path and return bronze."""
    lake = create_lake(spark)
    delivery_df = read_table(spark, data_dir, WIDENED_TRIPS)
    lake.load_bronze(read_trips(spark, data_dir, RAW_TRIPS))
    lake.widened(delivery_df.schema).load_bronze(delivery_df)
    if not lake.bronze.exists():
        return PLAN.dated(delivery_df)
    return Lake.open(spark, PLAN, lake.root).bronze.read()


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, days: Collection[date] = FAULTY_DELIVERIES
) -> DataFrame:
    """Return row count and revenue per layer, delivery and month, before and after a rollback."""
    lake = create_lake(spark)
    history_df = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS)
    lake.load_history(history_df, DELIVERY_DATE)
    lake.load_gold()

    def summarize_layers(stage: str) -> DataFrame:
        layers_df = _union_with_label(
            {"bronze": lake.bronze, "silver": lake.silver}, "layer"
        )
        group_columns = (F.lit(stage).alias("stage"), "layer", DELIVERY_DATE, "month")
        return aggregate_count_and_revenue(layers_df, *group_columns, count="row_count")

    before_df = materialize(summarize_layers("before"))
    withdraw(lake, history_df, DELIVERY_DATE, days)
    return before_df.unionByName(summarize_layers("after"))


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count and revenue per table, vendor and day after repairing quarantined keys."""
    lake = create_lake(spark)
    raw_df = read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)
    lake.set_aside(raw_df.filter(~all_not_null(PLAN.keys)), "first-load")
    lake.load_bronze(raw_df.filter(all_not_null(PLAN.keys)))
    lake.load_silver()
    lake.load_gold()
    release(
        lake,
        read_table(spark, data_dir, KEY_REPAIRS),
        SUPPLIED_KEY_COLUMNS,
        DELIVERY_DATE,
    )
    tables = {
        "quarantine": lake.quarantine,
        "bronze": lake.bronze,
        "silver": lake.silver,
    }
    combined_df = _union_with_label(tables, "table_name")
    return aggregate_count_and_revenue(
        combined_df, "table_name", VENDOR, pickup_date(), count="row_count"
    )


def _union_with_label(tables: Mapping[str, Table], label: str) -> DataFrame:
    labelled_dfs = (
        table.read().withColumn(label, F.lit(name)) for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
