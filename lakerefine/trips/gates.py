"""Data quality gates for stored layers and incoming deliveries, plus user-defined checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerefine.plans.admission import ingest_deliveries
from lakerefine.quality.rule_suite import evaluate_rules
from lakerefine.trips.data import (
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    LEGACY_TRIPS,
    PLAN,
    RAW_TRIPS,
    TRIP_UPDATES,
    clean_trips,
    create_lake,
    read_table,
    read_trips,
)


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bronze is non-empty, with unique trips and non-null key and calendar columns."""
    lake = create_lake(spark)
    lake.load_bronze(read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS))
    return PLAN.contracts["bronze"].audit(lake.bronze.read())


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver's row count, missing values, and minimum distance, fare and passenger count."""
    lake = create_lake(spark)
    lake.apply_to_silver(read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS))
    return PLAN.contracts["silver"].audit(lake.silver.read())


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily revenue mart is non-empty with no missing values or negative revenue."""
    lake = create_lake(spark, PLAN.with_marts("revenue_by_day"))
    lake.load_gold(clean_trips(read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)))
    return PLAN.contracts["revenue_by_day"].audit(lake.marts["revenue_by_day"].read())


def check_before_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery before merging into bronze, and report its status and row changes."""
    return ingest_deliveries(
        create_lake(spark),
        read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS),
        DELIVERY_DATE,
    )


def check_suite_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each check in ``quality_rules`` and report whether it passed, failed or errored."""
    tables = {
        name: read_trips(spark, data_dir, name)
        for name in (RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS)
    }
    tables[LEGACY_TRIPS] = read_table(spark, data_dir, LEGACY_TRIPS)
    return evaluate_rules(read_table(spark, data_dir, "quality_rules"), tables)
