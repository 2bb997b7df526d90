"""Data quality reports on the raw trips and the vendors that supply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.concurrency import run_concurrently
from lakerefine.functions.columns import all_finite, all_not_null
from lakerefine.operators.conform import detect_schema_drift
from lakerefine.operators.dedupe import dedupe
from lakerefine.quality.lookups import find_unknown_ids
from lakerefine.quality.profile import profile_columns
from lakerefine.quality.volume import check_daily_volume
from lakerefine.sources.scratch import create_scratch_dir
from lakerefine.sources.table import Table
from lakerefine.trips.data import (
    CHARGE_COLUMNS,
    CORE_COLUMNS,
    CORE_VALUE_COLUMNS,
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    DROPOFF_ZONE,
    TRIP_KEY,
    LEGACY_TRIPS,
    PICKUP,
    PICKUP_ZONE,
    PLAN,
    RAW_TRIPS,
    TOTAL,
    TRIP_SCHEMA,
    TRIP_UPDATES,
    VENDOR,
    read_table,
    read_trips,
    sum_of_charges,
)

HALF_A_CENT = 0.005


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, NaN and distinct counts, and value range."""
    return profile_columns(read_trips(spark, data_dir, RAW_TRIPS))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the legacy and current schemas, and the values a backfill would lose."""
    return detect_schema_drift(read_table(spark, data_dir, LEGACY_TRIPS), TRIP_SCHEMA)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys, excluding keys that contain nulls.

    A single variant indicates a resent record; multiple variants indicate conflicting values.
    """
    return (
        read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)
        .filter(all_not_null(TRIP_KEY))
        .groupBy(*CORE_COLUMNS)
        .count()
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.min(TOTAL).alias("min_total"),
            F.max(TOTAL).alias("max_total"),
        )
        .filter("copies > 1")
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected rows to separate tables; return the rejects with all reasons."""
    trips = read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)
    output_dir = create_scratch_dir(spark, "tables")
    splits = {
        "accepted": PLAN.cleaning.accepted(trips),
        "quarantine": PLAN.cleaning.rejected(trips),
    }
    tables = {
        name: Table(spark, f"{output_dir}/{name}", df.schema)
        for name, df in splits.items()
    }
    run_concurrently(spark, lambda name: tables[name].overwrite(splits[name]), splits)
    return tables["quarantine"].read().select(*CORE_COLUMNS, "reasons")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by deduplication and by each silver rule, in the order applied."""
    trips = read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)
    measures = {"copies": F.count("*")}
    deduped = dedupe(
        trips, PLAN.keys, PLAN.prefer, values=CORE_VALUE_COLUMNS, measures=measures
    )
    return PLAN.cleaning.funnel(deduped, "copies")


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-key, duplicate and invalid rows per delivery and vendor."""
    trips = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS)
    counts_by_key = trips.groupBy(DELIVERY_DATE, *TRIP_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(~PLAN.cleaning.is_valid(trips)).alias("invalid"),
    )
    has_complete_key = all_not_null(TRIP_KEY)
    rows_per_key = F.col("copies")
    measures = {
        "row_count": F.sum(rows_per_key),
        "null_key_rows": F.sum(F.when(has_complete_key, 0).otherwise(rows_per_key)),
        "surplus_rows": F.sum(F.when(has_complete_key, rows_per_key - 1).otherwise(0)),
        "invalid_rows": F.sum("invalid"),
        "invalid_share": F.sum("invalid") / F.sum(rows_per_key),
    }
    return (
        counts_by_key.groupBy(DELIVERY_DATE, VENDOR)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .join(read_table(spark, data_dir, "meter_vendors"), VENDOR, "left")
        .select(DELIVERY_DATE, VENDOR, "vendor_name", *measures)
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in the period with no trips, or with volume far above or below the prior week's."""
    trips = read_trips(spark, data_dir, RAW_TRIPS).select(*PLAN.keys).distinct()
    ((start_date, end_date),) = PLAN.cleaning.period.spans()
    return check_daily_volume(trips, PICKUP, start_date, end_date).withColumnRenamed(
        "row_count", "trip_count"
    )


def unknown_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor and zone IDs that appear in trips but are missing from the lookup tables."""
    vendors = read_table(spark, data_dir, "meter_vendors").select(VENDOR)
    zones = read_table(spark, data_dir, "taxi_zones").select("zone_id")
    return find_unknown_ids(
        read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS),
        known={VENDOR: vendors, PICKUP_ZONE: zones, DROPOFF_ZONE: zones},
        measures={"row_count": F.count("*"), "first_delivery": F.min(DELIVERY_DATE)},
    )


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each row's total with the sum of its charges and count mismatches per vendor.

    The cleaning rules do not cover this check.
    """
    has_finite_amounts = all_finite(TOTAL, *CHARGE_COLUMNS)
    abs_diff = F.abs(F.col(TOTAL) - sum_of_charges())
    is_mismatch = has_finite_amounts & (abs_diff > HALF_A_CENT)
    return (
        read_trips(spark, data_dir, RAW_TRIPS)
        .groupBy(VENDOR)
        .agg(
            F.count_if(has_finite_amounts).alias("checked_rows"),
            F.count_if(~has_finite_amounts).alias("unchecked_rows"),
            F.count_if(is_mismatch).alias("mismatched_rows"),
            F.sum(F.when(is_mismatch, abs_diff).otherwise(0.0)).alias("total_gap"),
        )
    )


def summarize_deliveries(trips: DataFrame) -> DataFrame:
    """Summarize each delivery: row count, pickup time range, revenue and total remark length."""
    return trips.groupBy(DELIVERY_DATE).agg(
        F.count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.sum(TOTAL).alias("revenue"),
        F.coalesce(F.sum(F.length("remark")), F.lit(0)).alias("remark_chars"),
    )
