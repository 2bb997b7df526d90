"""Exploratory queries on raw trips: approximate aggregates, samples and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_not_null
from lakerefine.operators.estimates import (
    approx_distinct,
    approx_quantiles,
    heavy_hitters,
)
from lakerefine.operators.near_duplicates import group_near_duplicates
from lakerefine.operators.sampling import stratified_sample
from lakerefine.trips.data import (
    DROPOFF,
    DROPOFF_ZONE,
    TRIP_KEY,
    PICKUP,
    PICKUP_ZONE,
    RAW_TRIPS,
    TOTAL,
    TRIP_UPDATES,
    VENDOR,
    read_trips,
)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct trips per vendor without deduplicating."""
    trips = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES)
    return trips.groupBy(VENDOR).agg(
        F.count("*").alias("row_count"),
        approx_distinct([PICKUP, DROPOFF]).alias("approx_trips"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p95 and p99 of the total amount per vendor."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = approx_quantiles(
        read_trips(spark, data_dir, RAW_TRIPS), [VENDOR], TOTAL, quantiles
    )
    return estimates.withColumnRenamed("count", "amount_count")


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-zone routes that account for at least 1 in 500 rows.

    Route cardinality is low enough for each task to count every route, so the counts are exact.
    """
    route_columns = [PICKUP_ZONE, DROPOFF_ZONE]
    trips = read_trips(spark, data_dir, RAW_TRIPS).filter(all_not_null(route_columns))
    return heavy_hitters(trips, route_columns, one_in=500).withColumnRenamed(
        "count", "approx_rows"
    )


def vendor_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 1% random sample of trips, stratified by vendor."""
    trips = (
        read_trips(spark, data_dir, RAW_TRIPS)
        .filter(all_not_null(TRIP_KEY))
        .select(*TRIP_KEY)
    )
    sample = stratified_sample(trips, [VENDOR], one_in=100, seed=seed)
    return sample.withColumnRenamed("stratum_rows", "vendor_trips")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate trips that share a vendor and pickup zone.

    Trips whose timestamps are within two seconds of each other are linked transitively.
    """
    trips = read_trips(spark, data_dir, RAW_TRIPS)
    return group_near_duplicates(trips, [VENDOR, PICKUP_ZONE], PICKUP, DROPOFF).select(
        *TRIP_KEY,
        PICKUP_ZONE,
        F.col("group_start").alias("group_pickup"),
        F.col("group_end").alias("group_dropoff"),
        "group_size",
    )
