"""Revenue and demand marts over cleaned trips, computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_finite
from lakerefine.operators.marts import labelled_cube
from lakerefine.trips.data import (
    DAMAGED_TRIPS,
    PICKUP,
    PICKUP_ZONE,
    PLAN,
    RAW_TRIPS,
    TOTAL,
    VENDOR,
    clean_trips,
    aggregate_count_and_revenue,
    pickup_date,
    read_table,
    read_trips,
)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of cleaned trips per pickup date, ordered by date."""
    return _build_gold_mart(spark, data_dir, "revenue_by_day")


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of cleaned trips per meter vendor, ordered by vendor with nulls first."""
    return _build_gold_mart(spark, data_dir, "revenue_by_vendor")


def hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips per hour of day across all dates, ordered by hour."""
    return _build_gold_mart(spark, data_dir, "hourly_trips")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trip count and revenue over pickup date, vendor and hour."""
    trips = clean_trips(read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS))
    return labelled_cube(
        trips.select(pickup_date(), VENDOR, F.hour(PICKUP).alias("hour"), TOTAL),
        dimensions={"date": "date", "vendor": VENDOR, "hour": "hour"},
        measures={"trip_count": F.count("*"), "revenue": F.sum(TOTAL)},
    )


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip count and revenue per pickup zone, joining names after aggregation."""
    trips = clean_trips(read_trips(spark, data_dir, RAW_TRIPS), also=[PICKUP_ZONE])
    totals = aggregate_count_and_revenue(
        PLAN.dated(trips), "month", PICKUP_ZONE, count="trip_count"
    )
    zones = read_table(spark, data_dir, "taxi_zones").withColumnRenamed(
        "zone_id", PICKUP_ZONE
    )
    return totals.join(zones, PICKUP_ZONE, "left").select(
        "month", PICKUP_ZONE, "zone_name", "district", "trip_count", "revenue"
    )


def top_vendors_by_day(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each day's top vendors by revenue rounded to cents, breaking ties by lowest ID."""
    daily_revenue = (
        clean_trips(read_trips(spark, data_dir, RAW_TRIPS))
        .filter(F.col(VENDOR).isNotNull() & all_finite(TOTAL))
        .groupBy(pickup_date(), VENDOR)
        .agg(F.round(F.sum(TOTAL), 2).alias("revenue"))
    )
    rank_window = Window.partitionBy("date").orderBy(F.desc("revenue"), VENDOR)
    return (
        daily_revenue.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= places)
        .join(read_table(spark, data_dir, "meter_vendors"), VENDOR, "left")
        .select("date", "position", VENDOR, "vendor_name", "revenue")
    )


def vendor_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per vendor, with rolling seven-day and month-to-date totals.

    The windows run over daily aggregates, so even the largest vendor has only one row per day.
    """
    daily_revenue = (
        clean_trips(read_trips(spark, data_dir, RAW_TRIPS))
        .groupBy(VENDOR, pickup_date())
        .agg(F.sum(TOTAL).alias("revenue"))
    )
    rolling_7d_window = (
        Window.partitionBy(VENDOR).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy(VENDOR, F.trunc("date", "month")).orderBy("date")
    return daily_revenue.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_7d_window)
    ).withColumn("revenue_mtd", F.sum("revenue").over(mtd_window))


def _build_gold_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return PLAN.mart(name).report(
        clean_trips(read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS))
    )
