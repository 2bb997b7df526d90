"""Taxi zone analytics: PageRank on trip flows, hourly demand clustering and weekly forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_not_null
from lakerefine.models.forecast import forecast_week
from lakerefine.models.kmeans import cluster_share_vectors
from lakerefine.models.pagerank import pagerank
from lakerefine.trips.data import (
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    PLAN,
    RAW_TRIPS,
    read_table,
    read_trips,
)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones with PageRank on the pickup-to-dropoff graph. The scores sum to 1."""
    scores_df = pagerank(
        read_trips(spark, data_dir, RAW_TRIPS), PICKUP_ZONE, DROPOFF_ZONE
    )
    return scores_df.withColumnRenamed("node", "zone_id")


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones with k-means on their hour-of-day trip distributions."""
    hourly_counts_df = (
        read_trips(spark, data_dir, RAW_TRIPS)
        .filter(all_not_null([PICKUP, PICKUP_ZONE]))
        .groupBy(PICKUP_ZONE, F.hour(PICKUP).alias("hour"))
        .count()
    )
    zone_counts_df = hourly_counts_df.groupBy(PICKUP_ZONE).agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    hourly_shares = F.expr(
        "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trip_count)"
    )
    profiles_df = zone_counts_df.select(
        PICKUP_ZONE, "trip_count", hourly_shares.alias("profile")
    )
    return cluster_share_vectors(profiles_df, "profile", "trip_count", clusters).drop(
        "profile"
    )


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    weeks: int = 12,
) -> DataFrame:
    """Return predicted and actual trips per listed zone and hour for the week after training."""
    trips_df = read_trips(spark, data_dir, RAW_TRIPS).select(
        *PLAN.keys, F.col(PICKUP_ZONE).alias("zone_id")
    )
    zones_df = read_table(spark, data_dir, "taxi_zones").select("zone_id")
    forecast_df = forecast_week(trips_df.distinct(), zones_df, PICKUP, first_day, weeks)
    return forecast_df.withColumnsRenamed(
        {"predicted": "predicted_trips", "actual": "actual_trips"}
    )
