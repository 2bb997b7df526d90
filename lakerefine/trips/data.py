"""Trip table readers and definitions shared by all trip queries.

``raw_trips`` is the initial load. ``trip_updates`` holds later deliveries of corrected and
late-arriving trips, ``damaged_trips`` a faulty export with incomplete keys, and ``legacy_trips`` an
archive with an older schema. ``widened_trips`` is a delivery with one additional column, and
``key_repairs`` holds vendor-supplied values for incomplete keys. Trips have no ID column and use a
composite key of vendor, pickup time and dropoff time.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakerefine.operators.dedupe import dedupe
from lakerefine.plans.lake import Lake
from lakerefine.plans.plan import Plan
from lakerefine.sources.raw import read_raw, split_by_date
from lakerefine.sources.scratch import create_scratch_dir

PLAN_FILE = Path(__file__).parent / "config" / "plan.toml"
PLAN = Plan.load(PLAN_FILE)

VENDOR = "VendorID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TOTAL = "total_amount"
PICKUP_ZONE = "pickup_zone_id"
DROPOFF_ZONE = "dropoff_zone_id"
DELIVERY_DATE = "delivery_date"

TRIP_KEY = (VENDOR, PICKUP, DROPOFF)
CORE_VALUE_COLUMNS = ("passenger_count", DISTANCE, FARE, TOTAL)
CORE_COLUMNS = (*TRIP_KEY, *CORE_VALUE_COLUMNS)
CHARGE_COLUMNS = (FARE, "tip_amount", "tolls_amount", "surcharge_amount")
LATEST_FIRST_ORDER = (DELIVERY_DATE, *PLAN.prefer)

TRIP_SCHEMA = (
    StructType()
    .add(VENDOR, LongType())
    .add(PICKUP, TimestampNTZType())
    .add(DROPOFF, TimestampNTZType())
    .add("passenger_count", LongType())
    .add(DISTANCE, DoubleType())
    .add(FARE, DoubleType())
    .add(TOTAL, DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("surcharge_amount", DoubleType())
    .add(PICKUP_ZONE, LongType())
    .add(DROPOFF_ZONE, LongType())
    .add("rate_code", IntegerType())
    .add("payment_type", IntegerType())
    .add("store_and_fwd_flag", StringType())
    .add("remark", StringType())
    .add(DELIVERY_DATE, DateType())
)

RAW_TRIPS = "raw_trips"
TRIP_UPDATES = "trip_updates"
DAMAGED_TRIPS = "damaged_trips"
LEGACY_TRIPS = "legacy_trips"
WIDENED_TRIPS = "widened_trips"
KEY_REPAIRS = "key_repairs"
SUPPLIED_KEY_COLUMNS = {
    VENDOR: "supplied_vendor_id",
    PICKUP: "supplied_pickup",
    DROPOFF: "supplied_dropoff",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def build_table_glob(data_dir: str, *tables: str) -> str:
    """Return a single glob pattern matching the files of all given tables."""
    return table_path(data_dir, "{" + ",".join(tables) + "}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, table))


def read_trips(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read the given trip tables in a single scan."""
    return read_raw(
        spark, *(table_path(data_dir, table) for table in tables), schema=TRIP_SCHEMA
    )


def read_delivery_batches(
    spark: SparkSession, data_dir: str, *update_tables: str
) -> list[DataFrame]:
    """Return batches in arrival order: all of ``raw_trips``, then each subsequent delivery."""
    deliveries = split_by_date(
        read_trips(spark, data_dir, *update_tables), DELIVERY_DATE
    )
    return [read_trips(spark, data_dir, RAW_TRIPS), *deliveries.values()]


def create_lake(spark: SparkSession, plan: Plan = PLAN, **options) -> Lake:
    """Create an empty trip lake in the shared scratch directory."""
    return Lake(spark, plan, create_scratch_dir(spark, "lake"), TRIP_SCHEMA, **options)


def clean_trips(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate trips and apply the silver cleaning rules.

    Prunes to the core columns plus ``also`` before the shuffle.
    """
    return PLAN.cleaning.accepted(
        dedupe(raw, PLAN.keys, PLAN.prefer, values=[*CORE_VALUE_COLUMNS, *also])
    )


def pickup_date() -> Column:
    return F.to_date(PICKUP).alias("date")


def sum_of_charges() -> Column:
    return F.expr(" + ".join(CHARGE_COLUMNS))


def aggregate_count_and_revenue(
    trips: DataFrame, *group_columns: str | Column, count: str
) -> DataFrame:
    """Compute the row count and ``revenue`` per group. ``count`` names the row count column."""
    return trips.groupBy(*group_columns).agg(
        F.count("*").alias(count), F.sum(TOTAL).alias("revenue")
    )
