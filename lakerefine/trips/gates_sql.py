"""DuckDB reference queries for the quality gates."""

from lakerefine.quality.contract_sql import (
    HAS_ROWS_SQL,
    least,
    none_missing,
    report,
    unique,
)
from lakerefine.trips.common_sql import (
    ALL_DELIVERIES,
    CALENDAR_COLUMNS,
    CLEAN_WITH_DAMAGED,
    HAS_COMPLETE_KEY,
    DATE,
    TRIP_KEY,
    RAW_WITH_DAMAGED,
)

BRONZE_QUALITY_GATE_SQL = report(
    "bronze_trips",
    f"(SELECT DISTINCT {TRIP_KEY}, {CALENDAR_COLUMNS} FROM {RAW_WITH_DAMAGED})",
    HAS_ROWS_SQL,
    *map(none_missing, [*TRIP_KEY.split(", "), "year", "month"]),
    unique("tpep_pickup_datetime", "VendorID", "tpep_dropoff_datetime"),
)

SILVER_QUALITY_GATE_SQL = report(
    "silver_trips",
    CLEAN_WITH_DAMAGED,
    HAS_ROWS_SQL,
    *map(none_missing, ["VendorID", "trip_distance", "fare_amount", "passenger_count"]),
    least("trip_distance", ">", 0),
    least("fare_amount", ">", 0),
    least("passenger_count", ">=", 1),
)

GOLD_QUALITY_GATE_SQL = report(
    "revenue_by_day",
    f"(SELECT {DATE}, sum(total_amount) AS total_revenue FROM {CLEAN_WITH_DAMAGED} GROUP BY ALL)",
    HAS_ROWS_SQL,
    none_missing("date"),
    none_missing("total_revenue"),
    least("total_revenue", ">=", 0),
)

CHECK_BEFORE_MERGE_SQL = f"""
WITH judged AS (
    SELECT *, bool_and({HAS_COMPLETE_KEY}) OVER (PARTITION BY delivery_date) AS accepted
    FROM (SELECT DISTINCT delivery_date, {TRIP_KEY} FROM {ALL_DELIVERIES})
),
marked AS (
    SELECT *, delivery_date = min(delivery_date) OVER (PARTITION BY {TRIP_KEY}, accepted) AS is_new
    FROM judged
),
counted AS (
    SELECT delivery_date, count(*) AS batch_rows,
           count(*) FILTER (NOT {HAS_COMPLETE_KEY}) AS null_key_rows, accepted,
           count(*) FILTER (accepted AND is_new) AS inserted_rows,
           count(*) FILTER (accepted AND NOT is_new) AS updated_rows
    FROM marked GROUP BY delivery_date, accepted
)
SELECT *, (sum(inserted_rows) OVER (ORDER BY delivery_date))::BIGINT AS stored_rows FROM counted
"""
