"""DuckDB reference SQL for the final output of the streaming queries."""

from lakerefine.trips.common_sql import (
    ALL_DELIVERIES,
    CALENDAR_COLUMNS,
    HAS_COMPLETE_KEY,
    CORE_COLUMNS,
    DATE,
    IS_VALID,
    RAW_WITH_DAMAGED,
    RAW_WITH_UPDATES,
    latest_records_sql,
    marts,
    valid,
)

STREAM_BRONZE_UPSERT_SQL = f"SELECT {CORE_COLUMNS}, delivery_date, {CALENDAR_COLUMNS} FROM {latest_records_sql(RAW_WITH_UPDATES)}"

STREAM_GOLD_MARTS_SQL = "FROM " + marts(valid(latest_records_sql(RAW_WITH_UPDATES)))

STREAM_SILVER_CLEAN_SQL = (
    f"SELECT {CORE_COLUMNS}, {CALENDAR_COLUMNS} FROM {valid(RAW_WITH_DAMAGED)}"
)

STREAM_VENDOR_HOUR_WINDOWS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       VendorID, count(*) AS trip_count, sum(total_amount) AS revenue
FROM {valid("raw_trips")} GROUP BY ALL
"""

STREAM_LATE_CUTOFF_SQL = f"""
WITH trips AS (SELECT delivery_date, {DATE}, total_amount FROM {valid(RAW_WITH_UPDATES)}),
judged AS (
    SELECT *, coalesce(
        (SELECT max(date) FROM trips AS earlier WHERE earlier.delivery_date < trips.delivery_date)
            - date > 14,
        false
    ) AS late
    FROM trips
)
SELECT date, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       sum(total_amount) FILTER (NOT late) AS revenue
FROM judged GROUP BY ALL
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT delivery_date, count(*) AS row_count, count(*) - count(VendorID) AS missing_vendor,
       count(*) - count(tpep_pickup_datetime) AS missing_pickup,
       count(*) - count(tpep_dropoff_datetime) AS missing_dropoff,
       count(*) FILTER (NOT {IS_VALID}) AS invalid_rows,
       min(fare_amount) FILTER (NOT isnan(fare_amount)) AS min_fare,
       bool_and({HAS_COMPLETE_KEY}) AS passed
FROM {ALL_DELIVERIES} GROUP BY ALL
"""

STREAM_INGEST_RESTART_SQL = f"""
SELECT delivery_date, VendorID, count(*) AS row_count, sum(total_amount) AS revenue
FROM {RAW_WITH_UPDATES} GROUP BY ALL
"""
