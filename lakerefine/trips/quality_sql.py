"""DuckDB reference queries for the data quality reports."""

from lakerefine.trips.common_sql import (
    ALL_DELIVERIES,
    HAS_COMPLETE_KEY,
    CORE_COLUMNS,
    DATE,
    IN_QUARTER,
    TRIP_KEY,
    IS_VALID,
    RAW_WITH_DAMAGED,
    dedupe_sql,
)

_NUMERIC_COLUMNS = (
    "VendorID passenger_count trip_distance fare_amount total_amount tip_amount tolls_amount"
    " surcharge_amount pickup_zone_id dropoff_zone_id rate_code payment_type"
).split()
_OTHER_COLUMNS = (
    "tpep_pickup_datetime tpep_dropoff_datetime store_and_fwd_flag remark delivery_date"
).split()
_HAS_MISSING_VALUES = """(
    tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR passenger_count IS NULL
    OR coalesce(isnan(trip_distance), true) OR coalesce(isnan(fare_amount), true)
)"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(value) AS null_count,
           count(*) FILTER (isnan(number)) AS nan_count, count(DISTINCT value) AS distinct_count,
           min(number) FILTER (NOT isnan(number)) AS min_value,
           max(number) FILTER (NOT isnan(number)) AS max_value
    FROM (
        SELECT {column} AS value,
               {column if column in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS number
        FROM raw_trips
    )""" for column in _NUMERIC_COLUMNS + _OTHER_COLUMNS)

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT {TRIP_KEY}, count(*) AS copies,
       count(DISTINCT (passenger_count, trip_distance, fare_amount, total_amount)) AS variants,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM {RAW_WITH_DAMAGED} WHERE {HAS_COMPLETE_KEY} GROUP BY ALL HAVING count(*) > 1
"""

REJECT_QUARANTINE_SQL = f"""
SELECT {CORE_COLUMNS},
       concat_ws(',', if({_HAS_MISSING_VALUES}, 'missing', NULL),
                      if(trip_distance <= 0, 'distance', NULL),
                      if(fare_amount <= 0, 'fare', NULL),
                      if(passenger_count < 1, 'passengers', NULL),
                      if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'time_order', NULL),
                      if(NOT {IN_QUARTER}, 'period', NULL)) AS reasons
FROM {RAW_WITH_DAMAGED} WHERE reasons <> ''
"""

CLEANING_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT CASE WHEN {_HAS_MISSING_VALUES} THEN 2
                WHEN trip_distance <= 0 THEN 3
                WHEN fare_amount <= 0 THEN 4
                WHEN passenger_count < 1 THEN 5
                WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 6
                WHEN year(tpep_pickup_datetime) <> 2024 THEN 7
                WHEN month(tpep_pickup_datetime) > 3 THEN 8 END AS dropped_at
    FROM {dedupe_sql(RAW_WITH_DAMAGED)}
),
steps AS (
    SELECT unnest(range(9))::INT AS step_no,
           unnest(['raw', 'dedupe', 'required', 'distance', 'fare', 'passengers', 'time_order',
                   'year', 'month']) AS step,
           (SELECT count(*) FROM {RAW_WITH_DAMAGED}) AS raw_rows
),
losses AS (
    SELECT *, if(step_no = 1, raw_rows - (SELECT count(*) FROM judged),
                 (SELECT count(*) FROM judged WHERE dropped_at = step_no)) AS rows_dropped
    FROM steps
)
SELECT step_no, step, (raw_rows - sum(rows_dropped) OVER (ORDER BY step_no))::BIGINT AS rows_left,
       rows_dropped
FROM losses
"""

VENDOR_QUALITY_SCORECARD_SQL = f"""
SELECT delivery_date, VendorID, vendor_name, count(*) AS row_count,
       count(*) FILTER (NOT {HAS_COMPLETE_KEY}) AS null_key_rows,
       count(*) FILTER ({HAS_COMPLETE_KEY}) - count(DISTINCT ({TRIP_KEY})) FILTER ({HAS_COMPLETE_KEY})
           AS surplus_rows,
       count(*) FILTER (NOT {IS_VALID}) AS invalid_rows, avg((NOT {IS_VALID})::INT) AS invalid_share
FROM {ALL_DELIVERIES} LEFT JOIN meter_vendors USING (VendorID)
GROUP BY delivery_date, VendorID, vendor_name
"""

DAILY_VOLUME_CHECK_SQL = f"""
WITH calendar AS (SELECT DATE '2024-01-01' + unnest(range(91))::INT AS date),
trips AS (SELECT {DATE} FROM (SELECT DISTINCT {TRIP_KEY} FROM raw_trips)),
days AS (
    SELECT calendar.date, count(trips.date) AS trip_count
    FROM calendar LEFT JOIN trips ON trips.date = calendar.date GROUP BY ALL
),
compared AS (
    SELECT *, if(date >= DATE '2024-01-08',
                 avg(trip_count) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                 NULL) AS baseline
    FROM days
)
SELECT *, CASE WHEN trip_count = 0 THEN 'missing' WHEN trip_count < baseline / 2 THEN 'low'
               WHEN trip_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared
"""

UNKNOWN_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS unknown_id, count(*) AS row_count,
           min(delivery_date) AS first_delivery
    FROM {RAW_WITH_DAMAGED} WHERE {column} IS NOT NULL AND {column} NOT IN ({lookup_sql}) GROUP BY ALL"""
    for column, lookup_sql in {
        "VendorID": "SELECT VendorID FROM meter_vendors",
        "pickup_zone_id": "SELECT zone_id FROM taxi_zones",
        "dropoff_zone_id": "SELECT zone_id FROM taxi_zones",
    }.items()
)

TOTAL_AMOUNT_CHECK_SQL = """
WITH gaps AS (
    SELECT VendorID,
           if(isfinite(total_amount) AND isfinite(fare_amount) AND isfinite(tip_amount)
                  AND isfinite(tolls_amount) AND isfinite(surcharge_amount),
              abs(total_amount - (fare_amount + tip_amount + tolls_amount + surcharge_amount)),
              NULL) AS gap
    FROM raw_trips
)
SELECT VendorID, count(gap) AS checked_rows, count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (gap > 0.005) AS mismatched_rows,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS total_gap
FROM gaps GROUP BY ALL
"""
