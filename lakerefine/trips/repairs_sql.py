"""DuckDB reference SQL for the queries in ``repairs``."""

from lakerefine.trips.common_sql import (
    ALL_DELIVERIES,
    CALENDAR_COLUMNS,
    HAS_COMPLETE_KEY,
    DATE,
    TRIP_KEY,
    RAW_WITH_DAMAGED,
    dedupe_sql,
    merged,
    valid,
)

_WIDENED_TIEBREAK_COLUMNS = tuple(
    "total_amount passenger_count trip_distance fare_amount tip_amount tolls_amount"
    " surcharge_amount clean_air_fee".split()
)
_MIXED_SCHEMA_BATCHES = f"""(
    SELECT *, 2 AS batch FROM {dedupe_sql("widened_trips", first=_WIDENED_TIEBREAK_COLUMNS)}
    UNION ALL BY NAME SELECT *, 1 AS batch FROM {dedupe_sql("raw_trips")}
)"""
BRONZE_SCHEMA_WIDENING_SQL = (
    f"SELECT * EXCLUDE (batch), {CALENDAR_COLUMNS} FROM {merged(_MIXED_SCHEMA_BATCHES)}"
)

DELIVERY_WITHDRAWAL_SQL = f"""
WITH sent AS (
    SELECT *, delivery_date AS batch FROM {dedupe_sql(ALL_DELIVERIES, "delivery_date, " + TRIP_KEY)}
),
stages AS (
    SELECT *, 'before' AS stage FROM sent
    UNION ALL
    SELECT *, 'after' FROM sent WHERE batch NOT IN ('2024-04-04', '2024-04-06', '2024-04-07')
),
layers AS (
    SELECT *, 'bronze' AS layer FROM {merged("stages", "stage, " + TRIP_KEY)}
    UNION ALL SELECT *, 'silver' FROM {merged(valid("stages"), "stage, " + TRIP_KEY)}
)
SELECT stage, layer, delivery_date, month(tpep_pickup_datetime)::INT AS month,
       count(*) AS row_count, sum(total_amount) AS revenue
FROM layers GROUP BY ALL
"""


def _repaired_key_sql(key_column: str, supplied_column: str) -> str:
    return f"""coalesce(held.{key_column}, (
        SELECT {supplied_column} FROM key_repairs AS repair
        WHERE {supplied_column} IS NOT NULL AND repair.VendorID IS NOT DISTINCT FROM held.VendorID
          AND repair.tpep_pickup_datetime IS NOT DISTINCT FROM held.tpep_pickup_datetime
          AND repair.tpep_dropoff_datetime IS NOT DISTINCT FROM held.tpep_dropoff_datetime
        ORDER BY repair.delivery_date DESC, {supplied_column} DESC LIMIT 1
    )) AS {key_column}"""


QUARANTINE_RELEASE_SQL = f"""
WITH held AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number FROM {RAW_WITH_DAMAGED} WHERE NOT {HAS_COMPLETE_KEY}
),
repaired AS (
    SELECT * REPLACE (
        {_repaired_key_sql("VendorID", "supplied_vendor_id")},
        {_repaired_key_sql("tpep_pickup_datetime", "supplied_pickup")},
        {_repaired_key_sql("tpep_dropoff_datetime", "supplied_dropoff")}
    ) FROM held
),
released AS (FROM repaired WHERE {HAS_COMPLETE_KEY}),
sent AS (
    SELECT *, 1 AS batch FROM {RAW_WITH_DAMAGED} WHERE {HAS_COMPLETE_KEY}
    UNION ALL BY NAME SELECT *, 2 AS batch FROM released
),
winners AS {dedupe_sql("sent", "batch, " + TRIP_KEY)},
stored AS (
    SELECT *, 'quarantine' AS table_name FROM held ANTI JOIN released USING (number)
    UNION ALL BY NAME SELECT *, 'bronze' AS table_name FROM {merged("winners")}
    UNION ALL BY NAME SELECT *, 'silver' AS table_name FROM {merged(valid("winners"))}
)
SELECT table_name, VendorID, {DATE}, count(*) AS row_count, sum(total_amount) AS revenue
FROM stored GROUP BY ALL
"""
