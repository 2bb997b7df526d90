"""DuckDB reference queries for the individual bronze, silver and gold loads."""

from lakerefine.trips.common_sql import (
    CALENDAR_COLUMNS,
    CLEAN_INITIAL_LOAD,
    CLEAN_WITH_DAMAGED,
    HAS_COMPLETE_KEY,
    CORE_COLUMNS,
    DATE,
    HAS_VALID_VALUES,
    RAW_WITH_DAMAGED,
    RAW_WITH_UPDATES,
    deduped_batches_sql,
    latest_records_sql,
    dedupe_sql,
    marts,
    merged,
    valid,
)

BRONZE_LOAD_SQL = f"SELECT *, {CALENDAR_COLUMNS} FROM {dedupe_sql(RAW_WITH_DAMAGED)}"

BRONZE_INCREMENTAL_LOAD_SQL = f"""
SELECT {CORE_COLUMNS}, delivery_date, {CALENDAR_COLUMNS}
FROM {merged(deduped_batches_sql("(FROM trip_updates UNION ALL FROM damaged_trips)"))}
"""

SILVER_LOAD_SQL = f"SELECT *, {CALENDAR_COLUMNS} FROM {CLEAN_WITH_DAMAGED}"

SILVER_INCREMENTAL_LOAD_SQL = f"""
SELECT {CORE_COLUMNS}, delivery_date, {CALENDAR_COLUMNS} FROM {merged(valid(deduped_batches_sql("trip_updates")))}
"""

SILVER_SYNC_WITH_DELETES_SQL = f"""
SELECT {CORE_COLUMNS}, delivery_date FROM {valid(merged(deduped_batches_sql("trip_updates")))} WHERE {HAS_COMPLETE_KEY}
"""

GOLD_LOAD_SQL = f"FROM {marts(CLEAN_INITIAL_LOAD)}"

INCREMENTAL_MART_REFRESH_SQL = "FROM " + marts(
    merged(valid(deduped_batches_sql("trip_updates")))
)

_CONFORMED_ARCHIVE = """(
    SELECT * EXCLUDE (meter_model) REPLACE (
        if(passenger_count = floor(passenger_count), try_cast(passenger_count AS BIGINT), NULL)
            AS passenger_count,
        if(rate_code = floor(rate_code), try_cast(rate_code AS INT), NULL) AS rate_code
    )
    FROM legacy_trips
)"""

LEGACY_BACKFILL_SQL = f"""
SELECT {CALENDAR_COLUMNS}, count(*) AS trip_count, sum(total_amount) AS revenue
FROM {merged(deduped_batches_sql(_CONFORMED_ARCHIVE, "1"))}
WHERE {HAS_VALID_VALUES} AND year(tpep_pickup_datetime) IN (2023, 2024)
GROUP BY ALL
"""

MONTH_REPROCESS_SQL = f"""
SELECT {DATE}, count(*) AS trip_count, sum(total_amount) AS revenue
FROM (
    FROM {CLEAN_INITIAL_LOAD} WHERE month(tpep_pickup_datetime) <> 2
    UNION ALL FROM {valid(latest_records_sql(RAW_WITH_UPDATES))} WHERE month(tpep_pickup_datetime) = 2
)
GROUP BY ALL
"""
