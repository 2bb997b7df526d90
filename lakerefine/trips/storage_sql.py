"""DuckDB reference SQL for the final contents of the stored tables."""

from lakerefine.trips.common_sql import (
    CALENDAR_COLUMNS,
    CORE_COLUMNS,
    DATE,
    RAW_WITH_DAMAGED,
    deduped_batches_sql,
    merged,
    numbered_batches_sql,
)

MONTH_PARTITION_ROUNDTRIP_SQL = f"""
SELECT {CALENDAR_COLUMNS}, count(*) AS row_count, sum(total_amount) AS revenue
FROM {RAW_WITH_DAMAGED} GROUP BY ALL
"""

COMPACTED_MONTHS_SQL = f"""
SELECT month(tpep_pickup_datetime)::INT AS month, count(*) AS row_count,
       sum(total_amount) AS revenue
FROM {merged(deduped_batches_sql("trip_updates"))} GROUP BY ALL
"""

MART_OVERWRITE_SQL = f"""
SELECT {DATE}, sum(total_amount) AS total_revenue FROM trip_updates GROUP BY ALL
"""

MART_UPSERT_SQL = f"""
WITH daily AS (
    SELECT batch, {DATE}, sum(total_amount) AS total_revenue
    FROM {numbered_batches_sql("damaged_trips")} GROUP BY ALL
)
SELECT date, total_revenue FROM {merged("daily", "date", "date IS NULL")}
"""

MERGE_NULL_SAFE_SQL = f"""
SELECT {CORE_COLUMNS}, delivery_date FROM {merged(deduped_batches_sql("damaged_trips"), unmatched="false")}
"""

UPSERT_MOVING_PARTITION_SQL = f"""
SELECT payment_type, VendorID, count(*) AS row_count, sum(total_amount) AS revenue
FROM {merged(deduped_batches_sql("trip_updates"))} GROUP BY ALL
"""

SERVING_TABLE_RELOAD_SQL = f"""
SELECT {DATE}, VendorID, count(*) AS trip_count, sum(total_amount) AS revenue
FROM trip_updates GROUP BY ALL
"""
