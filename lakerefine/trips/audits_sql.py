"""DuckDB reference queries for the audit reports."""

from lakerefine.trips.common_sql import (
    ALL_DELIVERIES,
    CLEAN_WITH_DAMAGED,
    HAS_COMPLETE_KEY,
    CORE_COLUMNS,
    DATE,
    TRIP_KEY,
    IS_VALID,
    RAW_WITH_DAMAGED,
    RAW_WITH_UPDATES,
    deduped_batches_sql,
    latest_records_sql,
    dedupe_sql,
    merged,
    valid,
)

DEDUPE_LATEST_DELIVERY_SQL = (
    f"SELECT {CORE_COLUMNS}, delivery_date FROM {latest_records_sql(ALL_DELIVERIES)}"
)

MERGE_CHANGE_REPORT_SQL = f"""
WITH target AS {dedupe_sql("raw_trips")}, source AS {dedupe_sql("trip_updates")}
SELECT {TRIP_KEY}, 'kept' AS action, total_amount AS old_total, total_amount AS new_total
FROM target ANTI JOIN source USING ({TRIP_KEY})
UNION ALL
SELECT {TRIP_KEY}, 'inserted', NULL, total_amount FROM source ANTI JOIN target USING ({TRIP_KEY})
UNION ALL
SELECT {TRIP_KEY}, 'updated', target.total_amount, source.total_amount
FROM target JOIN source USING ({TRIP_KEY})
"""

TRIP_VERSION_HISTORY_SQL = f"""
WITH snapshots AS (
    SELECT *, (passenger_count, trip_distance, fare_amount, total_amount) AS state
    FROM {dedupe_sql(RAW_WITH_UPDATES, "delivery_date, " + TRIP_KEY)} WHERE {HAS_COMPLETE_KEY}
),
changes AS (
    FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {TRIP_KEY} ORDER BY delivery_date)
)
SELECT {CORE_COLUMNS}, (row_number() OVER timeline)::INT AS version_no, delivery_date AS valid_from,
       lead(delivery_date) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY {TRIP_KEY} ORDER BY delivery_date)
"""

REVENUE_REVISIONS_SQL = f"""
WITH sent AS (SELECT *, {DATE} FROM {valid(deduped_batches_sql("trip_updates"))} WHERE {HAS_COMPLETE_KEY}),
changes AS (
    SELECT DISTINCT date, batch AS as_of, if(isfinite(batch), delivery_date, NULL) AS delivered
    FROM sent WINDOW timeline AS (PARTITION BY {TRIP_KEY} ORDER BY batch)
    QUALIFY row_number() OVER timeline = 1
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER timeline
),
states AS (
    FROM changes JOIN sent USING (date) WHERE batch <= as_of
    QUALIFY batch = max(batch) OVER (PARTITION BY as_of, {TRIP_KEY})
)
SELECT date, delivered AS delivery_date, count(*) AS trip_count, sum(total_amount) AS revenue
FROM states GROUP BY ALL
"""

DELIVERY_CHANGE_SUMMARY_SQL = f"""
WITH sent AS (
    SELECT {TRIP_KEY}, delivery_date, {IS_VALID} AS valid,
           (passenger_count, trip_distance, fare_amount, total_amount) AS state
    FROM {dedupe_sql(RAW_WITH_UPDATES, "delivery_date, " + TRIP_KEY)} WHERE {HAS_COMPLETE_KEY}
),
compared AS (
    SELECT *, lag(valid) OVER timeline AS was_valid,
           state IS DISTINCT FROM lag(state) OVER timeline AS differs
    FROM sent WINDOW timeline AS (PARTITION BY {TRIP_KEY} ORDER BY delivery_date)
)
SELECT delivery_date, count(*) - count(was_valid) AS new_trips,
       count(was_valid) FILTER (NOT differs) AS resent_trips,
       count(was_valid) FILTER (differs) AS corrected_trips,
       count(*) FILTER (valid AND NOT was_valid) AS repaired_trips,
       count(*) FILTER (was_valid AND NOT valid) AS voided_trips
FROM compared GROUP BY ALL
"""

LAYER_RECONCILIATION_SQL = f"""
SELECT {DATE},
       count(*) FILTER (layer = 'raw') AS raw_rows,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       sum(total_amount) FILTER (layer = 'raw') AS raw_revenue,
       sum(total_amount) FILTER (layer = 'bronze') AS bronze_revenue,
       sum(total_amount) FILTER (layer = 'silver') AS silver_revenue
FROM (
    SELECT 'raw' AS layer, * FROM {RAW_WITH_DAMAGED}
    UNION ALL SELECT 'bronze', * FROM {dedupe_sql(RAW_WITH_DAMAGED)}
    UNION ALL SELECT 'silver', * FROM {CLEAN_WITH_DAMAGED}
)
GROUP BY ALL
"""

REVENUE_RESTATEMENT_SQL = f"""
SELECT {DATE}, VendorID,
       count(*) FILTER (side = 'before') AS trips_before,
       count(*) FILTER (side = 'after') AS trips_after,
       sum(total_amount) FILTER (side = 'before') AS revenue_before,
       sum(total_amount) FILTER (side = 'after') AS revenue_after
FROM (
    SELECT 'before' AS side, * FROM {valid(latest_records_sql("raw_trips"))}
    UNION ALL SELECT 'after', * FROM {valid(latest_records_sql(RAW_WITH_UPDATES))}
    UNION ALL SELECT 'update', * FROM trip_updates
)
GROUP BY ALL HAVING bool_or(side = 'update') AND bool_or(side <> 'update')
"""

MART_DRIFT_AUDIT_SQL = f"""
WITH loaded AS {valid(deduped_batches_sql("trip_updates", "1"))},
mart AS (
    SELECT {DATE}, sum(total_amount) AS mart_revenue
    FROM {merged("loaded", "tpep_pickup_datetime::DATE", "false")} GROUP BY ALL
),
silver AS (SELECT {DATE}, sum(total_amount) AS silver_revenue FROM {merged("loaded")} GROUP BY ALL)
SELECT *, mart_revenue IS DISTINCT FROM silver_revenue
          AND coalesce(abs(mart_revenue - silver_revenue) > 0.005, true) AS drifted
FROM mart JOIN silver USING (date)
"""

STALE_SILVER_ROWS_SQL = f"""
WITH loaded AS {deduped_batches_sql("trip_updates")}
SELECT {TRIP_KEY}, silver.total_amount AS silver_total, silver.delivery_date AS silver_delivery,
       bronze.total_amount AS bronze_total, bronze.delivery_date AS bronze_delivery
FROM {merged(valid("loaded"))} AS silver
JOIN (FROM {merged("loaded")} WHERE NOT {IS_VALID}) AS bronze USING ({TRIP_KEY})
"""

TRIPS_LOST_TO_DEDUPE_SQL = f"""
SELECT {TRIP_KEY}, count(*) FILTER (NOT kept) AS copies,
       count(*) FILTER (NOT kept AND {IS_VALID}) AS valid_copies,
       max(total_amount) FILTER (kept) AS kept_total,
       max(total_amount) FILTER ({IS_VALID}) AS best_valid_total
FROM (SELECT *, false AS kept FROM raw_trips UNION ALL SELECT *, true FROM {dedupe_sql("raw_trips")})
GROUP BY ALL HAVING bool_or(kept AND NOT {IS_VALID}) AND bool_or({IS_VALID})
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH arrivals AS (
    SELECT min(delivery_date) AS arrival, {DATE}
    FROM {RAW_WITH_UPDATES} WHERE {HAS_COMPLETE_KEY} GROUP BY {TRIP_KEY}
)
SELECT arrival AS delivery_date, date_trunc('month', date)::DATE AS pickup_month,
       count(*) AS trip_count, min(arrival - date)::INT AS min_lag_days,
       max(arrival - date)::INT AS max_lag_days, avg(arrival - date) AS mean_lag_days
FROM arrivals GROUP BY ALL
"""
