"""DuckDB reference queries for the marts."""

from lakerefine.trips.common_sql import CLEAN_INITIAL_LOAD, CLEAN_WITH_DAMAGED, DATE

REVENUE_BY_DAY_SQL = f"""
SELECT {DATE}, sum(total_amount) AS total_revenue FROM {CLEAN_WITH_DAMAGED} GROUP BY ALL ORDER BY 1
"""

REVENUE_BY_VENDOR_SQL = f"""
SELECT VendorID, sum(total_amount) AS total
FROM {CLEAN_WITH_DAMAGED} GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

HOURLY_TRIPS_SQL = f"""
SELECT hour(tpep_pickup_datetime)::INT AS hour, count(*) AS trip_count
FROM {CLEAN_WITH_DAMAGED} GROUP BY ALL ORDER BY 1
"""

DASHBOARD_CUBE_SQL = f"""
SELECT ['date,vendor,hour', 'date,vendor', 'date,hour', 'date',
        'vendor,hour', 'vendor', 'hour', 'all']
           [grouping(date, VendorID, hour) + 1] AS grouped_by,
       date, VendorID, hour, count(*) AS trip_count, sum(total_amount) AS revenue
FROM (SELECT *, {DATE}, hour(tpep_pickup_datetime)::INT AS hour FROM {CLEAN_WITH_DAMAGED})
GROUP BY CUBE (date, VendorID, hour) HAVING count(*) > 0
"""

REVENUE_BY_ZONE_SQL = f"""
SELECT month(tpep_pickup_datetime)::INT AS month, pickup_zone_id, zone_name, district,
       count(*) AS trip_count, sum(total_amount) AS revenue
FROM {CLEAN_INITIAL_LOAD} LEFT JOIN taxi_zones ON zone_id = pickup_zone_id GROUP BY ALL
"""

TOP_VENDORS_BY_DAY_SQL = f"""
WITH daily AS (
    SELECT {DATE}, VendorID, round(sum(total_amount), 2) AS revenue
    FROM {CLEAN_INITIAL_LOAD} WHERE VendorID IS NOT NULL AND isfinite(total_amount) GROUP BY ALL
)
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY revenue DESC, VendorID))::INT AS position,
       VendorID, vendor_name, revenue
FROM daily LEFT JOIN meter_vendors USING (VendorID) QUALIFY position <= 5
"""

VENDOR_REVENUE_TREND_SQL = f"""
WITH daily AS (
    SELECT VendorID, {DATE}, sum(total_amount) AS revenue FROM {CLEAN_INITIAL_LOAD} GROUP BY ALL
)
SELECT today.VendorID, today.date, any_value(today.revenue) AS revenue,
       sum(past.revenue) FILTER (past.date >= today.date - 6) AS revenue_7d,
       sum(past.revenue) FILTER (past.date >= date_trunc('month', today.date)) AS revenue_mtd
FROM daily AS today
JOIN daily AS past ON past.VendorID IS NOT DISTINCT FROM today.VendorID AND past.date <= today.date
GROUP BY today.VendorID, today.date
"""
