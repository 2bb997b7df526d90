"""DuckDB reference queries for the exploratory analyses that have exact results."""

FREQUENT_ROUTES_SQL = """
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS approx_rows
FROM raw_trips WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
GROUP BY pickup_zone_id, dropoff_zone_id QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""
