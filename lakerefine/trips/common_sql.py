"""Shared SQL fragments for the DuckDB reference queries over the trip tables.

The SQL shares no code with the Spark jobs, so the two implementations validate each other.
"""

from __future__ import annotations

TRIP_KEY = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime"
CORE_COLUMNS = f"{TRIP_KEY}, passenger_count, trip_distance, fare_amount, total_amount"
CALENDAR_COLUMNS = (
    "year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month"
)
DATE = "tpep_pickup_datetime::DATE AS date"
HAS_COMPLETE_KEY = (
    "(VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL"
    " AND tpep_dropoff_datetime IS NOT NULL)"
)
IN_QUARTER = "(year(tpep_pickup_datetime) = 2024 AND month(tpep_pickup_datetime) <= 3)"
HAS_VALID_VALUES = """(
    trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND passenger_count > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
)"""
IS_VALID = f"coalesce({HAS_VALID_VALUES} AND {IN_QUARTER}, false)"

RAW_WITH_DAMAGED = "(FROM raw_trips UNION ALL FROM damaged_trips)"
RAW_WITH_UPDATES = "(FROM raw_trips UNION ALL FROM trip_updates)"
ALL_DELIVERIES = (
    "(FROM raw_trips UNION ALL FROM trip_updates UNION ALL FROM damaged_trips)"
)

_TIEBREAK_COLUMNS = (
    "total_amount passenger_count trip_distance fare_amount tip_amount tolls_amount"
    " surcharge_amount pickup_zone_id dropoff_zone_id rate_code payment_type store_and_fwd_flag"
    " remark delivery_date"
).split()


def dedupe_sql(relation: str, per: str = TRIP_KEY, first: tuple[str, ...] = ()) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in (*first, *_TIEBREAK_COLUMNS)
    )
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1)"


def latest_records_sql(relation: str) -> str:
    return dedupe_sql(relation, first=("delivery_date",))


def valid(relation: str) -> str:
    return f"(FROM {relation} WHERE {IS_VALID})"


def numbered_batches_sql(updates: str, batch_expr: str = "epoch(delivery_date)") -> str:
    """Build SQL that unions ``raw_trips``, then ``updates``, with an ascending ``batch`` number."""
    return f"""(
        SELECT *, '-inf'::DOUBLE AS batch FROM raw_trips
        UNION ALL BY NAME SELECT *, {batch_expr} AS batch FROM {updates}
    )"""


def deduped_batches_sql(updates: str, batch_expr: str = "epoch(delivery_date)") -> str:
    return dedupe_sql(numbered_batches_sql(updates, batch_expr), f"batch, {TRIP_KEY}")


def merged(
    relation: str, merge_key: str = TRIP_KEY, unmatched: str = f"NOT {HAS_COMPLETE_KEY}"
) -> str:
    """Build SQL for the table state after upserting each ``batch`` in order."""
    return f"(FROM {relation} QUALIFY {unmatched} OR batch = max(batch) OVER (PARTITION BY {merge_key}))"


def marts(relation: str, per: str = "") -> str:
    return f"""(
        WITH trips AS MATERIALIZED (FROM {relation})
        SELECT {per} 'revenue_by_day' AS mart, tpep_pickup_datetime::DATE::VARCHAR AS group_key,
               sum(total_amount) AS measure
        FROM trips GROUP BY ALL
        UNION ALL
        SELECT {per} 'revenue_by_vendor', VendorID::VARCHAR, sum(total_amount)
        FROM trips GROUP BY ALL
        UNION ALL
        SELECT {per} 'hourly_trips', hour(tpep_pickup_datetime)::VARCHAR, count(*)
        FROM trips GROUP BY ALL
    )"""


CLEAN_INITIAL_LOAD = valid(dedupe_sql("raw_trips"))
CLEAN_WITH_DAMAGED = valid(dedupe_sql(RAW_WITH_DAMAGED))
