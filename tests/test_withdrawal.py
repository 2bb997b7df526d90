"""Test that withdrawing a delivery scans history once and rolls back each layer for any layout."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from lakerefine.plans.repairs import withdraw
from lakerefine.trips.data import DELIVERY_DATE, PLAN, TOTAL, VENDOR, create_lake
from lakerefine.trips.repairs import delivery_withdrawal
from tests.scan_probes import executed_plans, count_parquet_scans
from tests.support import assert_rows, trip, trips, write_trip_tables

FEBRUARY = datetime(2024, 2, 20, 18)
MARCH = datetime(2024, 3, 5)
MONDAY = date(2024, 4, 1)
VENDOR_PLAN = PLAN.with_marts("revenue_by_vendor")


def totals(table):
    return table.read().select(VENDOR, TOTAL)


def test_withdrawal_restores_both_layers_with_single_history_scan(spark, tmp_path):
    data_dir = write_trip_tables(
        tmp_path, [trip(1)], [trip(1, total=50.0, delivery_date=MONDAY)]
    )
    with executed_plans(spark) as plans:
        stages_df = delivery_withdrawal(spark, data_dir, [MONDAY])
    assert_rows(
        stages_df.filter("stage = 'after'").select("revenue"), [(12.5,), (12.5,)]
    )
    raw_scan_plans = [
        plan for plan in plans if count_parquet_scans([plan], "raw_trips")
    ]
    assert (
        count_parquet_scans(
            [plan for plan in raw_scan_plans if str(MONDAY) in plan], "raw_trips"
        )
        == 1
    )
    # The deduplicated history is written directly to the new bronze table.
    assert "/bronze" in raw_scan_plans[0]


@pytest.mark.parametrize(
    "layout, null_safe",
    [({}, False), ({"buckets": 0}, True), ({"partition_by": ()}, False)],
)
def test_withdrawal_handles_null_keys_duplicates_and_delete_only_months(
    spark, layout, null_safe
):
    bad_delivery_fields = {"total": 50.0, "delivery_date": MONDAY}
    rows = [
        *(trip(vendor, total=1.0) for vendor in (1, None)),
        trip(2, None, total=2.0),
        trip(3, FEBRUARY, total=3.0, delivery_date=None),
        *(trip(vendor, **bad_delivery_fields) for vendor in (1, None)),
        *(trip(2, pickup, **bad_delivery_fields) for pickup in (None, FEBRUARY, MARCH)),
    ]
    history_df = trips(spark, *rows, *rows)
    lake = create_lake(spark, replace(VENDOR_PLAN, **layout), null_safe=null_safe)
    lake.load_history(history_df, DELIVERY_DATE)
    withdraw(lake, history_df, DELIVERY_DATE, [MONDAY])
    assert_rows(totals(lake.bronze), [(1, 1.0), (None, 1.0), (2, 2.0), (3, 3.0)])
    assert_rows(totals(lake.silver), [(1, 1.0), (None, 1.0), (3, 3.0)])


def test_withdrawal_does_not_rewrite_unaffected_layer(spark):
    lake = create_lake(spark, VENDOR_PLAN)
    lake.load_bronze(trips(spark, trip(9)))
    history_df = trips(
        spark, trip(1, total=1.0), trip(1, fare_amount=0.0, delivery_date=MONDAY)
    )
    lake.load_history(history_df, DELIVERY_DATE)
    silver_versions = lake.silver.versions()
    withdraw(lake, history_df, DELIVERY_DATE, [MONDAY])
    assert_rows(totals(lake.bronze), [(1, 1.0), (9, 12.5)])
    assert_rows(totals(lake.silver), [(1, 1.0)])
    assert lake.silver.versions() == silver_versions


def test_withdrawal_returns_no_rows_for_empty_history(spark, tmp_path):
    assert_rows(delivery_withdrawal(spark, write_trip_tables(tmp_path)), [])
