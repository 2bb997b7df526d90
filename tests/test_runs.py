"""End-to-end pipeline tests on small hand-written trip datasets."""

import os
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lakerefine import Lake, Period, Plan
from lakerefine.plans.admission import ingest_deliveries
from lakerefine.trips.data import (
    DELIVERY_DATE,
    PLAN,
    PLAN_FILE,
    TOTAL,
    TRIP_SCHEMA,
    VENDOR,
)
from tests.support import NAN, assert_rows, corrupt_data_files, trip, trips

FEBRUARY_PICKUP = datetime(2024, 2, 20, 18)
VENDOR_PLAN = PLAN.with_marts("revenue_by_vendor")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


@pytest.fixture
def lake(spark, root):
    return Lake(spark, VENDOR_PLAN, root, TRIP_SCHEMA)


def read_vendor_totals(lake):
    return lake.marts["revenue_by_vendor"].read()


def test_silver_backfills_missed_batches(spark, lake):
    lake.load_silver(lake.load_bronze(trips(spark, trip(1))))
    lake.load_bronze(trips(spark, trip(2)))
    lake.load_silver(lake.load_bronze(trips(spark, trip(3, FEBRUARY_PICKUP))))
    assert_rows(lake.silver.read().select(VENDOR), [(1,), (2,), (3,)])


def test_silver_backfills_when_rules_change(spark, lake):
    lake.load_silver(
        lake.load_bronze(trips(spark, trip(1), trip(2, datetime(2023, 5, 1))))
    )
    two_year_lake = replace(lake, plan=lake.plan.with_period(Period((2023, 2024))))
    two_year_lake.load_silver(two_year_lake.load_bronze(trips(spark, trip(3))))
    assert_rows(two_year_lake.silver.read().select(VENDOR), [(1,), (2,), (3,)])


def test_voided_trip_stays_in_silver_unless_delete_invalid_is_set(spark, lake):
    voided_df = trips(spark, trip(total=0.0, fare_amount=0.0))
    for batch_df in (trips(spark, trip()), voided_df):
        lake.load_silver(lake.load_bronze(batch_df))
    assert_rows(lake.bronze.read().select(TOTAL), [(0.0,)])
    assert_rows(lake.silver.read().select(TOTAL), [(12.5,)])
    lake.apply_to_silver(voided_df, delete_invalid=True)
    assert_rows(lake.silver.read(), [])


def test_rejected_delivery_is_fully_quarantined_without_blocking_others(spark, lake):
    first_date = date(2024, 4, 6)
    second_date = date(2024, 4, 7)
    bad_delivery = [trip(vendor, delivery_date=first_date) for vendor in (None, 1, 1)]
    outcomes_df = ingest_deliveries(
        lake,
        trips(spark, *bad_delivery, trip(2, delivery_date=second_date)),
        DELIVERY_DATE,
    )
    assert_rows(
        outcomes_df,
        [(first_date, 2, 1, False, 0, 0, 0), (second_date, 1, 0, True, 1, 0, 1)],
    )
    assert_rows(lake.quarantine.read().select(VENDOR), [(None,), (1,), (1,)])


def test_gold_refresh_reads_only_changed_partitions_and_recovers_from_nan(
    spark, lake, tmp_path
):
    lake.apply_to_silver(trips(spark, trip(), trip(1, FEBRUARY_PICKUP, total=NAN)))
    lake.sync_gold(lake.silver)
    assert_rows(read_vendor_totals(lake), [(1, NAN)])

    lake.apply_to_silver(trips(spark, trip(1, FEBRUARY_PICKUP, total=5.0)))
    corrupt_data_files(tmp_path / "silver/month=1")
    for _ in range(2):
        lake.sync_gold(lake.silver)
        assert_rows(read_vendor_totals(lake), [(1, 17.5)])


def test_gold_refresh_drops_empty_groups(spark, lake):
    for batch in (
        [trip(1), trip(2, FEBRUARY_PICKUP)],
        [trip(2, FEBRUARY_PICKUP, fare_amount=0.0)],
    ):
        lake.apply_to_silver(trips(spark, *batch), delete_invalid=True)
        lake.sync_gold(lake.silver)
    assert_rows(read_vendor_totals(lake), [(1, 12.5)])


def test_plan_rejects_contract_for_unknown_table():
    with pytest.raises(ValueError, match="platinum"):
        replace(PLAN, contracts={"platinum": PLAN.contracts["bronze"]})


@pytest.mark.parametrize(
    "right, wrong", [("required", "requires"), ("time_order", "period")]
)
def test_plan_load_rejects_unknown_config_keys(tmp_path, right, wrong):
    plan_path = tmp_path / "plan.toml"
    plan_path.write_text(PLAN_FILE.read_text().replace(f"{right} =", f"{wrong} ="))
    with pytest.raises(ValueError, match=rf"\['{wrong}'\]"):
        Plan.load(plan_path)
