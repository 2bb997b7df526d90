"""Tests that deliveries are validated in a single scan and bronze is counted once per merge."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from lakerefine import Contract
from lakerefine.plans.admission import ingest_deliveries
from lakerefine.quality.contract import Check
from lakerefine.quality.metrics import Metric
from lakerefine.trips.data import DELIVERY_DATE, PLAN, create_lake
from tests.scan_probes import executed_plans, count_parquet_scans
from tests.support import assert_rows, trip, trips

FEBRUARY = datetime(2024, 2, 20, 18)
MARCH = datetime(2024, 3, 5)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


def test_validates_in_single_scan_and_skips_bronze_count_before_merge(spark):
    raw_df = trips(spark, trip(1, delivery_date=MONDAY), trip(2, delivery_date=TUESDAY))
    with executed_plans(spark) as plans:
        ingest_deliveries(create_lake(spark), raw_df, DELIVERY_DATE)
    assert (
        count_parquet_scans([plan for plan in plans if "_results" in plan], "/staged-")
        == 1
    )
    assert (
        count_parquet_scans(
            [plan for plan in plans if "LeftAnti" not in plan], "/bronze"
        )
        == 2
    )


@pytest.mark.parametrize("partition_by", [("month",), ("payment_type",), ()])
def test_counts_handle_null_keys_redelivered_rows_and_partition_changes(
    spark, partition_by
):
    lake = create_lake(spark, replace(PLAN, partition_by=partition_by))
    lake.load_bronze(trips(spark, trip(1, payment_type=1), trip(9, MARCH)))
    raw_df = trips(
        spark,
        *(trip(vendor, payment_type=2, delivery_date=None) for vendor in (1, 1, 2)),
        *(trip(vendor, delivery_date=MONDAY) for vendor in (None, None, 3)),
        trip(None, None, delivery_date=MONDAY),
        trip(4, FEBRUARY, delivery_date=TUESDAY),
    )
    expected = [
        (None, 2, 0, True, 1, 1, 3),
        (MONDAY, 3, 2, False, 0, 0, 3),
        (TUESDAY, 1, 0, True, 1, 0, 4),
    ]
    assert_rows(ingest_deliveries(lake, raw_df, DELIVERY_DATE), expected)


def test_null_keys_allowed_by_contract_are_always_inserted(spark):
    lenient_contract = Contract("trips", (Check(Metric("row_count"), ">", 0),))
    lake = create_lake(spark, replace(PLAN, contracts={"bronze": lenient_contract}))
    raw_df = trips(
        spark, *(trip(1, None, delivery_date=day) for day in (MONDAY, TUESDAY))
    )
    expected = [(MONDAY, 1, 1, True, 1, 0, 1), (TUESDAY, 1, 1, True, 1, 0, 2)]
    assert_rows(ingest_deliveries(lake, raw_df, DELIVERY_DATE), expected)


def test_empty_input_returns_no_results(spark):
    assert_rows(ingest_deliveries(create_lake(spark), trips(spark), DELIVERY_DATE), [])
