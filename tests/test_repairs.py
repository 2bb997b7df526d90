"""Schema evolution, rollback and quarantine release are idempotent and touch only affected data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakerefine import Lake, RefusedBatch
from lakerefine.plans.repairs import release, withdraw
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import (
    DELIVERY_DATE,
    DROPOFF,
    PICKUP,
    PLAN,
    SUPPLIED_KEY_COLUMNS,
    TOTAL,
    TRIP_SCHEMA,
    VENDOR,
)
from tests.support import MORNING_PICKUP, assert_rows, list_data_files, trip, trips

FEBRUARY = datetime(2024, 2, 20, 18)
MARCH = datetime(2024, 3, 5)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 4, day) for day in (1, 2, 3))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, PLAN.with_marts("revenue_by_vendor"), str(tmp_path), TRIP_SCHEMA)


def test_added_column_reads_as_null_without_rewriting_old_partitions(
    spark, lake, tmp_path
):
    lake.load_silver(lake.load_bronze(trips(spark, trip(1), trip(2, FEBRUARY))))
    january_files = list_data_files(tmp_path / "bronze/month=1")
    batch_df = trips(spark, trip(3, FEBRUARY)).select(F.lit(0.5).alias("levy"), "*")
    evolved_lake = lake.widened(batch_df.schema)
    evolved_lake.load_silver(evolved_lake.load_bronze(batch_df))

    assert list_data_files(tmp_path / "bronze/month=1") == january_files
    reopened = Lake.open(spark, lake.plan, lake.root)
    assert_rows(reopened.bronze.read([(1,)]).select(VENDOR, "levy"), [(1, None)])
    assert_rows(
        reopened.silver.read().select(VENDOR, "levy"), [(1, None), (2, None), (3, 0.5)]
    )
    with pytest.raises(RefusedBatch):
        reopened.widened(batch_df.drop("remark").schema)
    with pytest.raises(RefusedBatch):
        lake.load_bronze(trips(spark, trip(4, FEBRUARY)))


def test_withdraw_restores_overwritten_rows_and_keeps_later_updates(
    spark, lake, tmp_path
):
    history_df = trips(
        spark,
        *(trip(vendor, total=1.0) for vendor in (1, 2, 3)),
        trip(3, total=2.0, fare_amount=0.0, delivery_date=MONDAY),
        *(
            trip(vendor, total=50.0, delivery_date=TUESDAY)
            for vendor in (1, 2, 3, None)
        ),
        trip(4, MARCH, delivery_date=TUESDAY),
        trip(2, total=4.0, delivery_date=WEDNESDAY),
        trip(5, FEBRUARY, total=5.0),
    )
    lake.load_history(history_df, DELIVERY_DATE)
    lake.load_gold()
    february_files = list_data_files(tmp_path / "silver/month=2")
    withdraw(lake, history_df, DELIVERY_DATE, [TUESDAY])

    assert_rows(
        lake.bronze.read().select(VENDOR, TOTAL),
        [(1, 1.0), (2, 4.0), (3, 2.0), (5, 5.0)],
    )
    assert_rows(
        lake.marts["revenue_by_vendor"].read(), [(1, 1.0), (2, 4.0), (3, 1.0), (5, 5.0)]
    )
    assert list_data_files(tmp_path / "silver/month=2") == february_files
    versions_before_rerun = (lake.bronze.versions(), lake.silver.versions())
    withdraw(lake, history_df, DELIVERY_DATE, [TUESDAY])
    assert (lake.bronze.versions(), lake.silver.versions()) == versions_before_rerun


def test_release_applies_latest_repairs_and_keeps_incomplete_rows_quarantined(
    spark, lake, tmp_path
):
    dropoff = trip()[DROPOFF]
    lake.set_aside(
        trips(spark, trip(None), trip(None, total=20.0), trip(None, None)), "one"
    )
    lake.load_silver(lake.load_bronze(trips(spark, trip(7, total=99.0))))
    repairs_df = create_local_df(
        spark,
        [
            (None, MORNING_PICKUP, dropoff, 9, None, None, MONDAY),
            (None, MORNING_PICKUP, dropoff, 6, None, None, TUESDAY),
            (None, MORNING_PICKUP, dropoff, 7, FEBRUARY, None, TUESDAY),
            (None, MORNING_PICKUP, dropoff, None, None, None, WEDNESDAY),
            (None, None, dropoff, 8, None, None, MONDAY),
        ],
        f"{VENDOR} long, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, supplied_vendor_id long,"
        f" supplied_pickup timestamp_ntz, supplied_dropoff timestamp_ntz, {DELIVERY_DATE} date",
    )
    release(lake, repairs_df, SUPPLIED_KEY_COLUMNS, DELIVERY_DATE)

    assert_rows(lake.quarantine.read().select(VENDOR, PICKUP), [(None, None)])
    assert_rows(
        lake.bronze.read().select(VENDOR, PICKUP, TOTAL), [(7, MORNING_PICKUP, 20.0)]
    )
    assert_rows(lake.marts["revenue_by_vendor"].read(), [(7, 20.0)])
    files_before_rerun = list_data_files(tmp_path)
    release(lake, repairs_df, SUPPLIED_KEY_COLUMNS, DELIVERY_DATE)
    assert list_data_files(tmp_path) == files_before_rerun
