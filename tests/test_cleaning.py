from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakerefine.functions.calendar import Period, seconds_between
from lakerefine.operators.conform import conform_to_schema
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import DROPOFF, PICKUP, PLAN
from tests.support import INF, NAN, assert_rows, trip, trips

ACCEPTED_CASES = {
    "ordinary": {},
    "no vendor": {"vendor": None},
    "no total": {"total": None},
    "refund": {"total": -5.0},
    "endless": {"trip_distance": INF},
    "first second": {"pickup": datetime(2024, 1, 1)},
    "ends in April": {"pickup": datetime(2024, 3, 31, 23, 59, 59)},
}
REJECTED_CASES = [
    ("missing", {"pickup": None}),
    ("missing", {"tpep_dropoff_datetime": None}),
    ("missing", {"trip_distance": None}),
    ("missing", {"trip_distance": NAN}),
    ("missing", {"fare_amount": None}),
    ("missing", {"fare_amount": NAN}),
    ("missing", {"passenger_count": None}),
    ("distance", {"trip_distance": 0.0}),
    ("fare", {"fare_amount": 0.0}),
    ("fare", {"fare_amount": -1.0}),
    ("passengers", {"passenger_count": 0}),
    ("time_order", {"minutes": 0}),
    ("time_order", {"minutes": -1}),
    ("period", {"pickup": datetime(2023, 1, 15)}),
    ("period", {"pickup": datetime(2024, 4, 1)}),
    (
        "missing,fare,time_order",
        {"trip_distance": NAN, "fare_amount": -1.0, "minutes": 0},
    ),
]


@pytest.fixture(scope="module")
def labelled(spark):
    cases = [*ACCEPTED_CASES.items(), *REJECTED_CASES]
    return trips(
        spark, *(trip(remark=label, **overrides) for label, overrides in cases)
    )


def test_accepts_exactly_the_valid_rows(labelled):
    expected = [(label,) for label in ACCEPTED_CASES]
    assert_rows(PLAN.cleaning.accepted(labelled).select("remark"), expected)


def test_rejected_rows_list_all_rejection_reasons(labelled):
    expected = [(reasons, reasons) for reasons, _ in REJECTED_CASES]
    assert_rows(PLAN.cleaning.rejected(labelled).select("remark", "reasons"), expected)


def test_funnel_attributes_dropped_rows_to_first_failed_rule(labelled):
    funnel_df = PLAN.cleaning.funnel(labelled.withColumn("copies", F.lit(2)), "copies")
    assert dict(funnel_df.select("step", "rows_dropped").collect()) == {
        "raw": 0,
        "dedupe": 23,
        "required": 8,
        "distance": 1,
        "fare": 2,
        "passengers": 1,
        "time_order": 2,
        "year": 1,
        "month": 1,
    }


def test_trip_is_dropped_when_dedupe_keeps_invalid_duplicate(spark):
    assert PLAN.silver_rows(
        trips(spark, trip(), trip(total=20.0, fare_amount=-1.0))
    ).isEmpty()


def test_period_is_configurable(spark):
    df = trips(spark, trip(), trip(pickup=datetime(2023, 12, 31)))
    silver_df = PLAN.with_period(Period(years=(2023,))).silver_rows(df)
    assert_rows(silver_df.select("year", "month"), [(2023, 12)])


def test_consecutive_months_merge_into_one_span_across_year_boundary():
    assert Period((2024, 2023), (12, 1)).spans() == [
        (date(2023, 1, 1), date(2023, 2, 1)),
        (date(2023, 12, 1), date(2024, 2, 1)),
        (date(2024, 12, 1), date(2025, 1, 1)),
    ]


@pytest.mark.parametrize("years, months", [((), (1,)), ((2024,), ()), ((2024,), (13,))])
def test_rejects_invalid_period(years, months):
    with pytest.raises(ValueError, match="period"):
        Period(years, months)


def test_hour_and_duration_ignore_session_time_zone_dst_gap(spark):
    df = trips(spark, trip(pickup=datetime(2024, 3, 10, 2, 30), minutes=60))
    assert_rows(PLAN.mart("hourly_trips").totals(df), [(2, 1)])
    assert_rows(df.select(seconds_between(PICKUP, DROPOFF)), [(3600.0,)])


def test_conform_to_schema_nulls_values_that_do_not_fit_target_type(spark):
    values = [2.0, -0.0, 1.5, NAN, INF, 2.0**31, 2.0**63, None]
    source_df = create_local_df(
        spark, [(v, v, "x") for v in values], "a double, b double, gone string"
    )
    conformed_df = conform_to_schema(
        source_df, StructType.fromDDL("new string, b bigint, a int")
    )
    assert_rows(
        conformed_df,
        [(None, 2, 2), (None, 0, 0), (None, 2**31, None)] + [(None,) * 3] * 5,
    )
