"""Tests that a quality gate scans its table once and matches the results of separate scans."""

import pytest

from lakerefine.quality.metrics import Metric, measure
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import create_lake
from tests.scan_probes import executed_plans, count_parquet_scans
from tests.support import (
    MORNING_PICKUP,
    NAN,
    assert_rows,
    physical_plan,
    trip,
    trips,
    collect_tuples,
)

KEY = ("id", "name")
METRICS = [
    Metric("duplicate_count", KEY),
    Metric("row_count"),
    Metric("missing_count", ("id",)),
    Metric("missing_count", ("shop",)),
    Metric("missing_count", ("unit.price",)),
    Metric("min", ("unit.price",)),
    Metric("duplicate_count", ("name",)),
]


@pytest.fixture
def items(spark):
    rows = [
        *[(1, "a", "north", 2.0)] * 3,
        (1, "a", None, NAN),
        (2, "a", "north", -1.0),
        (2, "a", "south", None),
        *[(None, "", "east", None)] * 2,
        (None, None, None, None),
    ]
    return create_local_df(
        spark, rows, "id int, name string, shop string, `unit.price` double"
    )


def test_bronze_gate_scans_once_and_avoids_shuffle_by_key(spark):
    lake = create_lake(spark)
    for month in (1, 2):
        lake.load_bronze(trips(spark, trip(1, MORNING_PICKUP.replace(month=month))))
        with executed_plans(spark) as plans:
            lake.gate("bronze")
        assert count_parquet_scans(plans, "/bronze") == 1
        assert not any(
            "hashpartitioning(tpep_pickup_datetime" in plan for plan in plans
        )


def test_single_scan_counts_duplicate_keys_nulls_and_nan(items):
    expected = [2.0, 9.0, 3.0, 2.0, 4.0, -1.0, 2.0]
    assert_rows(measure(items, METRICS, keyed_by=KEY), enumerate(expected))


@pytest.mark.parametrize("per", [(), ("shop",), ("id",)])
@pytest.mark.parametrize("kept", ["true", "false"])
def test_single_scan_matches_separate_scans_per_group_including_empty_input(
    items, per, kept
):
    df = items.filter(kept)
    assert_rows(
        measure(df, METRICS, per, keyed_by=KEY),
        collect_tuples(measure(df, METRICS, per)),
    )


def test_non_key_columns_are_partially_aggregated_before_shuffle_to_avoid_skew(items):
    plan = physical_plan(measure(items, METRICS[1:], keyed_by=KEY))
    assert "Window" not in plan
    assert "partial_count" in plan.split("Exchange hashpartitioning(name")[1]
