"""Tests for the physical plan properties needed to scale to large and skewed data."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from lakerefine.catalog import QUERIES
from lakerefine.operators import joins
from lakerefine.operators.joins import GroupFacts, prefilter
from lakerefine.sources import scratch
from lakerefine.trips import marts
from lakerefine.trips.data import CORE_COLUMNS, create_lake
from tests.support import (
    MORNING_PICKUP,
    assert_rows,
    corrupt_data_files,
    physical_plan,
    settings,
    trip,
    trips,
    collect_tuples,
    disable_broadcast_joins,
    write_trip_tables,
)

MART_QUERIES = sorted(
    name for name, query in QUERIES.items() if query.__module__ == marts.__name__
)


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def test_mart_prunes_columns_and_pushes_down_date_filter(spark, plain_tables):
    plan = physical_plan(marts.revenue_by_day(spark, plain_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [column.split(":")[0] for column in read_schema.split(",")] == list(
        CORE_COLUMNS
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(tpep_pickup_datetime,2024-04-01", plan
    )


@pytest.mark.parametrize("name", MART_QUERIES)
def test_marts_scan_once_and_partially_aggregate_before_shuffle(
    spark, plain_tables, name
):
    plan = physical_plan(QUERIES[name](spark, plain_tables))
    assert plan.count("raw_trips.parquet") == 1
    assert (
        "partial_max(_row"
        in plan.split("Exchange hashpartitioning(tpep_pickup_datetime")[1]
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_read_applies_partition_pruning(spark):
    lake = create_lake(spark)
    lake.load_bronze(trips(spark, trip(), trip(pickup=None)))
    plan = physical_plan(lake.bronze.read([(None,)]))
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[.*month", plan)


def test_prefilter_broadcasts_keys_only_within_size_limit(spark):
    large_df = spark.range(100)
    small_df = spark.range(10)
    with settings(spark, {joins.BROADCAST_SETTING: 1000}):
        assert "BroadcastHashJoin" in physical_plan(prefilter(large_df, small_df))
        assert prefilter(small_df, large_df) is small_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_lookup_returns_same_rows_without_broadcast(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_GROUPS", 2)
    df = spark.range(300).selectExpr("id", "if(id < 100, NULL, id % 20) AS meter")
    stats_df = (
        df.where("meter IS DISTINCT FROM 7")
        .groupBy("meter")
        .agg(F.count("*").alias("size"))
    )
    expected = collect_tuples(
        GroupFacts.of(stats_df, ["meter"], "size").attach(df, how)
    )
    assert len(expected) == (290 if how == "inner" else 300)
    with disable_broadcast_joins(spark):
        assert_rows(
            GroupFacts.of(stats_df, ["meter"], "size").attach(df, how), expected
        )


def test_group_lookup_scans_input_once_for_hot_keys(spark):
    df = spark.range(300).selectExpr("id % 3 AS meter")
    with disable_broadcast_joins(spark):
        lookup = GroupFacts.of(df.groupBy("meter").count(), ["meter"], "count")
        assert physical_plan(lookup.attach(df)).count("Range (0, 300") == 1


@pytest.mark.parametrize("name", ["check_before_merge", "near_duplicate_groups"])
def test_raw_rows_are_read_and_deduplicated_once(spark, tmp_path, monkeypatch, name):
    raw_rows = [
        trip(1, MORNING_PICKUP + timedelta(seconds=offset), pickup_zone_id=1)
        for offset in (0, 0, 1)
    ]
    data_dir = write_trip_tables(
        tmp_path, raw_rows, [trip(2, delivery_date=date(2024, 4, 3))]
    )
    original_write_and_read = scratch._write_and_read

    def materialize_and_corrupt_raw_files(*args):
        materialized_df = original_write_and_read(*args)
        corrupt_data_files(tmp_path)
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_read", materialize_and_corrupt_raw_files)
    with disable_broadcast_joins(spark):
        assert len(collect_tuples(QUERIES[name](spark, data_dir))) == 2


def _shuffles_stored_table(plan: str) -> bool:
    ancestors: dict[int, str] = {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "spark_catalog" in line and any(
            "Exchange" in node for node in ancestors.values()
        ):
            return True
    return False
