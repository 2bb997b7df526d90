"""Test safeguards against data loss and reads of partially written tables."""

from dataclasses import replace
from datetime import datetime

import pytest

from lakerefine import KeyedTable, Lake, UnfinishedWrite
from lakerefine.trips.data import PLAN, TRIP_SCHEMA, VENDOR
from tests.merge_model import KEYS, SCHEMA
from tests.support import assert_rows, settings, trip, trips

FEBRUARY_PICKUP = datetime(2024, 2, 20, 18)


@pytest.fixture(params=[None, 0], ids=["bucketed", "plain"])
def lake(spark, tmp_path, request):
    plan = replace(PLAN.with_marts("revenue_by_vendor"), buckets=request.param)
    return Lake(spark, plan, str(tmp_path), TRIP_SCHEMA)


@pytest.mark.parametrize("name", ["lake[1]", "lake*", "{a,b}/lake"])
@pytest.mark.parametrize("partition_by", [(), ("shelf",)])
def test_table_rejects_path_with_glob_characters(spark, tmp_path, name, partition_by):
    with pytest.raises(ValueError, match="pattern"):
        KeyedTable(spark, str(tmp_path / name), SCHEMA, partition_by, keys=KEYS)
    assert not list(tmp_path.iterdir())


def test_quality_gate_and_gold_reject_partial_commit_until_recovered(
    spark, lake, tmp_path
):
    lake.apply_to_silver(trips(spark, trip(1, FEBRUARY_PICKUP)))
    lake.gate("silver")
    # Simulate a crash between deleting the January partition and committing its replacement.
    january_df = PLAN.dated(trips(spark, trip(1)))
    january_df.write.parquet(
        str(tmp_path / "silver/.spark-staging-1"), partitionBy="month"
    )
    for operation in (lake.silver.read, lake.load_gold, lambda: lake.gate("silver")):
        with pytest.raises(UnfinishedWrite):
            operation()
    lake.load_silver()
    lake.load_gold()
    assert_rows(lake.marts["revenue_by_vendor"].read(), [(1, 25.0)])


def test_initial_load_commits_directly_without_staging_dir(spark, lake, tmp_path):
    # The committer writes _SUCCESS to its output path, which in dynamic mode is the staging directory.
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        lake.load_bronze(trips(spark, trip()))
    assert (tmp_path / "bronze/_SUCCESS").exists()


def test_unbucketed_lake_remains_usable_with_default_plan(spark, tmp_path):
    lake = Lake(spark, PLAN, str(tmp_path), TRIP_SCHEMA)
    replace(lake, plan=replace(PLAN, buckets=0)).load_bronze(trips(spark, trip(1)))
    lake.load_bronze(trips(spark, trip(1), trip(2)))
    assert_rows(lake.bronze.read().select(VENDOR), [(1,), (2,)])
