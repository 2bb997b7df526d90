"""Tests that bucketing changes a merge's execution plan without changing its result."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakerefine import BucketedTable, KeyedTable
from lakerefine.quality.metrics import Metric, measure
from lakerefine.sources.bucketed_table import estimate_bucket_count, read_bucket_count
from lakerefine.sources.files import Location
from lakerefine.sources.literal import create_local_df
from tests.merge_model import KEYS, SCHEMA, reference_merge, random_batches
from tests.support import (
    assert_rows,
    list_data_files,
    physical_plan,
    disable_broadcast_joins,
)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA).coalesce(2)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a table")
    return BucketedTable(spark, path, SCHEMA, ("shelf",), keys=KEYS, buckets=3)


@pytest.mark.parametrize(
    "keys_fix_partition, null_safe", [(True, False), (False, True)]
)
def test_upserts_match_reference_merge(
    spark, table, frame, keys_fix_partition, null_safe
):
    table = replace(table, keys_fix_partition=keys_fix_partition, null_safe=null_safe)
    batches = random_batches("buckets", keys_fix_partition)
    for batch in batches:
        table.upsert(frame(*batch), check_keys=False)
    expected = reference_merge(batches, null_safe)
    assert_rows(table.read(), expected)
    assert_rows(
        spark.read.schema(SCHEMA).parquet(table.path).select(SCHEMA.names), expected
    )


def test_merge_between_bucketed_tables_avoids_shuffle(spark, table, frame, monkeypatch):
    source = replace(table, keys_fix_partition=True)
    target = replace(source, path=f"{table.path}2")
    for tbl in (source, target):
        tbl.upsert(frame((1, 1, 1, 10), (2, 1, 1, 20)))
    plans = []
    monkeypatch.setattr(
        BucketedTable, "_insert", lambda *args: plans.append(physical_plan(args[1]))
    )
    with disable_broadcast_joins(spark):
        target.upsert(source.read(), check_keys=False)
    (plan,) = plans
    assert "LeftAnti" in plan and "Exchange" not in plan


def test_duplicate_count_avoids_shuffle_by_key(table, frame):
    table.upsert(frame((1, 1, 1, 10)))
    plan = physical_plan(measure(table.read(), [Metric("duplicate_count", KEYS)]))
    assert re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"]


def test_upserts_bound_file_count_and_preserve_untouched_partitions(spark, table):
    df = spark.range(60).selectExpr(
        "int(id) AS id", "1 AS line", "int(id % 2) AS shelf"
    )
    df = df.withColumn("amount", F.lit(0))
    table = replace(table, keys_fix_partition=True)
    table.upsert(df, check_keys=False)
    untouched_files = list_data_files(f"{table.path}/shelf=1")
    for start in (0, 20, 40):
        table.upsert(
            df.filter(f"shelf = 0 AND id DIV 20 * 20 = {start}"), check_keys=False
        )
    assert list_data_files(f"{table.path}/shelf=1") == untouched_files
    assert len(list_data_files(f"{table.path}/shelf=0")) <= 2 * table.buckets


def test_overwrite_removes_old_partitions(table, frame):
    table.upsert(frame((1, 1, None, 10), (2, 1, 2, 20)))
    table.overwrite(frame((3, 1, 3, 30)))
    assert_rows(table.read(), [(3, 1, 3, 30)])


def test_recovers_table_from_files_when_missing_from_catalog(spark, table, frame):
    table.upsert(frame((1, 1, None, 10), (2, 1, 2, 20)))
    spark.sql(f"DROP TABLE {table._name}")
    replace(table).upsert(frame((2, 1, 2, 21)))
    assert_rows(replace(table).read(), [(1, 1, None, 10), (2, 1, 2, 21)])


def test_upsert_rejects_mismatched_bucket_layout(spark, table, frame):
    batch_df = frame((1, 1, 1, 10))
    unbucketed_table = KeyedTable(
        spark, f"{table.path}2", SCHEMA, ("shelf",), keys=KEYS
    )
    for tbl in (table, unbucketed_table):
        tbl.upsert(batch_df)
    for mismatched_table in (
        replace(table, buckets=4),
        replace(table, keys=KEYS[::-1]),
        replace(table, path=unbucketed_table.path),
        replace(unbucketed_table, path=table.path),
    ):
        with pytest.raises(ValueError, match="bucket"):
            mismatched_table.upsert(batch_df, check_keys=False)


def test_bucket_count_scales_with_data_size(spark, tmp_path):
    (tmp_path / "raw").write_bytes(bytes(10_000))
    df = spark.read.text(str(tmp_path)).distinct()
    assert estimate_bucket_count(df) == spark.sparkContext.defaultParallelism
    assert estimate_bucket_count(df, bucket_bytes=10) == 1000


def test_bucket_count_is_persisted_with_table(spark, table, frame):
    table.upsert(frame((1, 1, 1, 10)))
    reopened_table = replace(table, buckets=None)
    reopened_table.upsert(frame((1, 1, 1, 11)))
    assert_rows(reopened_table.read(), [(1, 1, 1, 11)])
    assert read_bucket_count(Location(spark, table.path)) == 3
