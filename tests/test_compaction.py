from dataclasses import replace
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from lakerefine import KeyedTable, Lake
from lakerefine.sources.compaction import compact, file_statistics
from lakerefine.sources.files import TASK_BYTES, WRITERS_SETTING
from lakerefine.trips.data import PLAN, TRIP_SCHEMA
from tests.support import (
    assert_rows,
    list_data_files,
    settings,
    trip,
    trips,
    collect_tuples,
)


@pytest.fixture
def rows(spark):
    partition_expr = "CASE WHEN id = 0 THEN 2 WHEN id % 100 > 0 THEN 1 END AS shelf"
    return spark.range(4000).repartition(16).selectExpr("id", partition_expr)


@pytest.fixture
def table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), rows.schema, ("shelf",), keys=("id",))
    table.upsert(rows, check_keys=False)
    return table


def test_rewrites_only_fragmented_partitions_and_preserves_rows(table, rows):
    original_version = table.versions()[("2",)]
    assert compact(table) == {(1,), (None,)}
    assert_rows(file_statistics(table).drop("bytes"), [(1, 1), (2, 1), (None, 1)])
    assert table.versions()[("2",)] == original_version
    assert_rows(table.read(), collect_tuples(rows))
    assert compact(table) == set()


def test_splits_large_partition_into_disjoint_key_ranges(table, tmp_path):
    total_bytes = sum(
        file.stat().st_size for file in list_data_files(tmp_path / "shelf=1")
    )
    compact(table, file_bytes=total_bytes // 3)
    key_ranges = sorted(
        pq.read_table(f)["id"].to_pylist()
        for f in list_data_files(tmp_path / "shelf=1")
    )
    assert 3 <= len(key_ranges) <= 6
    assert all(max(lower) < min(upper) for lower, upper in pairwise(key_ranges))


def test_uses_chunked_sort_when_file_exceeds_task_size(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 8), n -> sha2(string(id * 8 + n), 512)), '') AS text"
    df = spark.range(40_000).repartition(8).selectExpr("id", text_expr, "1 AS shelf")
    table = KeyedTable(spark, str(tmp_path), df.schema, ("shelf",), keys=("id",))
    table.upsert(df, check_keys=False)
    total_bytes = sum(file.stat().st_size for file in list_data_files(tmp_path))
    df_class = type(df)
    spy_kwargs = {"autospec": True, "side_effect": df_class.repartitionByRange}
    with patch.object(df_class, "repartitionByRange", **spy_kwargs) as repartition_spy:
        compact(table)
    assert total_bytes / repartition_spy.call_args.args[1] <= TASK_BYTES < total_bytes
    (file,) = list_data_files(tmp_path)
    assert pq.read_table(file)["id"].to_pylist() == list(range(40_000))
    assert spark.conf.get(WRITERS_SETTING, None) is None


def test_chunked_sort_writes_one_sorted_file_per_key_range(
    spark, table, rows, tmp_path
):
    total_bytes = sum(file.stat().st_size for file in list_data_files(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        compact(table, file_bytes=total_bytes // 3, sort_bytes=total_bytes // 12)
    assert_rows(file_statistics(table).drop("bytes"), [(1, 3), (2, 1), (None, 1)])
    assert_rows(table.read(), collect_tuples(rows))
    key_ranges = sorted(
        pq.read_table(f)["id"].to_pylist()
        for f in list_data_files(tmp_path / "shelf=1")
    )
    assert [key for keys in key_ranges for key in keys] == [
        key for key in range(4000) if key % 100
    ]


@pytest.mark.parametrize("interval", ["make_dt_interval", "make_ym_interval"])
def test_chunked_sort_preserves_values_of_all_types(spark, tmp_path, interval):
    df = spark.range(0, 60, 1, 6).selectExpr(
        "id",
        "array(double('NaN'), -0D, NULL)[id % 3] AS `odd.amount`",
        "timestamp_ntz'2024-03-10 02:30:00.000001' AS piece",
        "timestamp'1500-01-01 00:00:00' AS number",
        "map('k', array(named_struct('cents', id * 0.01))) AS row",
        "string(unhex('ff00')) AS block",  # Deliberately invalid UTF-8.
        f"{interval}(1, int(id)) AS term",
        "parse_json('[1, null]') AS extra",
        "if(id % 2 = 0, date'2024-01-01', NULL) AS day",
        "if(id % 3 = 0, 'a/b', NULL) AS partition",
    )
    table = KeyedTable(
        spark, str(tmp_path), df.schema, ("day", "partition"), keys=("id",)
    )
    table.upsert(df, check_keys=False)
    row_hex_expr = "hex(string(struct(*)))"
    expected = collect_tuples(table.read().selectExpr(row_hex_expr))
    assert len(compact(table, sort_bytes=30_000)) == len(list_data_files(tmp_path)) == 4
    assert_rows(table.read().selectExpr(row_hex_expr), expected)


def test_lake_compaction_does_not_mark_silver_stale(spark, tmp_path):
    lake = Lake(spark, replace(PLAN, buckets=0), str(tmp_path), TRIP_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lake.load_silver(lake.load_bronze(trips(spark, *map(trip, range(40)))))
    lake.compact()
    assert len(list_data_files(tmp_path)) == 2
    assert lake.load_silver() == set()
