"""Incremental steps skip unchanged partitions and produce the same result as a full refresh."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lakerefine import Contract, Lake, QualityError, Table
from lakerefine.quality.contract import Check
from lakerefine.quality.metrics import Metric
from lakerefine.sources.bookmark import Bookmark, versions
from lakerefine.sources.files import Location
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import DELIVERY_DATE, FARE, PLAN, TOTAL, TRIP_SCHEMA, VENDOR
from tests.support import (
    assert_rows,
    list_data_files,
    corrupt_data_files,
    settings,
    trip,
    trips,
)

FEBRUARY_PICKUP = datetime(2024, 2, 20, 18)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, PLAN.with_marts("revenue_by_vendor"), str(tmp_path), TRIP_SCHEMA)


def test_bookmark_detects_changed_partitions_with_special_or_null_values(
    spark, tmp_path
):
    rows = [
        (1, "a/b=c%20 é", date(2024, 1, 1)),
        (2, None, None),
        (3, "x", date(2024, 1, 2)),
    ]
    df = create_local_df(spark, rows, "id int, label string, day date")
    table = Table(spark, str(tmp_path / "table"), df.schema, ("label", "day"))
    bookmark = Bookmark(Location(spark, str(tmp_path / "bookmark")))
    table.replace_partitions(df)
    assert bookmark.pending(versions("rules", table)) is None
    bookmark.save(versions("rules", table))
    assert bookmark.pending(versions("rules", table)) == set()
    assert bookmark.pending(versions("new rules", table)) is None

    table.replace_partitions(df.filter("id < 3"))
    assert_rows(table.read(bookmark.pending(versions("rules", table))), rows[:2])


def test_steps_skip_unchanged_partitions(spark, lake, tmp_path):
    def run_steps(batch):
        lake.load_bronze(trips(spark, batch))
        lake.gate("bronze")
        lake.load_silver()
        lake.gate("silver")
        lake.load_gold()

    run_steps(trip())
    corrupt_data_files(tmp_path / "bronze/month=1", tmp_path / "silver/month=1")
    run_steps(trip(1, FEBRUARY_PICKUP, total=5.0))
    assert_rows(lake.stored_marts(), [("revenue_by_vendor", "1", 17.5)])


def test_failed_quality_gate_reports_on_full_table_and_keeps_failing(spark, lake):
    lake.load_bronze(trips(spark, trip()))
    lake.gate("bronze")
    for row_count, batch in enumerate([trip(None, FEBRUARY_PICKUP), trip(2)], start=2):
        lake.load_bronze(trips(spark, batch))
        with pytest.raises(QualityError) as exc_info:
            lake.gate("bronze")
        assert [
            row.observed for row in exc_info.value.report if row.metric == "row_count"
        ] == [row_count]


@pytest.mark.parametrize(
    "check",
    [
        Check(Metric("row_count"), "<", 2),
        Check(Metric("missing_count", ("remark",)), "<=", 1),
        Check(Metric("duplicate_count", (VENDOR,)), "=", 0),
    ],
    ids=lambda check: check.metric.name,
)
def test_check_can_pass_per_partition_but_fail_on_full_table(spark, lake, check):
    lake = replace(
        lake, plan=replace(lake.plan, contracts={"bronze": Contract("trips", (check,))})
    )
    lake.load_bronze(trips(spark, trip()))
    lake.gate("bronze")
    lake.load_bronze(trips(spark, trip(1, FEBRUARY_PICKUP)))
    with pytest.raises(QualityError):
        lake.gate("bronze")


def test_silver_load_with_stale_change_includes_later_batches(spark, lake):
    lake.load_silver(lake.load_bronze(trips(spark, trip(1))))
    stale_change = lake.load_bronze(trips(spark, trip(2)))
    lake.load_bronze(trips(spark, trip(3)))
    lake.load_silver(stale_change)
    assert_rows(lake.silver.read().select(VENDOR), [(1,), (2,), (3,)])


def test_batch_recovered_from_interrupted_commit_reaches_silver(spark, lake, tmp_path):
    lake.load_silver(lake.load_bronze(trips(spark, trip(1))))
    # Simulate a crash just before the first partition is swapped.
    staged_df = PLAN.dated(trips(spark, trip(1), trip(2)))
    staged_df.write.parquet(
        str(tmp_path / "bronze/.spark-staging-1"), partitionBy="month"
    )
    lake.load_silver(lake.load_bronze(trips(spark, trip(3))))
    assert_rows(lake.silver.read().select(VENDOR), [(1,), (2,), (3,)])


def test_missing_silver_partition_is_restored_from_bronze(spark, lake):
    lake.load_silver(lake.load_bronze(trips(spark, trip(1), trip(2, FEBRUARY_PICKUP))))
    lake.silver.clear_partitions([(1,)])
    lake.load_silver()
    assert_rows(lake.silver.read().select(VENDOR), [(1,), (2,)])


def test_marts_pick_up_partition_rebuilt_by_another_instance(spark, lake):
    lake.apply_to_silver(trips(spark, trip(), trip(1, FEBRUARY_PICKUP)))
    lake.load_gold()
    replace(lake).rebuild_silver_month(
        trips(spark, trip(total=1.0)), 2024, 1, DELIVERY_DATE
    )
    lake.load_gold()
    assert_rows(lake.marts["revenue_by_vendor"].read(), [(1, 13.5)])


def test_marts_built_from_bronze_drop_month_with_no_valid_trips(spark, lake):
    for batch in (
        [trip(1), trip(2, FEBRUARY_PICKUP)],
        [trip(2, FEBRUARY_PICKUP, fare_amount=0.0)],
    ):
        lake.load_bronze(trips(spark, *batch))
        lake.sync_gold(lake.bronze)
    assert_rows(lake.marts["revenue_by_vendor"].read(), [(1, 12.5)])


@pytest.mark.parametrize(
    "buckets, broadcast_bytes", [(None, 2**26), (0, 2**26), (0, -1)]
)
def test_silver_rows_are_independent_of_join_strategy(
    spark, lake, buckets, broadcast_bytes
):
    lake = replace(lake, plan=replace(lake.plan, buckets=buckets))
    with settings(spark, {"spark.lakerefine.broadcastBytes": broadcast_bytes}):
        for batch in (
            [trip(None), trip(1)],
            [trip(2)],
            [trip(3), trip(None, total=1.0)],
        ):
            lake.load_silver(lake.load_bronze(trips(spark, *batch)))
        lake.load_bronze(trips(spark, trip(3, total=2.0)))
        lake.load_silver()
    expected = [(None, 12.5), (None, 1.0), (1, 12.5), (2, 12.5), (3, 2.0)]
    assert_rows(lake.silver.read().select(VENDOR, TOTAL), expected)


def test_quality_gate_fails_on_file_overwritten_with_invalid_data(
    spark, lake, tmp_path
):
    lake.apply_to_silver(trips(spark, trip(), trip(1, FEBRUARY_PICKUP)))
    lake.gate("silver")
    # Simulate tampering by overwriting the January file with a negative fare.
    (file,) = list_data_files(tmp_path / "silver/month=1")
    table = pq.ParquetFile(file).read()
    pq.write_table(
        table.set_column(table.column_names.index(FARE), FARE, [[-5.0]]), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(QualityError):
        lake.gate("silver")


def test_bookmark_detects_deleted_partition(spark, tmp_path):
    bookmark = Bookmark(Location(spark, str(tmp_path / "bookmark")))
    bookmark.save({("1",): "a", ("2",): "b"})
    assert not bookmark.lost_any({("1",): "a", ("2",): "c", ("3",): "d"})
    assert bookmark.pending({("1",): "a"}) == set() and bookmark.lost_any({("1",): "a"})
