"""Tests for the optimizations that limit task memory and shuffle size on large loads."""

from datetime import date

import pytest
from lakerefine.operators.joins import BROADCAST_SETTING, bloom_prefilter
from lakerefine.sources.bucketed_table import (
    SHUFFLE_PARTITIONS_SETTING,
    estimate_bucket_count,
    shuffled_into,
)
from lakerefine.streaming.files import run_available_now, read_file_stream
from lakerefine.streaming.sinks import for_each_batch
from lakerefine.trips.data import DELIVERY_DATE, TOTAL, VENDOR, create_lake
from tests.bucket_probes import count_downstream_shuffles, written_plans
from tests.support import assert_rows, settings, trip, trips, collect_tuples


@pytest.mark.parametrize("null_safe", [False, True])
def test_load_history_shuffles_once_and_keeps_latest_valid_rows_in_silver(
    spark, null_safe
):
    second_delivery, third_delivery = (
        {"delivery_date": date(2024, 4, day)} for day in (2, 3)
    )
    history_df = trips(
        spark,
        *(trip(vendor, total=9.0) for vendor in (1, 2, 3, None)),
        *(trip(vendor, total=2.0, **second_delivery) for vendor in (1, 2, 3, None)),
        trip(3, total=3.0, fare_amount=0.0, **second_delivery),
        *(
            trip(vendor, total=1.0, fare_amount=None, **third_delivery)
            for vendor in (2, 3, 4, None)
        ),
    )
    lake = create_lake(spark, null_safe=null_safe)
    with written_plans(spark) as plans:
        lake.load_history(history_df, DELIVERY_DATE)

    bronze_rows = [(1, 2.0), (2, 1.0), (3, 1.0), (4, 1.0), (None, 1.0)]
    silver_rows = [(1, 2.0), (2, 2.0), (3, 9.0), (None, 2.0)]
    if not null_safe:
        bronze_rows = [*bronze_rows, (None, 9.0), (None, 2.0)]
        silver_rows = [*silver_rows, (None, 9.0)]
    assert_rows(lake.bronze.read().select(VENDOR, TOTAL), bronze_rows)
    assert_rows(lake.silver.read().select(VENDOR, TOTAL), silver_rows)
    # Only null-key rows, which accumulate once per delivery, need a second shuffle for bucketing.
    assert count_downstream_shuffles(plans[0], "Exchange") == (
        [0] if null_safe else [0, 0, 1]
    )
    assert [count_downstream_shuffles(plan, "spark_catalog") for plan in plans[1:]] == [
        [0],
        [0],
    ]


def test_bloom_prefilter_drops_most_unmatched_rows_when_keys_exceed_broadcast_limit(
    spark,
):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id", "'made up' AS note")
    matching_df = df.filter("id IS NULL OR id % 20 = 0")
    with settings(spark, {BROADCAST_SETTING: 4000}):
        filtered_rows = collect_tuples(bloom_prefilter(df, matching_df.select("id")))
    assert set(collect_tuples(matching_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) < 2000


def test_overlapping_writes_restore_shuffle_partitions_after_failure(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    with pytest.raises(OSError), shuffled_into(spark, 3), shuffled_into(spark, 5):
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "3"
        raise OSError("made-up failure")
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == original_partitions


def test_large_change_loads_into_silver_without_shuffle(spark):
    lake = create_lake(spark)
    lake.load_silver(lake.load_bronze(trips(spark, trip(1), trip(2), trip(3))))
    change = lake.load_bronze(
        trips(spark, trip(2, total=1.0), trip(3, total=0.0, fare_amount=0.0))
    )
    with settings(spark, {BROADCAST_SETTING: 1}), written_plans(spark) as plans:
        lake.load_silver(change)
    assert ["Exchange" in plan for plan in plans] == [False]
    assert_rows(
        lake.silver.read().select(VENDOR, TOTAL), [(1, 12.5), (2, 1.0), (3, 12.5)]
    )


def test_bucket_count_is_estimated_from_micro_batch_size(spark, tmp_path):
    spark.range(5000).write.parquet(f"{tmp_path}/inbox")
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", "id long")
    bucket_counts = []

    def record_bucket_count(batch_df, batch_id):
        bucket_counts.append(estimate_bucket_count(batch_df, bucket_bytes=10))

    run_available_now(
        for_each_batch(stream_df, record_bucket_count, f"{tmp_path}/checkpoint")
    )
    assert bucket_counts == [1000]
