"""Structured Streaming queries that build the lake layers and reports from trip files.

Each query processes all available files, then returns the stored output.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.raw import append_raw
from lakerefine.sources.scratch import create_scratch_dir
from lakerefine.sources.table import Table
from lakerefine.streaming.cutoff import DailyCutoffProcessor
from lakerefine.streaming.files import (
    append_stream,
    run_available_now,
    read_file_stream,
    replay_history,
)
from lakerefine.streaming.sinks import (
    BatchPartitionedTable,
    deduplicate_stream,
    overwrite_aggregates,
    upsert_aggregates,
    upsert_stream,
)
from lakerefine.trips.data import (
    CORE_COLUMNS,
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    DROPOFF,
    FARE,
    TRIP_KEY,
    LATEST_FIRST_ORDER,
    PICKUP,
    PLAN,
    RAW_TRIPS,
    TOTAL,
    TRIP_SCHEMA,
    TRIP_UPDATES,
    VENDOR,
    aggregate_count_and_revenue,
    build_table_glob,
    create_lake,
    read_trips,
)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips into bronze as files arrive. An older delivery never overwrites a newer one."""
    lake = create_lake(spark, null_safe=True)
    trips_df = PLAN.dated(_trip_stream(spark, data_dir, RAW_TRIPS, TRIP_UPDATES))
    run_available_now(
        upsert_stream(
            trips_df, lake.bronze, LATEST_FIRST_ORDER, lake.location("_checkpoint").uri
        )
    )
    return lake.bronze.read().select(*CORE_COLUMNS, DELIVERY_DATE, "year", "month")


def stream_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold marts from the valid trips in bronze after every micro-batch."""
    lake = create_lake(spark, null_safe=True)
    trips_df = PLAN.dated(_trip_stream(spark, data_dir, RAW_TRIPS, TRIP_UPDATES))
    refresh_gold = partial(lake.sync_gold, lake.bronze)
    checkpoint = lake.location("_checkpoint")
    run_available_now(
        upsert_stream(
            trips_df, lake.bronze, LATEST_FIRST_ORDER, checkpoint.uri, then=refresh_gold
        )
    )
    return lake.stored_marts()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid rows to silver and all others to quarantine as they arrive; return silver."""
    root = create_scratch_dir(spark, "stream")
    trips_df = _trip_stream(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS)
    valid_df = PLAN.dated(PLAN.cleaning.accepted(trips_df))
    rejected_df = PLAN.cleaning.rejected(trips_df)
    silver = Table(spark, f"{root}/silver", valid_df.schema, PLAN.partition_by)
    run_available_now(
        append_stream(
            valid_df, silver.path, f"{root}/silver_checkpoint", silver.partition_by
        ),
        append_stream(
            rejected_df, f"{root}/quarantine", f"{root}/quarantine_checkpoint"
        ),
    )
    return silver.read().select(*CORE_COLUMNS, "year", "month")


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by trip key, regardless of how often or how late a trip is resent."""
    root = create_scratch_dir(spark, "stream")
    columns = [*TRIP_KEY, TOTAL, DELIVERY_DATE]
    trips_df = PLAN.dated(
        _trip_stream(spark, data_dir, RAW_TRIPS, TRIP_UPDATES)
    ).select(*columns, "month")
    sink = BatchPartitionedTable.at(
        spark, f"{root}/emitted", trips_df.schema, ["month"]
    )
    run_available_now(
        deduplicate_stream(trips_df, PLAN.keys, sink, f"{root}/checkpoint")
    )
    return sink.read().select(columns)


def stream_vendor_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and revenue per vendor and pickup hour, updating on late data.

    Each delivery is one micro-batch. There is no watermark, so late rows are never dropped;
    state size is bounded by the date range of valid trips.
    """
    root = create_scratch_dir(spark, "stream")
    history_df = read_trips(spark, data_dir, RAW_TRIPS)
    table = KeyedTable(
        spark,
        f"{root}/windows",
        _hour_windows(history_df).schema,
        ("month",),
        keys=("window_start", VENDOR),
        null_safe=True,
        keys_fix_partition=True,
    )
    replay_history(
        history_df.select(*CORE_COLUMNS, DELIVERY_DATE),
        DELIVERY_DATE,
        lambda trips_df: upsert_aggregates(
            _hour_windows(trips_df), table, f"{root}/checkpoint"
        ),
        state_stores=spark.sparkContext.defaultParallelism,
    )
    return table.read().drop("month")


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue with a two-week lateness cutoff, counting late trips separately."""
    processor = DailyCutoffProcessor(
        spark,
        create_scratch_dir(spark, "stream"),
        TRIP_SCHEMA,
        PICKUP,
        DELIVERY_DATE,
        TOTAL,
    )
    history_df = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES)
    replay_history(
        history_df,
        DELIVERY_DATE,
        lambda trips_df: processor.writer(PLAN.cleaning.accepted(trips_df)),
    )
    return processor.totals()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of data quality metrics per delivery, updated as files arrive."""
    root = create_scratch_dir(spark, "stream")
    trips_df = _trip_stream(spark, data_dir, RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS)
    null_checks = {
        "missing_vendor": VENDOR,
        "missing_pickup": PICKUP,
        "missing_dropoff": DROPOFF,
    }
    metrics_df = (
        trips_df.groupBy(DELIVERY_DATE)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(column)).alias(name)
                for name, column in null_checks.items()
            ),
            F.count_if(~PLAN.cleaning.is_valid(trips_df)).alias("invalid_rows"),
            F.min(F.when(~F.isnan(FARE), F.col(FARE))).alias("min_fare"),
        )
        .withColumn("passed", F.greatest(*null_checks) == 0)
    )
    report = Table(spark, f"{root}/report", metrics_df.schema)
    run_available_now(
        overwrite_aggregates(metrics_df, report, f"{root}/checkpoint"), state_stores=4
    )
    return report.read()


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and revenue ingested by a stream restarted twice from its checkpoint.

    New files arrive before the first restart, and none before the second.
    """
    landing_dir = create_scratch_dir(spark, "inbox")
    root = create_scratch_dir(spark, "stream")
    trips_df = PLAN.dated(read_file_stream(spark, landing_dir, TRIP_SCHEMA))
    table = Table(spark, f"{root}/trips", trips_df.schema, PLAN.partition_by)

    def run_until_idle() -> None:
        run_available_now(
            append_stream(
                trips_df, table.path, f"{root}/checkpoint", table.partition_by
            )
        )

    for table_name in (RAW_TRIPS, TRIP_UPDATES):
        append_raw(read_trips(spark, data_dir, table_name), landing_dir)
        run_until_idle()
    run_until_idle()
    return aggregate_count_and_revenue(
        table.read(), DELIVERY_DATE, VENDOR, count="row_count"
    )


def _hour_windows(trips_df: DataFrame) -> DataFrame:
    valid_df = PLAN.cleaning.accepted(trips_df)
    return aggregate_count_and_revenue(
        valid_df, F.window(PICKUP, "1 hour"), VENDOR, count="trip_count"
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        VENDOR,
        "trip_count",
        "revenue",
        F.month("window.start").alias("month"),
    )


def _trip_stream(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Stream the tables' files in place, in roughly as many micro-batches as there are tables."""
    file_count = len(read_trips(spark, data_dir, *tables).inputFiles())
    files_per_trigger = max(1, math.ceil(file_count / len(tables)))
    return read_file_stream(
        spark, build_table_glob(data_dir, *tables), TRIP_SCHEMA, files_per_trigger
    )
