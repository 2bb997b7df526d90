"""Audits of how deduplication, merges and late deliveries affect trips and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_not_null
from lakerefine.operators.changes import (
    preview_upsert,
    totals_over_time,
    version_history,
)
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.joins import prefilter
from lakerefine.plans.runs import run_batch
from lakerefine.sources.scratch import materialize, create_scratch_dir
from lakerefine.sources.table import Table
from lakerefine.trips.data import (
    CORE_COLUMNS,
    CORE_VALUE_COLUMNS,
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    TRIP_KEY,
    LATEST_FIRST_ORDER,
    PICKUP,
    PLAN,
    RAW_TRIPS,
    TOTAL,
    TRIP_UPDATES,
    VENDOR,
    pickup_date,
    read_trips,
)
from lakerefine.trips.quality import HALF_A_CENT


def dedupe_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip across all deliveries, whether or not it is valid."""
    trips_df = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS)
    return dedupe(
        trips_df,
        PLAN.keys,
        LATEST_FIRST_ORDER,
        values=[*CORE_VALUE_COLUMNS, DELIVERY_DATE],
    )


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging all corrections: keep, insert or update per trip, with old and new totals."""
    target_df, source_df = (
        dedupe(
            read_trips(spark, data_dir, table), PLAN.keys, PLAN.prefer, values=[TOTAL]
        )
        for table in (RAW_TRIPS, TRIP_UPDATES)
    )
    return preview_upsert(target_df, source_df, PLAN.keys).select(
        *TRIP_KEY,
        "action",
        F.col("old")[TOTAL].alias("old_total"),
        F.col("new")[TOTAL].alias("new_total"),
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each trip's SCD Type 2 history, with delivery dates as validity bounds."""
    trips_df = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES).filter(
        all_not_null(TRIP_KEY)
    )
    versions_df = version_history(
        trips_df, PLAN.keys, DELIVERY_DATE, CORE_VALUE_COLUMNS, PLAN.prefer
    )
    history_table = Table(
        spark, f"{create_scratch_dir(spark, 'tables')}/history", versions_df.schema
    )
    history_table.overwrite(versions_df)
    return history_table.read().select(
        *CORE_COLUMNS, "version_no", "valid_from", "valid_to"
    )


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily valid trip counts and revenue as of each delivery that changed them.

    Reconstructs the history of the scheduled job's daily mart without table snapshots. As in that
    job, the initial load is a single batch (here with a null ``delivery_date``), a voided trip
    keeps its last valid version, and trips with a null key column are excluded.
    """
    initial_batch_id = -(2**31)
    initial_df = read_trips(spark, data_dir, RAW_TRIPS).withColumn(
        "batch", F.lit(initial_batch_id)
    )
    updates_df = read_trips(spark, data_dir, TRIP_UPDATES).withColumn(
        "batch", F.unix_date(DELIVERY_DATE)
    )
    trips_df = initial_df.unionByName(updates_df).filter(all_not_null(TRIP_KEY))
    deduped_df = dedupe(
        trips_df, [*PLAN.keys, "batch"], PLAN.prefer, values=CORE_VALUE_COLUMNS
    )
    versions_df = version_history(
        PLAN.cleaning.accepted(deduped_df), PLAN.keys, "batch", [TOTAL]
    )
    totals_df = totals_over_time(
        versions_df.withColumn("date", pickup_date()), ["date"], TOTAL
    )
    delivery_date = F.date_from_unix_date(F.nullif("as_of", F.lit(initial_batch_id)))
    return totals_df.withColumn("as_of", delivery_date).toDF(
        "date", DELIVERY_DATE, "trip_count", "revenue"
    )


def delivery_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent (unchanged) and corrected trips in each delivery.

    Corrected trips also count as ``repaired`` if they became valid, or ``voided`` if they became
    invalid.
    """
    trips_df = read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES).filter(
        all_not_null(TRIP_KEY)
    )
    deduped_df = dedupe(
        trips_df, [*PLAN.keys, DELIVERY_DATE], PLAN.prefer, values=CORE_VALUE_COLUMNS
    )
    current, previous = F.col("now"), F.col("before")
    return (
        deduped_df.withColumn(
            "now",
            F.struct(
                *CORE_VALUE_COLUMNS, PLAN.cleaning.is_valid(deduped_df).alias("valid")
            ),
        )
        .withColumn(
            "before",
            F.lag(current).over(Window.partitionBy(*PLAN.keys).orderBy(DELIVERY_DATE)),
        )
        .groupBy(DELIVERY_DATE)
        .agg(
            F.count_if(previous.isNull()).alias("new_trips"),
            F.count_if(current == previous).alias("resent_trips"),
            F.count_if(current != previous).alias("corrected_trips"),
            F.count_if(current.valid & ~previous.valid).alias("repaired_trips"),
            F.count_if(~current.valid & previous.valid).alias("voided_trips"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw, bronze and silver row counts and revenue per pickup date in a single scan."""
    trips_df = dedupe(
        read_trips(spark, data_dir, RAW_TRIPS, DAMAGED_TRIPS),
        PLAN.keys,
        PLAN.prefer,
        values=CORE_VALUE_COLUMNS,
        measures={"copies": F.count("*"), "all_totals": F.sum(TOTAL)},
    )
    is_valid = PLAN.cleaning.is_valid(trips_df)
    return trips_df.groupBy(pickup_date()).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("bronze_rows"),
        F.count_if(is_valid).alias("silver_rows"),
        F.sum("all_totals").alias("raw_revenue"),
        F.sum(TOTAL).alias("bronze_revenue"),
        F.sum(F.when(is_valid, F.col(TOTAL))).alias("silver_revenue"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue before and after corrections, per affected date and vendor.

    Both versions of each trip are computed in a single shuffle.
    """
    initial_df = read_trips(spark, data_dir, RAW_TRIPS).withColumn(
        "correction", F.lit(False)
    )
    updates_df = read_trips(spark, data_dir, TRIP_UPDATES).withColumn(
        "correction", F.lit(True)
    )
    combined_df = initial_df.unionByName(updates_df)
    order_by = dict.fromkeys([*LATEST_FIRST_ORDER, *CORE_VALUE_COLUMNS])
    version = F.struct(*order_by, PLAN.cleaning.is_valid(combined_df).alias("valid"))
    trips_df = combined_df.groupBy(*PLAN.keys).agg(
        F.max(F.when(~F.col("correction"), version)).alias("before"),
        F.max(version).alias("after"),
        F.bool_or("correction").alias("corrected"),
    )
    version_columns = {name: F.col(name) for name in ("before", "after")}
    return (
        trips_df.groupBy(pickup_date(), VENDOR)
        .agg(
            *(
                F.count_if(row.valid).alias(f"trips_{name}")
                for name, row in version_columns.items()
            ),
            *(
                F.sum(F.when(row.valid, row[TOTAL])).alias(f"revenue_{name}")
                for name, row in version_columns.items()
            ),
            F.bool_or("corrected").alias("corrected"),
        )
        .filter("corrected AND trips_before + trips_after > 0")
        .drop("corrected")
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates where a single-batch run overwrote the full daily revenue with a partial total."""
    plan = PLAN.with_marts("revenue_by_day")
    root = create_scratch_dir(spark, "lake")
    for table in (RAW_TRIPS, TRIP_UPDATES):
        lake = run_batch(spark, plan, read_trips(spark, data_dir, table), root)
    silver_df = (
        lake.silver.read()
        .groupBy(pickup_date())
        .agg(F.sum(TOTAL).alias("silver_revenue"))
    )
    mart_revenue = F.col("total_revenue")
    silver_revenue = F.col("silver_revenue")
    within_tolerance = F.coalesce(
        F.abs(mart_revenue - silver_revenue) <= HALF_A_CENT, F.lit(False)
    )
    return silver_df.join(lake.marts["revenue_by_day"].read(), "date", "left").select(
        "date",
        mart_revenue.alias("mart_revenue"),
        silver_revenue,
        (~mart_revenue.eqNullSafe(silver_revenue) & ~within_tolerance).alias("drifted"),
    )


def stale_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that remain in silver after a correction invalidated them in bronze.

    A trip can only be stale if its latest correction is invalid, so corrections are resolved first
    and the initial load is filtered to just those trips.
    """
    value_columns = [*CORE_VALUE_COLUMNS, DELIVERY_DATE]
    updates_df = read_trips(spark, data_dir, TRIP_UPDATES).filter(
        all_not_null(TRIP_KEY)
    )
    deduped_df = dedupe(
        updates_df, [*PLAN.keys, DELIVERY_DATE], PLAN.prefer, values=value_columns
    )
    is_valid = PLAN.cleaning.is_valid(updates_df)
    version = F.struct(DELIVERY_DATE, TOTAL, is_valid.alias("valid"))
    voided_df = materialize(
        deduped_df.groupBy(*PLAN.keys)
        .agg(
            F.max(version).alias("bronze"),
            F.max(F.when(is_valid, version)).alias("last_valid"),
        )
        .filter("NOT bronze.valid")
    )

    candidates_df = prefilter(
        read_trips(spark, data_dir, RAW_TRIPS), voided_df.select(*PLAN.keys)
    )
    originals_df = dedupe(
        candidates_df, PLAN.keys, PLAN.prefer, values=value_columns
    ).filter(is_valid)
    silver_version = F.coalesce("last_valid", "original")
    return (
        voided_df.join(
            originals_df.select(*TRIP_KEY, version.alias("original")),
            list(PLAN.keys),
            "left",
        )
        .filter(silver_version.isNotNull())
        .select(
            *TRIP_KEY,
            silver_version[TOTAL].alias("silver_total"),
            silver_version[DELIVERY_DATE].alias("silver_delivery"),
            F.col("bronze")[TOTAL].alias("bronze_total"),
            F.col("bronze")[DELIVERY_DATE].alias("bronze_delivery"),
        )
    )


def trips_lost_to_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips missing from silver because deduplication chose an invalid duplicate."""
    raw_df = read_trips(spark, data_dir, RAW_TRIPS)
    is_valid = PLAN.cleaning.is_valid(raw_df)
    measures = {
        "copies": F.count("*"),
        "valid_copies": F.count_if(is_valid),
        "best_valid_total": F.max(F.when(is_valid, F.col(TOTAL))),
    }
    return (
        dedupe(
            raw_df, PLAN.keys, PLAN.prefer, values=CORE_VALUE_COLUMNS, measures=measures
        )
        .filter(~is_valid & (F.col("valid_copies") > 0))
        .withColumnRenamed(TOTAL, "kept_total")
        .select(*TRIP_KEY, "copies", "valid_copies", "kept_total", "best_valid_total")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from pickup to first delivery, per delivery and pickup month."""
    first_arrivals_df = (
        read_trips(spark, data_dir, RAW_TRIPS, TRIP_UPDATES)
        .filter(all_not_null(TRIP_KEY))
        .groupBy(*PLAN.keys)
        .agg(F.min(DELIVERY_DATE).alias(DELIVERY_DATE))
    )
    lag_days = F.datediff(DELIVERY_DATE, F.to_date(PICKUP))
    pickup_month = F.trunc(F.to_date(PICKUP), "month").alias("pickup_month")
    return first_arrivals_df.groupBy(DELIVERY_DATE, pickup_month).agg(
        F.count("*").alias("trip_count"),
        F.min(lag_days).alias("min_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
        F.avg(lag_days).alias("mean_lag_days"),
    )
