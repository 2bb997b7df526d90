"""Detect daily volume anomalies that a table-level row count check would miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.calendar import between_dates
from lakerefine.functions.columns import quote_identifier


def check_daily_volume(
    df: DataFrame,
    time_column: str,
    start_date: date,
    end_date: date,
    baseline_days: int = 7,
    tolerance: float = 2.0,
) -> DataFrame:
    """Return a ``status`` for each ``date`` from ``start_date`` to ``end_date`` (exclusive).

    A day is ``missing`` if it has no rows, ``low`` or ``high`` if its ``row_count`` differs from
    its ``baseline`` by more than a factor of ``tolerance``, and ``ok`` otherwise. The baseline is
    the mean of the preceding ``baseline_days`` days, and is null until that window is full.
    """
    num_days = (end_date - start_date).days
    daily_counts_df = (
        df.filter(between_dates(time_column, start_date, end_date))
        .groupBy(
            F.datediff(
                F.to_date(quote_identifier(time_column)), F.lit(start_date)
            ).alias("day")
        )
        .count()
    )
    date_spine_df = df.sparkSession.range(num_days).selectExpr(
        "id AS day", "0 AS count"
    )

    # Explode each count to its own day and to the later days whose baseline window includes it.
    day = F.col("day")
    days_ahead = F.col("ahead")
    count = F.col("count")
    totals_df = (
        daily_counts_df.unionByName(date_spine_df)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy((day + days_ahead).cast("int").alias("day"))
        .agg(
            F.sum(F.when(days_ahead == 0, count)).alias("row_count"),
            F.sum(F.when(days_ahead > 0, count)).alias("earlier"),
        )
        .filter(day < num_days)
    )
    row_count = F.col("row_count")
    baseline_total = F.when(day >= baseline_days, F.col("earlier"))
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * baseline_days * tolerance < baseline_total, "low")
        .when(row_count * baseline_days > baseline_total * tolerance, "high")
        .otherwise("ok")
    )
    return totals_df.select(
        F.date_add(F.lit(start_date), day).alias("date"),
        row_count,
        (baseline_total / baseline_days).alias("baseline"),
        status.alias("status"),
    )
