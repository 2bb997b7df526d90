"""Forecast one week of hourly counts for multiple time series."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.calendar import between_dates
from lakerefine.sources.scratch import materialize

HOURS_PER_WEEK = 168
# Prior probability that a day's data is missing because of an outage.
_OUTAGE_PROBABILITY = 0.01


def forecast_week(
    events_df: DataFrame,
    series_df: DataFrame,
    time_column: str,
    start_date: date,
    training_weeks: int,
    prior_events: float = 20.0,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` per series and ``hour_start`` in the week after training.

    ``series_df`` has a single column, the series key, which ``events_df`` must also have. Training
    covers ``training_weeks`` weeks from ``start_date``; later events only count towards ``actual``.

    The baseline is the global weekly profile scaled to each series' volume. It is adjusted for the
    series' hour-of-day and then hour-of-week seasonality. Both adjustments are smoothed with the
    pseudocount ``prior_events``, so low-volume series shrink towards the global profile while
    high-volume series follow their own averages.
    """
    (key,) = series_df.columns
    event_time = F.col(time_column)
    end_date = start_date + timedelta(weeks=training_weeks + 1)
    hour_index = F.datediff(F.to_date(event_time), F.lit(start_date)) * 24 + F.hour(
        event_time
    )
    counts_df = materialize(
        events_df.filter(between_dates(time_column, start_date, end_date))
        .groupBy(key, hour_index.alias("hour"))
        .count()
    )
    is_training = F.col("hour") < training_weeks * HOURS_PER_WEEK
    profile, observed_weeks = _weekly_profile(
        counts_df.filter(is_training), training_weeks
    )

    slots_df = series_df.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    slot_counts_df = (
        slots_df.withColumn("listed", F.lit(True))
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(key, (F.col("hour") % HOURS_PER_WEEK).alias("slot"))
        .agg(
            F.sum(F.when(is_training, F.col("count"))).alias("seen"),
            F.sum(F.when(~is_training, F.col("count"))).alias("actual"),
            F.bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .fillna(0, ["seen", "actual"])
    )

    slot = F.col("slot")
    observed = F.col("seen")
    expected = F.col("expected")
    series_window = Window.partitionBy(key)
    hour_window = Window.partitionBy(key, slot % 24)

    def adjust_expected(actual: Column, predicted: Column) -> Column:
        return expected * (actual + prior_events) / (predicted + prior_events)

    hour_adjusted = adjust_expected(
        F.sum(observed).over(hour_window), F.sum(expected).over(hour_window)
    )
    forecast_start = F.lit(start_date + timedelta(weeks=training_weeks)).cast(
        "timestamp_ntz"
    )
    return (
        slot_counts_df.withColumn(
            "expected", F.sum(observed).over(series_window) * F.lit(profile)[slot]
        )
        .withColumn("expected", hour_adjusted)
        .select(
            key,
            (forecast_start + F.make_dt_interval(hours=slot)).alias("hour_start"),
            (adjust_expected(observed, expected) / F.lit(observed_weeks)[slot]).alias(
                "predicted"
            ),
            "actual",
        )
    )


def _weekly_profile(
    counts_df: DataFrame, training_weeks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of all events and the number of outage-free weeks per hour of week."""
    hourly_totals = np.zeros(training_weeks * HOURS_PER_WEEK)
    for hour, count in counts_df.groupBy("hour").sum("count").collect():
        hourly_totals[hour] = count
    daily_totals = hourly_totals.reshape(training_weeks, 7, 24).sum(axis=2)
    # A day with no events is more likely an outage if a zero count is improbable for that weekday.
    p_zero = np.exp(-np.median(daily_totals, axis=0))
    p_outage = (
        (daily_totals == 0)
        * _OUTAGE_PROBABILITY
        * (1 - p_zero)
        / (_OUTAGE_PROBABILITY + p_zero)
    )
    slot_totals = hourly_totals.reshape(training_weeks, HOURS_PER_WEEK).sum(axis=0)
    observed_weeks = np.repeat(training_weeks - p_outage.sum(axis=0), 24).astype(float)
    return slot_totals / max(slot_totals.sum(), 1), observed_weeks
