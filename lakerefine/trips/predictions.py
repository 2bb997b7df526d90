"""Fare and duration models for imputation, outlier thresholds and detecting faulty meters."""

from __future__ import annotations

from collections.abc import Callable
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerefine.concurrency import run_concurrently
from lakerefine.functions.calendar import seconds_between
from lakerefine.functions.columns import all_finite, all_finite_positive, all_not_null
from lakerefine.models.anomaly import score_signals
from lakerefine.models.limits import sigma_clipped_limits
from lakerefine.models.regression import RobustModel
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.estimates import binned_median
from lakerefine.operators.joins import GroupFacts
from lakerefine.sources.scratch import staged
from lakerefine.trips.data import (
    CHARGE_COLUMNS,
    CORE_VALUE_COLUMNS,
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    FARE,
    TRIP_KEY,
    PICKUP,
    PICKUP_ZONE,
    PLAN,
    RAW_TRIPS,
    TOTAL,
    VENDOR,
    read_trips,
    sum_of_charges,
)

TRAIN_BEFORE = "2024-03-01"
_ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)
# Weight of the zone-level prior on route distance, as a pseudo-count of trips.
_ZONE_TRIPS = 0.5


def fare_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an upper fare limit per vendor, since the silver rules do not define one."""
    limits = sigma_clipped_limits(
        read_trips(spark, data_dir, RAW_TRIPS), [VENDOR], FARE
    )
    return limits.withColumnRenamed("typical", "typical_fare")


def fare_imputation_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier trips and predict fares for later trips and those without a valid fare."""
    trips = read_trips(spark, data_dir, RAW_TRIPS)
    features = with_features(
        trips.filter(all_finite_positive(DISTANCE) & _has_positive_duration())
    )
    is_training = all_finite_positive(FARE) & (F.col(PICKUP) < train_before)
    predictions = _fit_and_predict_holdout(
        features, is_training, fit_fare_model, "predicted_fare"
    )
    return predictions.select(*TRIP_KEY, DISTANCE, FARE, "predicted_fare")


def trip_duration_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier trips; predict durations for later trips and those with invalid dropoffs."""
    trips = read_trips(spark, data_dir, RAW_TRIPS)
    features = with_features(
        trips.filter(all_finite_positive(DISTANCE) & all_not_null([PICKUP]))
    )
    is_training = _has_positive_duration() & (F.col(PICKUP) < train_before)
    predictions = _fit_and_predict_holdout(
        features, is_training, fit_duration_model, "predicted_seconds"
    )
    return predictions.select(*TRIP_KEY, DISTANCE, "predicted_seconds")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip; see :func:`score_trips`."""
    return score_trips(read_trips(spark, data_dir, RAW_TRIPS))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the model features. ``traffic_hour`` is 0-23 on weekdays and 24-47 on weekends."""
    is_weekend = (F.weekday(F.to_date(PICKUP)) >= 5).cast("int")
    return trips.withColumns(
        {
            "seconds": seconds_between(PICKUP, DROPOFF),
            "root_distance": F.sqrt(DISTANCE),
            "traffic_hour": F.hour(PICKUP) + 24 * is_weekend,
        }
    )


def fit_fare_model(training: DataFrame) -> RobustModel | None:
    """Fit a base fare plus per-mile and per-second rates for each rate code."""
    return RobustModel.fit(
        training, FARE, [DISTANCE, "seconds"], segments=["rate_code"]
    )


def fit_duration_model(training: DataFrame) -> RobustModel | None:
    """Fit duration as a function of distance, scaled by an hourly traffic factor.

    The model is nonlinear in distance because longer trips have higher average speeds.
    """
    distance_features = [DISTANCE, "root_distance"]
    return RobustModel.fit(
        training, "seconds", distance_features, categories=["traffic_hour"]
    )


def score_trips(raw: DataFrame) -> DataFrame:
    """Deduplicate trips and score each one against baselines fitted on the valid trips.

    Each signal is measured in standard deviations and is null when an input is missing:

    - ``fare_z``: fare vs. the predicted fare for the trip's distance and duration
    - ``duration_z``: duration vs. the predicted duration for the trip's distance and hour
    - ``distance_z``: distance vs. the median distance between the same zones
    - ``total_z``: total vs. the sum of the charges
    - ``extras_z``: tip, tolls and surcharge relative to the fare

    ``anomaly_score`` combines the signals and ``main_signal`` names the strongest. A high score
    where ``passes_rules`` is true indicates an error that the silver rules did not catch.
    """
    value_columns = [*CORE_VALUE_COLUMNS, *CHARGE_COLUMNS, *_ROUTE, "rate_code"]
    with staged(dedupe(raw, PLAN.keys, PLAN.prefer, values=value_columns)) as deduped:
        return _compute_anomaly_scores(deduped)


def _compute_anomaly_scores(deduped: DataFrame) -> DataFrame:
    trips = with_features(deduped).withColumn(
        "passes_rules", PLAN.cleaning.is_valid(deduped)
    )
    valid_trips = trips.filter(F.col("passes_rules") & all_finite_positive(DISTANCE))
    training = valid_trips.filter(all_finite_positive(FARE))
    fit_jobs = [
        (fit_fare_model, training),
        (fit_duration_model, training),
        (_estimate_route_distances, valid_trips),
    ]
    fare_model, duration_model, route_lookup = run_concurrently(
        deduped.sparkSession, lambda job: call(*job), fit_jobs
    )
    trips = _predict(
        duration_model, _predict(fare_model, trips, "usual_fare"), "usual_seconds"
    )

    has_distance = all_finite_positive(DISTANCE)
    signals = {
        "fare": F.when(
            has_distance & _has_positive_duration(), _log_ratio(FARE, "usual_fare")
        ),
        "duration": F.when(has_distance, _log_ratio("seconds", "usual_seconds")),
        "distance": _log_ratio(DISTANCE, "usual_distance"),
        "total": _log_ratio(TOTAL, "charged"),
        "extras": _log_ratio("charged", FARE),
    }
    trips_with_baselines = route_lookup.attach(trips, "left").withColumn(
        "charged", sum_of_charges()
    )
    trip_signals = trips_with_baselines.withColumns(signals).select(
        *TRIP_KEY, "passes_rules", *signals
    )
    return score_signals(trip_signals, list(signals))


def _fit_and_predict_holdout(
    features: DataFrame,
    is_training: Column,
    fit_model: Callable[[DataFrame], RobustModel | None],
    output: str,
) -> DataFrame:
    """Fit on the training rows and predict the rest. Return no rows without training data."""
    model = fit_model(features.filter(is_training))
    return _predict(
        model, features.filter(~is_training & F.lit(model is not None)), output
    )


def _predict(model: RobustModel | None, trips: DataFrame, output: str) -> DataFrame:
    if model is None:
        return trips.withColumn(output, F.lit(None).cast("double"))
    return model.predict(trips, output)


def _estimate_route_distances(trips: DataFrame) -> GroupFacts:
    """Estimate each route's median distance, shrunk towards a prior from its two zones.

    Shrinkage is stronger for routes with fewer trips.
    """
    route_medians = binned_median(trips.filter(all_not_null(_ROUTE)), _ROUTE, DISTANCE)
    count = F.col("count")
    weighted_log_median = F.col("count") * F.log("median")
    zone_windows = [Window.partitionBy(zone_column) for zone_column in _ROUTE]
    prior = sum(
        F.sum(weighted_log_median).over(w) / F.sum(count).over(w) for w in zone_windows
    ) / len(zone_windows)
    smoothed_distance = F.exp(
        (weighted_log_median + _ZONE_TRIPS * prior) / (count + _ZONE_TRIPS)
    ).alias("usual_distance")
    return GroupFacts.of(
        route_medians.select(*_ROUTE, count, smoothed_distance), _ROUTE, "count"
    )


def _has_positive_duration() -> Column:
    return all_not_null([PICKUP, DROPOFF]) & (F.col(DROPOFF) > F.col(PICKUP))


def _log_ratio(actual: str, expected: str) -> Column:
    """Approximate ``ln(actual / expected)`` as a difference of signed log1p values.

    Also defined for zero and negative inputs. Returns null unless both inputs are finite.
    """
    difference_sql = " - ".join(
        f"sign({x}) * ln(1 + abs({x}))" for x in (actual, expected)
    )
    return F.when(all_finite(actual, expected), F.expr(difference_sql))
