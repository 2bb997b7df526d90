"""Iterative algorithms match NumPy references, and models generalize to held-out data."""

from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from lakerefine.models.forecast import forecast_week
from lakerefine.models.kmeans import cluster_share_vectors
from lakerefine.models.limits import sigma_clipped_limits
from lakerefine.models.pagerank import pagerank
from lakerefine.models.regression import RobustModel
from lakerefine.sources.literal import create_local_df
from lakerefine.trips import predictions, zones
from lakerefine.trips.common_sql import TRIP_KEY
from lakerefine.trips.data import RAW_TRIPS, read_trips
from tests.support import (
    INF,
    NAN,
    assert_rows,
    get_data_dir,
    connect_duckdb,
    trip,
    trips,
    collect_tuples,
    disable_broadcast_joins,
)


@pytest.fixture(params=["odd", "medium"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else get_data_dir("sf0.01")


def reference_outlier_limits(rows, passes=10):
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None and 0 < value < INF:
            groups[group].append(value)
    for group, values in groups.items():
        inliers = np.log(values)
        for _ in range(passes):
            inliers = inliers[abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-6]
        limits = np.exp([inliers.mean(), inliers.mean() + 3 * inliers.std()]).tolist()
        yield group, len(inliers), len(values) - len(inliers), *limits


def test_fare_outlier_limits_match_reference(spark, folder):
    fares = (
        connect_duckdb(folder)
        .sql("SELECT VendorID, fare_amount FROM raw_trips")
        .fetchall()
    )
    assert_rows(
        predictions.fare_outlier_limits(spark, folder), reference_outlier_limits(fares)
    )


@pytest.mark.parametrize("values_per_task", [10, 10_000])
def test_outlier_limits_are_unchanged_when_group_is_split_across_tasks(
    spark, values_per_task
):
    long_tail = np.exp(np.random.default_rng(1).standard_t(2, 2000)).tolist()
    rows = (
        [(None, x) for x in long_tail]
        + [(1, 7.3)] * 50
        + [(2, x) for x in (NAN, INF, 0.0)]
    )
    df = create_local_df(spark, rows, "meter int, fare double")
    limits_df = sigma_clipped_limits(
        df, ["meter"], "fare", passes=3, values_per_task=values_per_task
    )
    assert_rows(limits_df, reference_outlier_limits(rows, passes=3))


def reference_pagerank(edges, iterations=20):
    edge_counts = Counter(edge for edge in edges if None not in edge)
    nodes = sorted({node for edge in edge_counts for node in edge})
    transitions = np.array(
        [[edge_counts[src, dst] for dst in nodes] for src in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions
    return zip(nodes, scores.tolist())


def test_zone_ranks_match_reference_pagerank(spark, odd_tables):
    edges = connect_duckdb(odd_tables).sql(
        "SELECT pickup_zone_id, dropoff_zone_id FROM raw_trips"
    )
    assert_rows(
        zones.zone_flow_rank(spark, odd_tables), reference_pagerank(edges.fetchall())
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_pagerank_handles_dangling_nodes_self_loops_and_unreachable_nodes(
    spark, broadcast
):
    edges = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (5, 1), (None, 6), (7, None)]
    with nullcontext() if broadcast else disable_broadcast_joins(spark):
        ranks_df = pagerank(
            create_local_df(spark, edges, "a long, b long"), "a", "b", iterations=3
        )
        assert_rows(ranks_df, reference_pagerank(edges, iterations=3))


def test_pagerank_is_empty_without_valid_edges(spark):
    assert_rows(
        pagerank(create_local_df(spark, [(None, 1)], "a long, b long"), "a", "b"), []
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, odd_tables):
    query = "SELECT pickup_zone_id, hour(tpep_pickup_datetime) FROM raw_trips"
    counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in connect_duckdb(odd_tables).sql(query).fetchall():
        if zone is not None and hour is not None:
            counts[zone][hour] += 1
    assignments = collect_tuples(zones.zone_demand_clusters(spark, odd_tables))
    zone_ids, trip_counts, labels, actual_distances = map(np.array, zip(*assignments))
    assert dict(zip(zone_ids, trip_counts)) == {
        zone: hours.sum() for zone, hours in counts.items()
    }
    assert set(labels) == {0, 1, 2, 3}

    profiles = np.array([counts[zone] / counts[zone].sum() for zone in zone_ids])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(zone_ids)), labels], abs=5e-4
    )
    assert actual_distances == pytest.approx(distances.min(axis=1), abs=5e-4)


def test_cluster_count_does_not_exceed_distinct_vectors(spark):
    rows = [([1 / 3, 2 / 3], 5), ([1 / 3, 2 / 3], 2), ([1.0, 0.0], 1)]
    points_df = create_local_df(spark, rows, "shares array<double>, weight int")
    clustered_df = cluster_share_vectors(points_df, "shares", "weight", k=4).drop(
        "shares"
    )
    assert_rows(clustered_df, [(5, 0, 0.0), (2, 0, 0.0), (1, 1, 0.0)])
    assert_rows(cluster_share_vectors(points_df.limit(0), "shares", "weight", k=4), [])


@pytest.mark.parametrize(
    "query, target, usable, allowed",
    [
        (predictions.fare_imputation_model, "fare_amount", "seconds > 0", 0.5),
        (
            predictions.trip_duration_model,
            "seconds",
            "tpep_pickup_datetime IS NOT NULL",
            0.6,
        ),
    ],
    ids=["fare", "duration"],
)
def test_model_beats_median_baseline_on_held_out_trips(
    spark, folder, query, target, usable, allowed
):
    conn = connect_duckdb(folder)
    result = query(spark, folder).toArrow()
    conn.register(
        "result", result.rename_columns({result.column_names[-1]: "predicted"})
    )
    duration_expr = "epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds"
    has_label = f"coalesce(isfinite({target}) AND {target} > 0, false)"
    is_training = f"({has_label} AND tpep_pickup_datetime < '2024-03-01')"
    training_median, held_out_count = conn.sql(
        f"""SELECT median({target}) FILTER {is_training}, count(*) FILTER (NOT {is_training})
            FROM (SELECT *, {duration_expr} FROM raw_trips)
            WHERE isfinite(trip_distance) AND trip_distance > 0 AND {usable}"""
    ).fetchall()[0]
    valid_count, model_error, baseline_error = conn.sql(
        f"""SELECT count(*) FILTER (isfinite(predicted) AND predicted > 0),
                   median(abs(predicted - {target})) FILTER ({has_label}),
                   median(abs({training_median} - {target})) FILTER ({has_label})
            FROM (SELECT *, {duration_expr} FROM result)"""
    ).fetchall()[0]
    assert len(result) == valid_count == held_out_count
    assert model_error <= allowed * baseline_error


def test_regression_is_robust_to_training_outliers(spark):
    inliers = [(1, float(x), 3.0 + 2 * x) for x in range(1, 40)] * 5
    outliers = [
        (1, 1e300, 5.0),
        (1, 90_000.0, 8.0),
        (1, 2.0, 1e300),
        (1, 5.0, 4000.0),
    ] * 5
    train_df = create_local_df(
        spark, inliers + outliers, "tariff int, miles double, fare double"
    )
    model = RobustModel.fit(train_df, "fare", ["miles"], segments=["tariff"])
    test_df = create_local_df(
        spark, [(1, 10.0), (None, 20.0)], "tariff int, miles double"
    )
    predicted = dict(
        collect_tuples(model.predict(test_df, "fare").select("miles", "fare"))
    )
    assert predicted == pytest.approx({10: 23, 20: 43}, rel=0.01)


def test_empty_training_set_yields_no_predictions(spark, plain_tables):
    assert_rows(
        predictions.fare_imputation_model(spark, plain_tables, "1900-01-01"), []
    )


def test_forecast_beats_per_zone_seasonal_mean_baseline(spark, folder):
    conn = connect_duckdb(folder)
    query = f"""SELECT pickup_zone_id, date_trunc('hour', tpep_pickup_datetime)
                FROM (SELECT DISTINCT {TRIP_KEY}, pickup_zone_id FROM raw_trips)"""
    demand = Counter(conn.sql(query).fetchall())
    forecasts = collect_tuples(zones.hourly_demand_forecast(spark, folder))
    hours = [datetime(2024, 3, 25) + timedelta(hours=n) for n in range(168)]
    zone_rows = conn.sql("SELECT zone_id FROM taxi_zones").fetchall()
    expected = [
        (zone, hour, demand[zone, hour]) for (zone,) in zone_rows for hour in hours
    ]
    assert sorted(
        (zone, hour, actual) for zone, hour, _, actual in forecasts
    ) == sorted(expected)

    model_sse = baseline_sse = 0.0
    for zone, hour, predicted, actual in forecasts:
        assert 0 <= predicted < INF
        seasonal_mean = (
            sum(demand[zone, hour - timedelta(weeks=n)] for n in range(1, 13)) / 12
        )
        model_sse = model_sse + (predicted - actual) ** 2
        baseline_sse = baseline_sse + (seasonal_mean - actual) ** 2
    assert model_sse <= baseline_sse


def test_forecast_week_does_not_leak_into_training(spark):
    events_df = create_local_df(
        spark, [(1, datetime(2024, 1, 8, 9))] * 50, "zone int, at timestamp_ntz"
    )
    forecast_df = forecast_week(
        events_df, events_df.select("zone").distinct(), "at", date(2024, 1, 1), 1
    )
    assert_rows(
        forecast_df.selectExpr("count(*)", "sum(predicted)", "sum(actual)"),
        [(168, 0.0, 50)],
    )


def test_faulty_meters_that_pass_rules_get_high_anomaly_scores(spark, odd_tables):
    # Synthetic trips with unused vendor IDs: one valid, one overcharged, one with a wrong total.
    common_fields = {
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "surcharge_amount": 1.5,
        "rate_code": 1,
    }
    injected_trips = [
        trip(-1, total=15.0, fare_amount=12.5, **common_fields),
        trip(-2, total=127.5, fare_amount=125.0, **common_fields),
        trip(-3, total=150.0, fare_amount=12.5, **common_fields),
    ]
    raw_df = read_trips(spark, odd_tables, RAW_TRIPS).union(
        trips(spark, *injected_trips)
    )
    scores = predictions.score_trips(raw_df).toArrow().to_pandas().set_index("VendorID")
    keys = (
        connect_duckdb(odd_tables)
        .sql(f"SELECT DISTINCT {TRIP_KEY} FROM raw_trips")
        .fetchall()
    )
    assert len(scores) == len(keys) + len(injected_trips)
    assert np.isfinite(scores.anomaly_score).all()

    p95_score = scores[scores.passes_rules].anomaly_score.quantile(0.95)
    anomalies = scores.loc[[-2, -3]]
    assert scores.anomaly_score[-1] < p95_score < anomalies.anomaly_score.min() / 3
    assert (
        list(anomalies.main_signal) == ["fare", "total"]
        and anomalies.passes_rules.all()
    )


def test_distance_outlier_is_detected_on_single_trip_route(spark):
    normal_trips = [trip(n, pickup_zone_id=1, dropoff_zone_id=2) for n in range(9)]
    outlier_trip = trip(99, trip_distance=500.0, pickup_zone_id=1, dropoff_zone_id=3)
    scored_df = predictions.score_trips(trips(spark, *normal_trips, outlier_trip))
    z_scores = dict(collect_tuples(scored_df.select("VendorID", "distance_z")))
    assert z_scores.pop(99) > 10 * max(map(abs, z_scores.values()))
