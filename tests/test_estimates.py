"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakerefine.functions.columns import key_hash
from lakerefine.operators.estimates import approx_distinct, binned_median, heavy_hitters
from lakerefine.operators.sampling import stratified_sample
from lakerefine.sources.literal import create_local_df
from lakerefine.trips import exploration
from lakerefine.trips.common_sql import HAS_COMPLETE_KEY, TRIP_KEY, RAW_WITH_UPDATES
from tests.support import (
    assert_rows,
    get_data_dir,
    connect_duckdb,
    collect_tuples,
    disable_broadcast_joins,
)


@pytest.fixture(params=["odd", "large"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else get_data_dir("sf0.1")


def test_approx_distinct_trips_are_within_five_percent(spark, folder):
    query = f"SELECT VendorID, count(*), count(DISTINCT ({TRIP_KEY})) FROM {RAW_WITH_UPDATES} GROUP BY ALL"
    exact = {
        vendor: counts
        for vendor, *counts in connect_duckdb(folder).sql(query).fetchall()
    }
    actual = collect_tuples(exploration.approx_distinct_trips(spark, folder))
    assert len(actual) == len(exact)
    for vendor, *counts in actual:
        assert counts == [
            exact[vendor][0],
            pytest.approx(exact[vendor][1], rel=0.05, abs=2),
        ]


def test_approx_distinct_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [(None, 1), (1, None), (None, None)] * 2, "a int, b int"
    )
    assert_rows(df.agg(approx_distinct(["a", "b"])), [(3,)])


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    query = """SELECT VendorID, list(total_amount ORDER BY total_amount) FROM raw_trips
               WHERE isfinite(total_amount) GROUP BY ALL"""
    amounts_by_vendor = dict(connect_duckdb(folder).sql(query).fetchall())
    actual = collect_tuples(exploration.approx_amount_quantiles(spark, folder))
    assert len(actual) == len(amounts_by_vendor)
    for vendor, count, *estimates in actual:
        values = amounts_by_vendor[vendor]
        tolerance = 0.001 * count + 1
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_binned_median_ignores_non_positive_values(spark):
    df = spark.range(-50, 1002).selectExpr("1 AS meter", "double(id) AS x")
    assert collect_tuples(binned_median(df, ["meter"], "x")) == [
        (1, 1001, pytest.approx(501, rel=0.025))
    ]


def test_heavy_hitters_threshold_is_inclusive(spark):
    df = create_local_df(spark, zip("aaaaabbcde"), "letter string")
    assert_rows(heavy_hitters(df, ["letter"], one_in=5), [("a", 5), ("b", 2)])


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    stratum_expr = "CASE WHEN id < 1 THEN 1 WHEN id < 101 THEN 2 WHEN id < 202 THEN 3 END AS stratum"
    df = spark.range(90_000).selectExpr(stratum_expr, "id")
    sorted_rows = collect_tuples(df.orderBy(key_hash(df.columns)))
    sizes = Counter(stratum for stratum, _ in sorted_rows)
    seen_counts = Counter()
    expected = []
    for stratum, row_id in sorted_rows:
        seen_counts[stratum] += 1
        if seen_counts[stratum] <= math.ceil(sizes[stratum] / 100):
            expected.append((stratum, row_id, sizes[stratum]))

    assert_rows(stratified_sample(df, ["stratum"], 100), expected)
    with disable_broadcast_joins(spark):
        assert_rows(
            stratified_sample(df.orderBy(F.desc("id")), ["stratum"], 100), expected
        )


def test_audit_sample_has_exact_quotas_and_no_temporal_bias(spark, folder):
    query = f"""SELECT {TRIP_KEY}, count(*) OVER vendor, row_number() OVER (vendor ORDER BY {TRIP_KEY})
                FROM (SELECT DISTINCT {TRIP_KEY} FROM raw_trips WHERE {HAS_COMPLETE_KEY})
                WINDOW vendor AS (PARTITION BY VendorID)"""
    ranks = {row[:4]: row[4] for row in connect_duckdb(folder).sql(query).fetchall()}
    sample = collect_tuples(exploration.vendor_audit_sample(spark, folder))
    quotas = {vendor: math.ceil(size / 100) for vendor, *_, size in ranks}
    assert len(set(sample)) == len(sample)
    assert Counter(vendor for vendor, *_ in sample) == quotas
    mean_relative_rank = sum((ranks[row] - 0.5) / row[3] for row in sample) / len(
        sample
    )
    assert mean_relative_rank == pytest.approx(0.5, abs=1.5 / math.sqrt(len(sample)))
