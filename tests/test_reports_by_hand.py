"""Test reports, audits and streams on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from lakerefine import KeyedTable
from lakerefine.catalog import QUERIES
from tests.support import (
    INF,
    MORNING_PICKUP,
    NAN,
    assert_rows,
    trip,
    collect_tuples,
    write_trip_tables,
)

DAY = MORNING_PICKUP.date()
END = datetime(2024, 1, 15, 10, 10)
FIRST = date(2024, 2, 2)
SECOND = date(2024, 4, 3)
THIRD = date(2024, 4, 4)
NEXT_DAY = datetime(2024, 1, 16, 10)
VOID = {"fare_amount": 0.0}


def make_trip_update(*args, on=SECOND, **overrides):
    return trip(*args, **overrides, delivery_date=on)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *tables: QUERIES[name](
        spark, write_trip_tables(tmp_path, *tables)
    )


def test_cube_distinguishes_null_vendor_from_subtotal(run):
    result_df = run(
        "dashboard_cube", [trip(1), trip(1, total=1.0)], [], [trip(None, total=None)]
    )
    expected = []
    for date_dims, day in [((), None), (("date",), DAY)]:
        for hour_dims, hour in [((), None), (("hour",), 10)]:
            vendor_grouping = ",".join([*date_dims, "vendor", *hour_dims])
            expected += [
                (",".join([*date_dims, *hour_dims]) or "all", day, None, hour, 2, 12.5),
                (vendor_grouping, day, 1, hour, 1, 12.5),
                (vendor_grouping, day, None, hour, 1, None),
            ]
    assert_rows(result_df, expected)


def test_zone_revenue_groups_by_id_and_keeps_unmatched_zones(run):
    known_zone_trips = [(1, 1, 1.0), (2, 1, NAN), (3, 2, 2.0)]
    raw = [
        trip(vendor, total=total, pickup_zone_id=zone)
        for vendor, zone, total in known_zone_trips
    ]
    raw += [trip(4, total=None, pickup_zone_id=9), trip(5), trip(6, **VOID)]
    assert_rows(
        run("revenue_by_zone", raw),
        [
            (1, 1, "Quay", "North", 2, NAN),
            (1, 2, "Quay", None, 1, 2.0),
            (1, 9, None, None, 1, None),
            (1, None, None, None, 1, 12.5),
        ],
    )


def test_top_vendors_breaks_rounded_revenue_ties_by_id(run):
    totals = {
        1: 10.001,
        2: 10.004,
        3: 10.125,
        4: -0.125,
        5: 3.0,
        6: -1.0,
        7: NAN,
        None: 99.0,
    }
    raw = [trip(vendor, total=total) for vendor, total in totals.items()]
    assert_rows(
        run("top_vendors_by_day", [*raw, trip(5, minutes=20, total=INF)]),
        [
            (DAY, 1, 3, None, 10.13),
            (DAY, 2, 1, "One ", 10.0),
            (DAY, 3, 2, None, 10.0),
            (DAY, 4, 5, None, 3.0),
            (DAY, 5, 4, None, -0.13),
        ],
    )


def test_date_gaps_do_not_extend_seven_day_window(run):
    daily_totals = {(1, 25): 1.0, (1, 31): 2.0, (2, 1): 4.0, (2, 8): None}
    raw = [
        trip(1, datetime(2024, *day), total=total)
        for day, total in daily_totals.items()
    ]
    assert_rows(
        run("vendor_revenue_trend", [*raw, trip(None, total=NAN)]),
        [
            (1, date(2024, 1, 25), 1.0, 1.0, 1.0),
            (1, date(2024, 1, 31), 2.0, 3.0, 3.0),
            (1, date(2024, 2, 1), 4.0, 6.0, 4.0),
            (1, date(2024, 2, 8), None, None, 4.0),
            (None, DAY, NAN, NAN, NAN),
        ],
    )


def test_duplicate_report_counts_distinct_variants_and_treats_nan_as_max(run):
    raw = [
        trip(1, total=NAN),
        trip(1, total=NAN),
        trip(1),
        trip(2),
        trip(None),
        trip(None),
    ]
    result_df = run("duplicate_key_report", raw, [], [trip(1, total=None)])
    assert_rows(result_df, [(1, MORNING_PICKUP, END, 4, 3, 12.5, NAN)])


def test_scorecard_counts_null_keys_separately_from_duplicates(run):
    raw = [trip(1), trip(1, fare_amount=NAN), trip(1, None), trip(1, None)]
    assert_rows(
        run(
            "vendor_quality_scorecard",
            raw,
            [make_trip_update(3)],
            [make_trip_update(None), make_trip_update(None)],
        ),
        [
            (FIRST, 1, "One ", 4, 2, 1, 3, 0.75),
            (SECOND, 3, None, 1, 0, 0, 0, 0.0),
            (SECOND, None, None, 2, 2, 0, 0, 0.0),
        ],
    )


def test_reference_check_reports_unknown_values_per_column_and_ignores_nulls(run):
    raw = [trip(3, pickup_zone_id=3, dropoff_zone_id=1), trip(None)]
    result_df = run(
        "unknown_reference_check", raw, [], [make_trip_update(3, dropoff_zone_id=7)]
    )
    unknown_zones = [("pickup_zone_id", 3, 1, FIRST), ("dropoff_zone_id", 7, 1, SECOND)]
    assert_rows(result_df, [("VendorID", 3, 2, FIRST), *unknown_zones])


def test_totals_are_checked_only_when_all_charges_are_finite(run):
    charges = {"tip_amount": 2.0, "tolls_amount": 0.0, "surcharge_amount": 0.5}
    raw = [
        trip(1, total=total, **charges)
        for total in (12.5, 12.504, 12.0, 14.5, NAN, INF)
    ]
    result_df = run("total_amount_check", [*raw, trip(None)])
    assert_rows(result_df, [(1, 4, 2, 2, 2.5), (None, 0, 1, 0, 0.0)])


def test_reconciliation_excludes_invalid_deduplicated_row_from_silver_revenue(run):
    raw = [trip(1), trip(1, total=20.0, **VOID), trip(2, total=3.0)]
    result_df = run("layer_reconciliation", raw, [], [trip(1, None, total=NAN)] * 2)
    assert_rows(
        result_df, [(DAY, 3, 2, 1, 35.5, 23.0, 3.0), (None, 2, 1, 0, NAN, NAN, None)]
    )


def test_restatement_reports_only_corrected_voided_and_late_trips(run):
    updates = [
        make_trip_update(1, total=2.0),
        make_trip_update(2, **VOID),
        make_trip_update(None, total=NAN),
        make_trip_update(5, **VOID),
    ]
    assert_rows(
        run(
            "revenue_restatement",
            [trip(1), trip(1, minutes=5), trip(2), trip(3)],
            updates,
        ),
        [
            (DAY, 1, 2, 2, 25.0, 14.5),
            (DAY, 2, 1, 0, 12.5, None),
            (DAY, None, 0, 1, None, NAN),
        ],
    )


def test_drift_audit_flags_days_partially_covered_by_batch(run):
    third_day = datetime(2024, 1, 17)
    raw = [trip(1), trip(2), trip(1, NEXT_DAY), trip(1, third_day)]
    updates = [
        make_trip_update(2, total=1.0),
        make_trip_update(1, NEXT_DAY, total=2.0),
        make_trip_update(2, third_day, total=None),
    ]
    assert_rows(
        run("mart_drift_audit", raw, updates),
        [
            (DAY, 1.0, 13.5, True),
            (NEXT_DAY.date(), 2.0, 2.0, False),
            (third_day.date(), None, 12.5, True),
        ],
    )


def test_silver_row_is_stale_only_when_latest_version_is_invalid(run):
    raw = [trip(1), trip(2), trip(3, **VOID), trip(None)]
    updates = [
        make_trip_update(1, total=2.0),
        make_trip_update(1, total=None, on=THIRD, **VOID),
        make_trip_update(None, **VOID),
    ]
    updates += [
        make_trip_update(2, **VOID),
        make_trip_update(2, on=THIRD),
        make_trip_update(3, **VOID),
    ]
    result_df = run("stale_silver_rows", raw, updates)
    assert_rows(result_df, [(1, MORNING_PICKUP, END, 2.0, SECOND, None, THIRD)])


def test_trip_is_lost_when_invalid_duplicate_has_higher_total(run):
    raw = [trip(None), trip(None), trip(None, total=NAN, **VOID)]
    raw += [trip(2), trip(2, total=1.0, **VOID)]
    assert_rows(
        run("trips_lost_to_dedupe", raw), [(None, MORNING_PICKUP, END, 3, 2, NAN, 12.5)]
    )


def test_late_arrival_report_uses_first_delivery_and_allows_negative_lag(run):
    raw = [trip(1), trip(2, NEXT_DAY), trip(3, datetime(2024, 2, 5)), trip(None)]
    assert_rows(
        run(
            "late_arrival_report",
            raw,
            [make_trip_update(1), make_trip_update(4, **VOID)],
        ),
        [
            (FIRST, date(2024, 1, 1), 2, 17, 18, 17.5),
            (FIRST, date(2024, 2, 1), 1, -3, -3, -3.0),
            (SECOND, date(2024, 1, 1), 1, 79, 79, 79.0),
        ],
    )


def test_change_summary_compares_each_delivery_with_previous(run):
    raw = [trip(1, total=NAN), trip(2), trip(3, **VOID)]
    updates = [
        make_trip_update(1, total=NAN),
        make_trip_update(2, **VOID),
        make_trip_update(3),
        make_trip_update(4),
    ]
    updates += [make_trip_update(2, on=THIRD, **VOID)]
    assert_rows(
        run("delivery_change_summary", raw, updates),
        [(FIRST, 3, 0, 0, 0, 0), (SECOND, 1, 1, 2, 1, 1), (THIRD, 0, 1, 0, 0, 0)],
    )


def test_quality_monitor_fails_delivery_only_for_null_key_columns(run):
    raw = [trip(1, fare_amount=-1.0), trip(1, fare_amount=NAN)]
    result_df = run(
        "stream_quality_monitor",
        raw,
        [trip(2)],
        [make_trip_update(None, None, fare_amount=NAN)],
    )
    assert_rows(
        result_df,
        [(FIRST, 3, 0, 0, 0, 2, -1.0, True), (SECOND, 1, 1, 1, 0, 1, None, False)],
    )


def test_cleaning_stream_keeps_duplicates_and_null_vendors(run):
    raw = [trip(1), trip(1), trip(2, trip_distance=NAN), trip(3, datetime(2024, 4, 1))]
    result_df = run(
        "stream_silver_clean", raw, [], [trip(None, total=None), trip(4, minutes=0)]
    )
    common_values = (MORNING_PICKUP, END, 1, 2.0, 10.0)
    assert_rows(
        result_df,
        [(1, *common_values, 12.5, 2024, 1)] * 2
        + [(None, *common_values, None, 2024, 1)],
    )


def test_stream_ingests_rows_exactly_once_across_restarts(run):
    raw = [trip(1), trip(1), trip(None, None, total=None)]
    result_df = run("stream_ingest_restart", raw, [make_trip_update(1)])
    assert_rows(
        result_df, [(FIRST, 1, 2, 25.0), (FIRST, None, 1, None), (SECOND, 1, 1, 12.5)]
    )


def test_late_trip_updates_stored_window_in_later_batch(run, monkeypatch):
    snapshots, original_upsert = [], KeyedTable.upsert

    def upsert_and_snapshot(table, batch, **options):
        original_upsert(table, batch, **options)
        snapshots.append(
            collect_tuples(
                table.read().filter("VendorID = 1").select("trip_count", "revenue")
            )
        )

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_snapshot)
    eleven_am = MORNING_PICKUP.replace(hour=11)
    noon = MORNING_PICKUP.replace(hour=12)
    raw = [
        trip(1),
        trip(None, eleven_am, total=None),
        make_trip_update(1, MORNING_PICKUP.replace(minute=59), total=1.0),
    ]
    result_df = run("stream_vendor_hour_windows", raw)
    assert_rows(
        result_df,
        [(MORNING_PICKUP, eleven_am, 1, 2, 13.5), (eleven_am, noon, None, 1, None)],
    )
    assert snapshots == [[(1, 12.5)], [(2, 13.5)]]
