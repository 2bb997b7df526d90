import math
import operator
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakerefine.quality.contract import Check, Contract, QualityError
from lakerefine.quality.metrics import Metric
from lakerefine.quality.profile import profile_columns
from lakerefine.quality.rule_suite import evaluate_rules
from lakerefine.quality.volume import check_daily_volume
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import (
    DAMAGED_TRIPS,
    LEGACY_TRIPS,
    PLAN,
    RAW_TRIPS,
    TRIP_UPDATES,
    table_path,
)
from lakerefine.trips.gates import check_suite_from_rules
from tests.support import INF, NAN, assert_rows, spark_order, trip, trips

SCHEMA = "id int, name string, price double"
ROWS = [(1, "a", 2.0), (1, "a", NAN), (1, "A", -1.0), (None, "", None), (None, "", 3.0)]
CONTRACT = Contract(
    "items",
    (
        Check(Metric("row_count"), ">", 0),
        Check(Metric("missing_count", ("price",)), "=", 0),
        Check(Metric("duplicate_count", ("id", "name")), "=", 0),
        Check(Metric("min", ("price",)), ">=", 0),
    ),
)
RULE_SCHEMA = (
    "rule_id long, table_name string, metric string, column_names array<string>, op string,"
    " threshold double"
)
OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@pytest.fixture
def items(spark):
    return create_local_df(spark, ROWS, SCHEMA)


def collect_check_results(report_df):
    return {row.metric: (row.observed, row.passed) for row in report_df.collect()}


def test_nan_is_not_missing_and_null_keys_are_not_duplicates(items):
    assert collect_check_results(CONTRACT.evaluate(items)) == {
        "row_count": (5, True),
        "missing_count": (1, False),
        "duplicate_count": (1, False),
        "min": (-1, False),
    }


def test_empty_table_has_zero_counts_and_fails_min_check(items):
    assert collect_check_results(CONTRACT.evaluate(items.limit(0))) == {
        "row_count": (0, False),
        "missing_count": (0, True),
        "duplicate_count": (0, True),
        "min": (None, False),
    }


def test_grouped_report_matches_evaluating_each_group_separately(items):
    report_df = CONTRACT.evaluate(items, per=["id"])
    for predicate in ("id = 1", "id IS NULL"):
        assert collect_check_results(
            report_df.filter(predicate)
        ) == collect_check_results(CONTRACT.evaluate(items.filter(predicate)))


def test_quality_error_includes_table_name_and_failed_checks(items):
    with pytest.raises(
        QualityError, match=r"^items .*min\(price\) >= 0 but is -1"
    ) as exc_info:
        CONTRACT.enforce(items)
    assert "row_count" not in str(exc_info.value)
    assert len(exc_info.value.report) == 4


def test_audit_logs_failure_and_returns_full_report(items, caplog):
    assert collect_check_results(CONTRACT.audit(items)) == collect_check_results(
        CONTRACT.evaluate(items)
    )
    assert "items failed its quality checks" in caplog.text


def test_valid_trip_passes_all_contract_checks(spark):
    silver_df = PLAN.silver_rows(trips(spark, trip()))
    daily_revenue_df = PLAN.mart("revenue_by_day").totals(silver_df)
    tables = {
        "bronze": silver_df,
        "silver": silver_df,
        "revenue_by_day": daily_revenue_df,
    }
    assert [len(PLAN.contracts[name].enforce(df)) for name, df in tables.items()] == [
        7,
        8,
        4,
    ]


def test_check_on_unknown_column_raises(items):
    with pytest.raises(ValueError, match="unknown column"):
        CONTRACT.evaluate(items.drop("price"))


@pytest.mark.parametrize(
    "checks, message",
    [
        ("", "has no checks"),
        ('{ metric = "row_count", op = "=>", threshold = 0 }', "is not one of"),
        ('{ metric = "row_count", op = ">", threshold = "few" }', "is not a number"),
    ],
)
def test_invalid_contract_file_is_rejected(tmp_path, checks, message):
    (tmp_path / "checks.toml").write_text(f'table = "items"\nchecks = [{checks}]')
    with pytest.raises(ValueError, match=message):
        Contract.load(tmp_path / "checks.toml")


def test_invalid_rules_report_errors_without_affecting_valid_rules(spark, items):
    valid_rules = [
        ("items", "row_count", [None, "ignored"], "!=", 0.0),
        ("items", "duplicate_count", ["name", "name"], "<", 2.0),
    ]
    invalid_rules = [
        ("Items", "row_count", [], ">", 0.0),
        (None, "row_count", [], ">", 0.0),
        ("items", None, [], ">", 0.0),
        ("items", "row_count", [], None, 0.0),
        ("items", "row_count", [], ">", None),
        ("items", "row_count", [], ">", NAN),
        ("items", "missing_count", None, "=", 0.0),
        ("items", "missing_count", [None], "=", 0.0),
        ("items", "missing_count", ["PRICE"], "=", 0.0),
        ("items", "missing_count", ["id", "price"], "=", 0.0),
        ("items", "min", ["name"], "=", 0.0),
    ]
    rules = [
        (rule_id, *rule) for rule_id, rule in enumerate([*valid_rules, *invalid_rules])
    ]
    assert_rows(
        evaluate_rules(create_local_df(spark, rules, RULE_SCHEMA), {"items": items}),
        [(0, 5.0, "passed"), (1, 2.0, "failed")]
        + [(n, None, "error") for n in range(2, 13)],
    )


def reference_check_result(
    tables, rule_id, table_name, metric, column_names, op, threshold
):
    error_result = (rule_id, None, "error")
    has_threshold = threshold is not None and not math.isnan(threshold)
    if table_name not in tables or op not in OPERATORS or not has_threshold:
        return error_result
    table = tables[table_name]
    names = column_names or []
    columns_exist = set(names) <= set(table.column_names)
    columns = [table[name].to_pylist() for name in names] if columns_exist else []
    if metric == "row_count":
        observed = len(table)
    elif metric == "missing_count" and len(columns) == 1:
        observed = columns[0].count(None)
    elif metric == "duplicate_count" and columns:
        key_counts = Counter(
            tuple(map(spark_order, key)) for key in zip(*columns) if None not in key
        )
        observed = sum(count > 1 for count in key_counts.values())
    elif metric == "min" and len(columns) == 1 and is_numeric(table[names[0]].type):
        observed = min(
            (value for value in columns[0] if value is not None), key=spark_order
        )
    else:
        return error_result
    return (
        rule_id,
        float(observed),
        "passed" if OPERATORS[op](observed, threshold) else "failed",
    )


def is_numeric(data_type):
    return pa.types.is_integer(data_type) or pa.types.is_floating(data_type)


def test_user_defined_rules_match_reference(spark, odd_tables):
    table_names = (RAW_TRIPS, TRIP_UPDATES, DAMAGED_TRIPS, LEGACY_TRIPS)
    tables = {name: pq.read_table(table_path(odd_tables, name)) for name in table_names}
    rules = pq.read_table(table_path(odd_tables, "quality_rules")).to_pylist()
    expected = [reference_check_result(tables, **rule) for rule in rules]
    assert {status for _, _, status in expected} == {"passed", "failed", "error"}
    assert_rows(check_suite_from_rules(spark, odd_tables), expected)


def test_profile_distinguishes_null_from_nan_and_treats_signed_zeros_as_equal(spark):
    rows = zip([0.0, -0.0, NAN, NAN, INF, None], ["a", "A", "a ", "", "a", None])
    df = create_local_df(spark, rows, "x double, text string")
    assert_rows(
        profile_columns(df), [("x", 1, 2, 3, 0.0, INF), ("text", 1, 0, 4, None, None)]
    )
    assert_rows(
        profile_columns(df.limit(0)),
        [(name, 0, 0, 0, None, None) for name in df.columns],
    )


def test_volume_is_flagged_only_below_half_or_above_twice_baseline(spark):
    daily_counts = [4, 2, 4, 9, 4, 0]
    rows = [
        (datetime(2024, 1, day),)
        for day, n in enumerate(daily_counts, start=1)
        for _ in range(n)
    ]
    df = create_local_df(
        spark, [*rows, (None,), (datetime(2023, 12, 31),)], "at timestamp_ntz"
    )
    report_df = check_daily_volume(
        df, "at", date(2024, 1, 1), date(2024, 1, 7), baseline_days=1
    )
    statuses = [row.status for row in report_df.orderBy("date").collect()]
    assert statuses == ["ok", "ok", "ok", "high", "low", "missing"]
