"""Every query with reference SQL matches DuckDB's result on both clean and dirty data."""

import pytest

from lakerefine.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_reference_sql,
    collect_tuples,
)

QUERIES_WITH_SQL = sorted(name for name in QUERIES if get_reference_sql(name))
# Null keys fail the first quality gate, so these queries only run to completion on clean data.
GATED_QUERIES = [
    name for name in QUERIES_WITH_SQL if name.startswith(("gate", "check_before"))
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_data(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), get_reference_sql(name), odd_tables
    )


@pytest.mark.parametrize("name", GATED_QUERIES)
def test_gated_query_matches_sql_on_clean_data(spark, plain_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, plain_tables), get_reference_sql(name), plain_tables
    )


@pytest.mark.parametrize(
    "name", ["revenue_by_day", "revenue_by_vendor", "hourly_trips"]
)
def test_marts_are_sorted_by_key_nulls_first(spark, odd_tables, name):
    expected = connect_duckdb(odd_tables).sql(get_reference_sql(name)).fetchall()
    actual = collect_tuples(QUERIES[name](spark, odd_tables))
    assert [key for key, _ in actual] == [key for key, _ in expected]
