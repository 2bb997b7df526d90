from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerefine.operators.dedupe import dedupe
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import DELIVERY_DATE, FARE, LATEST_FIRST_ORDER, PLAN, TOTAL
from tests.support import INF, NAN, assert_rows, spark_order, trip, trips

KEY_VALUE_STRATEGY = st.sampled_from([None, 1, 2])
ROWS = st.tuples(
    KEY_VALUE_STRATEGY,
    KEY_VALUE_STRATEGY,
    st.sampled_from([None, "", "a", "B", "é", "￿", "🚕"]),
    st.sampled_from([None, NAN, INF, -1.0, 2.5]),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(ROWS, max_size=40))
def test_matches_sort_based_reference(spark, rows):
    expected_by_key = {}
    for row in sorted(rows, key=lambda row: (spark_order(row[3]), spark_order(row[2]))):
        expected_by_key[row[:2]] = row
    df = create_local_df(spark, rows, "a int, b int, note string, amount double")
    assert_rows(dedupe(df, ["a", "b"], prefer=["amount"]), expected_by_key.values())


def test_does_not_mix_values_from_different_rows(spark):
    duplicates_df = trips(
        spark, trip(total=20.0, fare_amount=None), trip(total=12.5, fare_amount=99.0)
    )
    assert_rows(
        dedupe(duplicates_df, PLAN.keys, PLAN.prefer).select(TOTAL, FARE),
        [(20.0, None)],
    )


def test_prefers_later_delivery_over_higher_total(spark):
    later_date = date(2024, 4, 3)
    duplicates_df = trips(
        spark, trip(total=50.0), trip(total=None, delivery_date=later_date)
    )
    assert_rows(
        dedupe(duplicates_df, PLAN.keys, LATEST_FIRST_ORDER).select(
            TOTAL, DELIVERY_DATE
        ),
        [(None, later_date)],
    )


def test_unselected_columns_still_break_ties(spark):
    df = create_local_df(
        spark, [(1, 1, 9, 9), (1, 2, 3, 0)], "id int, x int, y int, z int"
    )
    assert_rows(dedupe(df, ["id"], values=["y"]), [(1, 3)])


def test_measures_aggregate_all_rows_per_key(spark):
    df = create_local_df(spark, [(1, 1), (1, 2), (1, 2)], "id int, x int")
    assert_rows(dedupe(df, ["id"], measures={"sum": F.sum("x")}), [(1, 2, 5)])


def test_deduplicates_rows_with_only_key_columns(spark):
    df = create_local_df(spark, [(1,), (1,), (None,), (None,)], "id int")
    assert_rows(dedupe(df, ["id"]), [(1,), (None,)])


def test_supports_map_columns_and_special_characters_in_column_names(spark):
    df = spark.sql(
        "FROM VALUES (1, 1, map('a', 1)), (1, 2, map('b', 2)) AS t(`the id`, `x.y`, tags)"
    )
    assert [tuple(row) for row in dedupe(df, ["the id"]).collect()] == [
        (1, 2, {"b": 2})
    ]
