"""Tests for raw file sources, scratch directories and the serving database."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from lakerefine.sources import serving
from lakerefine.sources.literal import create_local_df
from lakerefine.sources.raw import read_raw, split_by_date
from lakerefine.sources.scratch import materialize_with_size, staged, create_scratch_dir
from lakerefine.sources.serving import (
    PublishError,
    ServingDatabase,
    get_scratch_database,
)
from lakerefine.trips.data import TRIP_SCHEMA, VENDOR
from tests.support import INF, NAN, assert_rows, settings, trip, trips


def test_glob_pattern_excludes_incomplete_uploads(spark, tmp_path):
    for vendor, filename in enumerate(["a.parquet", "b.parquet", "c.parquet.tmp"]):
        pq.write_table(trips(spark, trip(vendor)).toArrow(), tmp_path / filename)
    df = read_raw(spark, f"{tmp_path}/*.parquet", schema=TRIP_SCHEMA)
    assert_rows(df.select(VENDOR), [(0,), (1,)])


def test_split_by_date_orders_oldest_first_and_preserves_all_rows(spark):
    earlier_date = date(2024, 2, 2)
    later_date = date(2024, 3, 2)
    df = create_local_df(
        spark, [(later_date,), (None,), (earlier_date,), (later_date,)], "day date"
    )
    row_counts = [
        (day, day_df.count()) for day, day_df in split_by_date(df, "day").items()
    ]
    assert row_counts == [(None, 1), (earlier_date, 1), (later_date, 2)]


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_dir(spark, "lake")).parent == checkpoint_dir
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        raise KeyError
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_materialized_size_uses_actual_string_length(spark):
    _, size_bytes = materialize_with_size(
        spark.range(10).selectExpr("repeat('x', 100000) AS text")
    )
    assert 1_000_000 <= size_bytes <= 1_001_000
    assert materialize_with_size(spark.range(10).filter("false"))[1] == 0


def test_reload_replaces_rows_and_preserves_indexes(spark):
    database = get_scratch_database(spark)
    schema = "day int, revenue double"
    table = f"{database.table_prefix}daily".upper()
    database.reload(create_local_df(spark, [(1, 1.0), (2, 2.0)], schema), "daily")
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(f'CREATE INDEX {table}_DAY ON {table} ("day")')

    rows = [(2, NAN), (3, -INF), (None, None), (4, 0.1)]
    database.reload(create_local_df(spark, rows, schema), "daily")

    assert_rows(database.read(spark, "daily"), rows)
    indexes = connection.getMetaData().getIndexInfo(None, None, table, False, True)
    assert indexes.next() and indexes.getString("INDEX_NAME") == f"{table}_DAY"
    connection.close()


def test_reload_detects_and_replaces_rows_duplicated_by_task_retry(spark, monkeypatch):
    database = get_scratch_database(spark)
    original_jdbc = DataFrameWriter.jdbc
    pending_faults = ["once"]

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if pending_faults:
            pending_faults.pop()
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    database.reload(spark.range(2), "ids")
    assert_rows(database.read(spark, "ids"), [(0,), (1,)])
    pending_faults.extend(["every time"] * 10)
    with pytest.raises(PublishError, match="does not hold the 2 rows"):
        database.reload(spark.range(2), "ids")


def test_source_query_failure_leaves_serving_table_unchanged(spark):
    database = get_scratch_database(spark)
    database.reload(spark.range(1), "ids")
    with pytest.raises(Exception, match="disk full"):
        database.reload(
            spark.range(2).filter("raise_error('disk full') IS NULL"), "ids"
        )
    assert_rows(database.read(spark, "ids"), [(0,)])


def test_connection_settings_load_from_session_and_repr_hides_password(spark):
    assert ServingDatabase.from_session(spark) is None
    # The URL and password are dummy test values.
    url = "jdbc:postgresql://db.invalid/marts"
    password = "made-up-password"
    prefix = serving.SETTINGS_PREFIX
    with settings(spark, {f"{prefix}url": url, f"{prefix}password": password}):
        database = ServingDatabase.from_session(spark)
    assert (database.url, database.properties) == (url, {"password": password})
    assert password not in repr(database)


def test_embedded_database_is_unavailable_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(serving, "runs_in_one_process", lambda _: False)
    assert get_scratch_database(spark) is None
    with pytest.raises(RuntimeError, match="executors can reach"):
        get_scratch_database(spark, required=True)
