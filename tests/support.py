"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakerefine.catalog import QUERIES
from lakerefine.sources.literal import create_local_df
from lakerefine.trips.data import DAMAGED_TRIPS, RAW_TRIPS, TRIP_SCHEMA, TRIP_UPDATES

NAN, INF = float("nan"), float("inf")
MORNING_PICKUP = datetime(2024, 1, 15, 10)


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the tables of {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_local_session(scratch_dir: Path) -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch_dir}")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # This zone's DST gap on 10 March 2024 exposes any time-zone-dependent logic.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable broadcasting, so joins are planned as if both sides were large."""
    thresholds = {
        "spark.lakerefine.broadcastBytes": -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(spark, thresholds)


def trip(vendor=1, pickup=MORNING_PICKUP, minutes=10, total=12.5, **changes) -> dict:
    """Build a valid synthetic trip record with optional column overrides."""
    return {
        **dict.fromkeys(TRIP_SCHEMA.names),
        "VendorID": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (pickup or MORNING_PICKUP)
        + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": total,
        "delivery_date": date(2024, 2, 2),
        **changes,
    }


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_df(spark, [list(row.values()) for row in rows], TRIP_SCHEMA)


def write_trip_tables(data_dir: Path, raw=(), updates=(), damaged=()) -> str:
    """Write the trips and synthetic vendor and zone lookups (IDs 1, 2); return the directory."""
    tables = {
        name: pa.Table.from_pylist(list(rows), to_arrow_schema(TRIP_SCHEMA))
        for name, rows in (
            (RAW_TRIPS, raw),
            (TRIP_UPDATES, updates),
            (DAMAGED_TRIPS, damaged),
        )
    }
    tables["meter_vendors"] = pa.table(
        {"VendorID": [1, 2], "vendor_name": ["One ", None]}
    )
    zones = {
        "zone_id": [1, 2],
        "zone_name": ["Quay", "Quay"],
        "district": ["North", None],
    }
    for name, table in (tables | {"taxi_zones": pa.table(zones)}).items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def get_reference_sql(query_name: str) -> str | None:
    """Return a catalog query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    module = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{query_name.upper()}_SQL", None)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Floats are compared approximately; NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_tuples(actual), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} != {b}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_rows(actual_table, collect_tuples(expected_table))


def spark_order(value: object) -> tuple:
    """Return a sort key matching Spark's ordering: nulls first, NaN last and equal to itself."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def corrupt_data_files(*directories: Path) -> None:
    """Zero out data files so reads fail, preserving size and mtime so listings are unchanged."""
    for directory in directories:
        for file in list_data_files(directory):
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[str]:
    return [f"{round(v, 4) + 0.0}" if isinstance(v, float) else repr(v) for v in row]
