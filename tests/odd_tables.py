"""Copies of the test tables with injected edge cases: nulls, NaN, infinity and one hot key."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lakerefine.trips.data import (
    DAMAGED_TRIPS,
    DELIVERY_DATE,
    TRIP_KEY,
    LEGACY_TRIPS,
    RAW_TRIPS,
    KEY_REPAIRS,
    TRIP_UPDATES,
    WIDENED_TRIPS,
)
from tests.support import INF, NAN, trip

_NON_NULL_COLUMN_BY_TABLE = {
    **dict.fromkeys(
        (
            RAW_TRIPS,
            TRIP_UPDATES,
            DAMAGED_TRIPS,
            LEGACY_TRIPS,
            WIDENED_TRIPS,
            KEY_REPAIRS,
        ),
        DELIVERY_DATE,
    ),
    "taxi_zones": "zone_id",
    "meter_vendors": "VendorID",
    "quality_rules": "rule_id",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name, non_null_column in _NON_NULL_COLUMN_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if non_null_column == DELIVERY_DATE and name != KEY_REPAIRS:
            table = _with_edge_case_trips(table, rng)
        for column in table.column_names:
            if column != non_null_column:
                table = _replace(table, column, rng.random(len(table)) < 0.02, None)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _with_edge_case_trips(trips: pa.Table, rng: np.random.Generator) -> pa.Table:
    hot_key_mask = rng.random(len(trips)) < 1 / 3
    for column in TRIP_KEY:
        trips = _replace(trips, column, hot_key_mask, trip()[column])
    for column, fraction in (
        ("trip_distance", 0.01),
        ("fare_amount", 0.01),
        ("total_amount", 0.001),
    ):
        for value in (NAN, INF, -0.0):
            trips = _replace(trips, column, rng.random(len(trips)) < fraction, value)
    return pa.concat_tables([trips, trips.filter(rng.random(len(trips)) < 0.05)])


def _replace(table: pa.Table, column: str, mask: np.ndarray, value: object) -> pa.Table:
    new_values = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
    return table.set_column(table.column_names.index(column), column, new_values)
