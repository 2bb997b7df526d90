"""Transitively group near-duplicate records whose start and end times are within a tolerance.

Start and end times are the axes of a grid whose cell width equals the tolerance. Records in the
same cell always match, and other records can match only if their cells are adjacent. The graph
therefore has one node per cell and at most four outgoing edges per node, regardless of record
density, and no pairwise record comparison is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.calendar import wall_clock_micros
from lakerefine.functions.columns import quote_identifiers, all_not_null
from lakerefine.operators.components import EDGES_PER_TASK, grid_components
from lakerefine.operators.joins import GroupFacts
from lakerefine.sources.scratch import materialize

_TILE_SIDE = 1024
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def group_near_duplicates(
    df: DataFrame,
    blocking_keys: Sequence[str],
    start_col: str,
    end_col: str,
    tolerance_seconds: int = 2,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each distinct record that belongs to a group of two or more near-duplicates.

    A record is a combination of ``blocking_keys``, ``start_col`` and ``end_col`` with no nulls. Two
    records match if their blocking keys are equal and both times are within the tolerance.
    ``group_start`` and ``group_end`` are the times of the group's earliest record, and
    ``group_size`` is its record count.
    """
    record_cols = [*blocking_keys, start_col, end_col]
    cell_keys = [*blocking_keys, "i", "j"]
    records_df = (
        df.select(quote_identifiers(record_cols))
        .filter(all_not_null(record_cols))
        .distinct()
    )
    candidates_df = materialize(
        _drop_isolated_points(
            _assign_grid_cells(records_df, start_col, end_col, tolerance_seconds),
            blocking_keys,
        )
    )

    roots_df = grid_components(
        _find_cell_edges(candidates_df, blocking_keys), blocking_keys, edges_per_task
    )
    cells_df = materialize(
        candidates_df.groupBy(quote_identifiers(cell_keys))
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*quote_identifiers([start_col, end_col]))).alias("first"),
        )
        .join(roots_df, cell_keys, "left")
        .withColumns(
            {"root_i": F.coalesce("root_i", "i"), "root_j": F.coalesce("root_j", "j")}
        )
    )
    group_keys = [*blocking_keys, "root_i", "root_j"]
    groups_df = (
        cells_df.groupBy(quote_identifiers(group_keys))
        .agg(F.min("first").alias("group_first"), F.sum("records").alias("group_size"))
        .filter("group_size > 1")
    )
    grouped_cells_df = GroupFacts.of(groups_df, group_keys, "group_size").attach(
        cells_df
    )
    return candidates_df.join(grouped_cells_df, cell_keys).select(
        *quote_identifiers(record_cols),
        F.col("group_first")[start_col].alias("group_start"),
        F.col("group_first")[end_col].alias("group_end"),
        "group_size",
    )


def _assign_grid_cells(
    df: DataFrame, start_col: str, end_col: str, cell_seconds: int
) -> DataFrame:
    """Add each row's cell (``i``, ``j``) and its offsets (``x``, ``y``) within that cell."""
    cell_width = F.lit(cell_seconds * 1_000_000)
    columns = {}
    for time_col, index_col, offset_col in ((start_col, "i", "x"), (end_col, "j", "y")):
        micros = wall_clock_micros(time_col)
        columns[offset_col] = F.pmod(micros, cell_width)
        columns[index_col] = F.call_function(
            "div", micros - columns[offset_col], cell_width
        )
    return df.withColumns(columns)


def _drop_isolated_points(
    points_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Drop records with no neighbour in the same or an adjacent cell, typically almost all records.

    The neighbour search runs per tile, so records on a tile boundary are always kept.
    """
    row = F.pmod("i", F.lit(_TILE_SIDE))
    column = F.pmod("j", F.lit(_TILE_SIDE))
    tile_window = Window.partitionBy(
        F.col("i") - row, F.col("j") - column, *quote_identifiers(blocking_keys)
    )
    position_window = tile_window.orderBy(row * _TILE_SIDE + column)
    neighbourhood_count = sum(
        F.count("*").over(position_window.rangeBetween(offset - 1, offset + 1))
        for offset in (-_TILE_SIDE, 0, _TILE_SIDE)
    )
    on_boundary = row.isin(0, _TILE_SIDE - 1) | column.isin(0, _TILE_SIDE - 1)
    flagged_df = points_df.withColumn(
        "_has_company", on_boundary | (neighbourhood_count > 1)
    )
    return flagged_df.filter("_has_company").drop("_has_company")


def _find_cell_edges(points_df: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return an edge for each pair of adjacent cells that contains a matching pair of records.

    A record in the next cell along an axis is within the tolerance if and only if its offset is no
    greater. Two cells are therefore connected if some destination record is at or below some source
    record on both axes, which is checked by a sweep along ``x`` with a running minimum. The sweep
    has at most one row per cell and microsecond of ``x``.
    """
    y_ranges_df = points_df.groupBy(
        *quote_identifiers(blocking_keys), "i", "j", "x"
    ).agg(F.min("y").alias("low"), F.max("y").alias("high"))
    endpoints = [
        _side_of_pair(di, dj, is_dst)
        for di, dj in _FORWARD_NEIGHBOURS
        for is_dst in (False, True)
    ]
    edge_keys = ["i", "j", "to_i", "to_j", *quote_identifiers(blocking_keys)]
    min_dst_y = F.min(F.when(F.col("far"), F.col("y"))).over(
        Window.partitionBy(edge_keys).orderBy("x")
    )
    return (
        y_ranges_df.select(
            *quote_identifiers(blocking_keys), F.inline(F.array(*endpoints))
        )
        .withColumn("linked", ~F.col("far") & (min_dst_y <= F.col("y")))
        .filter("linked")
        .select(edge_keys)
        .distinct()
    )


def _side_of_pair(di: int, dj: int, is_dst: bool) -> Column:
    """Build a y-range's sweep entry as the source or destination of an edge spanning (di, dj)."""
    i, j = (f"i - {di}", f"j - {dj}") if is_dst else ("i", "j")
    src_y, dst_y = {1: ("high", "low"), 0: ("0L", "0L"), -1: ("-low", "-high")}[dj]
    return F.expr(
        f"struct({i} AS i, {j} AS j, {i} + {di} AS to_i, {j} + {dj} AS to_j,"
        f" {is_dst} AS far, x * {di} AS x, {dst_y if is_dst else src_y} AS y)"
    )
