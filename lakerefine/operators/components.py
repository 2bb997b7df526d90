"""Connected components of a graph whose edges join adjacent grid cells.

The grid is partitioned into square tiles, and each task labels the components within its tiles.
Only components that cross a tile boundary produce edges for the next pass, which resolves them
recursively on larger tiles. A path of any length therefore converges in a few passes, and each task
processes only the edges in its own tiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers
from lakerefine.sources.scratch import materialize

EDGES_PER_TASK = 100_000
TILE_GROWTH = 256


def grid_components(
    edges_df: DataFrame,
    grid_keys: Sequence[str],
    edges_per_task: int = EDGES_PER_TASK,
    tile_side: int = TILE_GROWTH,
) -> DataFrame:
    """Label each connected cell with its component's minimum cell, as ``root_i`` and ``root_j``.

    An edge connects (``i``, ``j``) to (``to_i``, ``to_j``). The ``grid_keys`` columns identify
    independent grids and must not be null.
    """
    edges_df = materialize(edges_df)
    num_tasks = max(1, math.ceil(edges_df.count() / edges_per_task))
    tile_hash = F.xxhash64(
        *quote_identifiers(grid_keys),
        F.expr(f"i DIV {tile_side}"),
        F.expr(f"j DIV {tile_side}"),
    )
    labels_df = _label_components_per_task(
        edges_df.withColumn("_task", F.pmod(tile_hash, F.lit(num_tasks))),
        list(grid_keys),
    )
    if num_tasks == 1:
        return labels_df

    # A boundary cell can be labelled by several tasks, so its roots must be merged.
    roots = F.array_sort(F.collect_set(F.struct("root_i", "root_j"))).alias("roots")
    cells_df = materialize(
        labels_df.groupBy(*quote_identifiers(grid_keys), "i", "j").agg(roots)
    )
    min_root = F.col("roots")[0]
    boundary_edges_df = (
        cells_df.select(
            *quote_identifiers(grid_keys),
            min_root.alias("least"),
            F.explode("roots").alias("other"),
        )
        .where("least != other")
        .select(*quote_identifiers(grid_keys), "least.*", "other.*")
        .toDF(*grid_keys, "i", "j", "to_i", "to_j")
        .distinct()
    )
    merged_df = grid_components(
        boundary_edges_df, grid_keys, edges_per_task, tile_side * TILE_GROWTH
    )
    return (
        cells_df.select(
            *quote_identifiers(grid_keys),
            "i",
            "j",
            min_root.root_i.alias("a"),
            min_root.root_j.alias("b"),
        )
        .join(
            merged_df.withColumnsRenamed({"i": "a", "j": "b"}),
            [*grid_keys, "a", "b"],
            "left",
        )
        .withColumns(
            {"root_i": F.coalesce("root_i", "a"), "root_j": F.coalesce("root_j", "b")}
        )
        .drop("a", "b")
    )


def _label_components_per_task(edges_df: DataFrame, grid_keys: list[str]) -> DataFrame:
    cell_keys = [*grid_keys, "i", "j"]

    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        dst_pdf = edges_pdf[[*grid_keys, "to_i", "to_j"]].set_axis(cell_keys, axis=1)
        by_cell = pd.concat([edges_pdf[cell_keys], dst_pdf], ignore_index=True).groupby(
            cell_keys, sort=True
        )
        src, dst = by_cell.ngroup().to_numpy().reshape(2, -1)
        root = np.arange(by_cell.ngroups)
        while (root[src] != root[dst]).any():
            src_root, dst_root = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while (root != root[root]).any():
                root = root[root]
        cells_pdf = by_cell.size().index.to_frame(index=False)
        return cells_pdf.assign(
            root_i=cells_pdf["i"].to_numpy()[root],
            root_j=cells_pdf["j"].to_numpy()[root],
        )

    schema = edges_df.selectExpr(
        *quote_identifiers(cell_keys), "i AS root_i", "j AS root_j"
    ).schema
    return edges_df.groupBy("_task").applyInPandas(label_components, schema)
