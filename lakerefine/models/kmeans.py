"""Deterministic k-means, independent of row order and partitioning.

MLlib's initialisation depends on the partitioning and may leave a cluster empty. Here only the k
centres are collected to the driver, and fixed-point arithmetic makes the sums order-independent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.sources.scratch import materialize

Vector = list[float]

_FIXED_POINT_SCALE = 10**9


def cluster_share_vectors(
    df: DataFrame,
    vector_column: str,
    weight_column: str,
    k: int,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Cluster vectors of proportions (0 to 1), adding ``cluster_id`` and ``centre_distance``.

    Produces k non-empty clusters, or one per distinct vector if there are fewer than k. Centres are
    unweighted means, updated until none moves more than ``tolerance``. ``weight_column`` only
    affects seeding, where it favours well-observed points over noisy ones.
    """
    df = materialize(df)
    centres: list[Vector] = []
    while centres := _seed_centres(df, vector_column, weight_column, centres, k):
        assigned_df = _assign_clusters(df, vector_column, centres)
        means = _cluster_means(assigned_df, vector_column, len(centres[0]))
        if (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= tolerance
        ):
            return assigned_df
        centres = means
    return _assign_clusters(df, vector_column, [[0.0]])


def _seed_centres(
    df: DataFrame, vector_column: str, weight_column: str, centres: list[Vector], k: int
) -> list[Vector]:
    """Extend ``centres`` up to k, greedily adding the point of largest weighted squared error."""
    while len(centres) < k:
        if centres:
            candidates_df = _assign_clusters(df, vector_column, centres).filter(
                "centre_distance > 0"
            )
            priority = F.col(weight_column) * F.pow("centre_distance", 2)
        else:
            candidates_df, priority = df, F.col(weight_column)
        seed = (
            candidates_df.orderBy(priority.desc(), vector_column)
            .select(vector_column)
            .first()
        )
        if seed is None:
            break
        centres = [*centres, seed[0]]
    return centres


def _assign_clusters(
    df: DataFrame, vector_column: str, centres: list[Vector]
) -> DataFrame:
    centres_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centre)})" for centre in centres
    )
    distances = F.transform(
        F.expr(f"array({centres_sql})"),
        lambda centre: F.sqrt(
            F.aggregate(
                F.zip_with(vector_column, centre, lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, x: acc + x,
            )
        ),
    )
    min_distance = F.array_min("_distances")
    return (
        df.withColumn("_distances", distances)
        .withColumn(
            "cluster_id", (F.array_position("_distances", min_distance) - 1).cast("int")
        )
        .withColumn("centre_distance", min_distance)
        .drop("_distances")
    )


def _cluster_means(
    assigned_df: DataFrame, vector_column: str, dimensions: int
) -> list[Vector]:
    """Return the mean of each non-empty cluster, preserving constant coordinates exactly."""
    scaled_sum = F.sum(F.rint(F.col("share") * _FIXED_POINT_SCALE).cast("long"))
    mean = F.when(F.min("share") == F.max("share"), F.min("share")).otherwise(
        scaled_sum / F.count("*") / _FIXED_POINT_SCALE
    )
    coordinates = (
        assigned_df.select(
            "cluster_id", F.posexplode(vector_column).alias("axis", "share")
        )
        .groupBy("cluster_id", "axis")
        .agg(mean.alias("mean"))
        .collect()
    )
    values = [row.mean for row in sorted(coordinates)]
    return [
        values[start : start + dimensions]
        for start in range(0, len(values), dimensions)
    ]
