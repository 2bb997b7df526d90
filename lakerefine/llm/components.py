"""Connected components of a graph with 64-bit node ids, using randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakerefine.operators.joins import GroupFacts
from lakerefine.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Assign each ``node`` of the edges (``a``, ``b``) a ``label``: its component's representative.

    Each node is mapped to whichever of itself and its neighbours comes first in a random order.
    This shrinks every component by a constant factor, whether it is a chain or a star, and repeats
    until the remaining edges fit in one task.
    """
    observation = Observation()
    edges_df = materialize(edges_df.observe(observation, F.count("*").alias("links")))
    if observation.get["links"] <= edges_per_task:
        return edges_df.coalesce(1).mapInArrow(
            _label_components, "node long, label long"
        )

    adjacency_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, other)"
    )
    node_key, neighbour_key = (
        F.struct(F.xxhash64(F.lit(depth), x), F.col(x).alias("id"))
        for x in adjacency_df.columns
    )
    node_mapping = adjacency_df.groupBy("node").agg(
        F.min(F.least(node_key, neighbour_key))["id"].alias("target"),
        F.count("*").alias("degree"),
    )
    node_mapping = GroupFacts.of(node_mapping, ["node"], "degree")
    for _ in ("a", "b"):
        edges_df = node_mapping.attach(edges_df.toDF("node", "b")).select("b", "target")
    contracted_df = edges_df.filter("b != target").select(
        F.least(*edges_df), F.greatest(*edges_df)
    )
    labels_df = connected_components(
        contracted_df.toDF("a", "b").distinct(), edges_per_task, depth + 1
    )

    targets_df = (
        node_mapping.facts.groupBy("target")
        .count()
        .join(labels_df.toDF("target", "label"), "target")
    )
    labelled_df = GroupFacts.of(targets_df, ["target"], "count").attach(
        node_mapping.facts, "left"
    )
    return labelled_df.select("node", F.coalesce("label", "target").alias("label"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of in-memory edges and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return nodes, nodes[root]


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, labels = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "label": labels})
