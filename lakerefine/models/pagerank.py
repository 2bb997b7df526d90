"""Weighted PageRank over origin-destination flows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import all_not_null, quote_identifier
from lakerefine.operators.joins import GroupFacts
from lakerefine.sources.scratch import materialize, materialize_with_size

# Number of iterations between checkpoints, which truncate the query plan.
_CHECKPOINT_INTERVAL = 5
_EDGE_BYTES_PER_TASK = 32 * 2**20


def pagerank(
    flows_df: DataFrame,
    source_column: str,
    target_column: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return the ``score`` of each ``node`` after a fixed number of iterations from uniform scores.

    Each row with a non-null source and target is one unit of flow. A node distributes its score in
    proportion to its outgoing edge weights, or uniformly to all nodes if it is dangling. The input
    is scanned once and aggregated into weighted edges; each iteration is one join and one
    aggregation over those edges.
    """
    edges_df = materialize(
        flows_df.filter(all_not_null([source_column, target_column]))
        .groupBy(
            F.col(quote_identifier(source_column)).alias("node"),
            F.col(quote_identifier(target_column)).alias("to"),
        )
        .agg(F.count("*").alias("flow"))
    )
    endpoints_df = edges_df.select("node", "flow").union(
        edges_df.select("to", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("flow").alias("outflow"), F.count("*").alias("degree")
    )
    nodes = GroupFacts.of(degrees_df, ["node"], "degree")
    n_nodes, n_dangling = nodes.facts.agg(
        F.count("*"), F.count_if(F.col("outflow") == 0)
    ).first()
    if n_nodes == 0:
        return nodes.facts.select("node", F.lit(0.0).alias("score"))

    transitions_df, transition_bytes = materialize_with_size(
        _build_transition_edges(edges_df, nodes, n_nodes, n_dangling)
    )
    transitions_df = transitions_df.coalesce(
        math.ceil(transition_bytes / _EDGE_BYTES_PER_TASK)
    )
    target_keys = [F.col("to").alias("node"), F.col("to_degree").alias("degree")]
    uniform_score = F.max("members") / n_nodes
    incoming_score = F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0))
    new_score = (1 - damping) * uniform_score + damping * incoming_score

    initial_scores_df = transitions_df.groupBy(target_keys).agg(
        uniform_score.alias("score")
    )
    scores = GroupFacts.of(initial_scores_df, ["node"], "degree")
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = GroupFacts.of(scores.facts, ["node"], "degree")
        scores = scores.updated(
            scores.attach(transitions_df, "left")
            .groupBy(target_keys)
            .agg(new_score.alias("score"))
        )
    return scores.facts.filter("node IS NOT NULL").select("node", "score")


def _build_transition_edges(
    edges_df: DataFrame, nodes: GroupFacts, n_nodes: int, n_dangling: int
) -> DataFrame:
    """Return the edges with their transition probabilities in ``share``.

    A virtual node with a null id handles dangling nodes. Every edge into a dangling node is copied
    to it, so its score is always the sum of theirs, and it has an edge to every node. ``members``
    is the number of real nodes that an edge's target represents.
    """
    direct_edges_df = nodes.attach(edges_df).selectExpr(
        "node AS origin", "to AS node", "flow / outflow AS share"
    )
    from_virtual_df = nodes.facts.select(F.lit(None), "node", F.lit(1 / n_nodes))
    transitions_df = nodes.attach(direct_edges_df.union(from_virtual_df))
    to_nodes_df = transitions_df.selectExpr(
        "origin AS node", "share", "node AS to", "degree AS to_degree", "1 AS members"
    )
    to_virtual_df = transitions_df.filter("outflow = 0").select(
        "origin", "share", F.lit(None), F.lit(n_nodes), F.lit(n_dangling)
    )
    return to_nodes_df.union(to_virtual_df)
