"""Iterative algorithms on a graph represented as an edge list with ``src`` and ``dst`` columns.

Every iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most one iteration. Joins are salted on hub (high-degree) nodes to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, sum_or_zero
from martwright.operators.skew import HotKeys, salted_join
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize, materialize_with_metrics

# Local moves normally converge in a few iterations; this limit only prevents an infinite loop.
MAX_MOVES = 100


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass, preserving any other columns."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_cols)


@dataclass(frozen=True)
class _Graph:
    """A materialized edge list with its edge count and the hot keys (hubs) of ``src``."""

    edges: DataFrame
    size: int
    hubs: HotKeys

    @classmethod
    def store(cls, edges: DataFrame) -> _Graph:
        materialized, metrics = materialize_with_metrics(
            edges, "edges", rows=count("*")
        )
        return cls(materialized, metrics["rows"], HotKeys.of(materialized, ["src"]))

    def look_up(
        self, rows: DataFrame, column: str, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``values`` on ``column`` = ``node``, salting the hubs."""
        lookup = values.withColumnRenamed("node", column)
        hot_keys = self.hubs.renamed(column)
        return salted_join(
            rows, lookup, [column], how, spread_by=rows.columns, hot=hot_keys
        )

    def relabelled(self, labels: DataFrame) -> DataFrame:
        """Return the edges of an undirected graph with each endpoint replaced by its ``label``."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            labelled = self.look_up(edges, endpoint, labels.select("node", "label"))
            edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
        return edges


def _resolve_group_labels(levels: Sequence[tuple[_Graph, DataFrame]]) -> DataFrame:
    """Resolve each node's label across contraction levels and return its group id and size."""
    *lower_levels, (_, labels) = levels
    for graph, level_labels in reversed(lower_levels):
        parent_labels = labels.select("node", col("label").alias("final"))
        joined = graph.look_up(
            level_labels.select("node", "label"), "label", parent_labels, "left"
        )
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    labels = materialize(labels.select("node", "label"), "groups")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(labels, groups, ["label"], spread_by=["node"]).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``group_id`` (minimum node id) and ``group_size``.

    ``edges`` must contain every edge in both directions. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the node with the smallest hash among itself and
    its neighbours. The graph shrinks by a constant factor per iteration, so even a long chain
    takes only a logarithmic number of iterations.
    """
    graph = _Graph.store(edges.select("src", "dst"))
    levels = []
    while graph.size or not levels:
        src_key, dst_key = (
            struct(
                xxhash64(lit(len(levels)), name).alias("hash"), col(name).alias("node")
            )
            for name in ("src", "dst")
        )
        parents = graph.edges.groupBy("src").agg(
            F.min(least(src_key, dst_key))["node"].alias("label")
        )
        labels = materialize(parents.withColumnRenamed("src", "node"), "merges")
        levels.append((graph, labels))
        graph = _Graph.store(graph.relabelled(labels).where("src <> dst").distinct())
    return _resolve_group_labels(levels)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in a directed graph.

    Each edge must have a positive ``weight``. Scores are initialized uniformly and always sum
    to 1. The teleport probability and the scores of dangling nodes are redistributed evenly.
    """
    graph = _Graph.store(edges.select("src", "dst", "weight"))
    endpoints = graph.edges.select(
        explode(array("src", "dst")).alias("node")
    ).distinct()
    if not graph.size:
        return endpoints.withColumn("score", lit(0.0))
    edges, hubs = graph.edges, graph.hubs
    nodes, metrics = materialize_with_metrics(endpoints, "nodes", rows=count("*"))
    node_count = metrics["rows"]

    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    transitions = graph.look_up(edges, "src", out_weights).select(
        "src", "dst", (damping * col("weight") / col("total")).alias("share")
    )
    # Zero-weight self-loops keep nodes without incoming edges in the join result.
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), lit(0.0)
    )
    # Partition and cache once, so that each iteration shuffles the scores but never the edges.
    transitions = (
        hubs.spread(transitions.union(self_loops), ["dst"])
        .repartition(get_shuffle_partitions(edges.sparkSession), "src", "_salt")
        .sortWithinPartitions("src", "_salt")
        .persist()
    )
    scores = nodes.withColumn("score", lit(1 / node_count))
    try:
        for _ in range(iterations):
            incoming = (
                transitions.join(
                    hubs.repeat(scores.withColumnRenamed("node", "src")),
                    ["src", "_salt"],
                )
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            incoming, metrics = materialize_with_metrics(
                incoming, "scores", flow=F.sum("score")
            )
            base_score = (1 - metrics["flow"]) / node_count
            scores = incoming.withColumn("score", col("score") + base_score)
    finally:
        transitions.unpersist()
    return scores


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each ``node`` with the ``group_id`` and ``group_size`` of its community.

    ``edges`` must contain every edge in both directions, with a positive ``weight``. Uses a
    parallel variant of the Louvain method (Blondel et al., 2008). Nodes move to the neighbouring
    community with the highest modularity gain until an iteration gains less than ``min_gain``.
    Each community is then contracted into one node, and the process repeats until a whole level
    gains less than ``min_gain``. Modularity subtracts the edge weight expected from a community's
    volume, so a hub does not merge all of its neighbours into one community.
    """
    # A zero-weight self-loop makes each node's current community one of its candidates.
    self_loop = struct(col("src").alias("dst"), lit(0).alias("weight"))
    graph = _store_aggregated_edges(
        edges.select("src", inline(array(struct("dst", "weight"), self_loop)))
    )
    levels = []
    while True:
        assignments, gain = _run_local_moves(graph, min_gain)
        levels.append((graph, assignments))
        if gain < min_gain:
            return _resolve_group_labels(levels)
        graph = _store_aggregated_edges(graph.relabelled(assignments))


def _store_aggregated_edges(edges: DataFrame) -> _Graph:
    return _Graph.store(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _run_local_moves(graph: _Graph, min_gain: float) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities to convergence; return labels and total gain."""
    strengths, graph_metrics = materialize_with_metrics(
        graph.edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        ),
        "strengths",
        volume=sum_or_zero("strength"),
    )
    assignments = strengths.withColumn("label", col("node"))
    gain = 0.0
    for _ in range(MAX_MOVES):
        updated = _move_to_best_group(graph, assignments, graph_metrics["volume"])
        assignments, metrics = materialize_with_metrics(
            updated, "circles", gain=sum_or_zero("gain")
        )
        gain += metrics["gain"]
        if metrics["gain"] < min_gain:
            return assignments, gain
    raise RuntimeError(f"the communities have not settled after {MAX_MOVES} moves")


def _move_to_best_group(
    graph: _Graph, assignments: DataFrame, total_volume: float
) -> DataFrame:
    """Return each node's next ``label`` and the modularity ``gain`` if only that node moved.

    A node only moves to a community with a larger volume (ties broken by label), which prevents
    two nodes from swapping communities.
    """
    volumes = assignments.groupBy(col("label").alias("node")).agg(
        F.sum("strength").alias("volume")
    )
    communities = graph.look_up(assignments.select("node", "label"), "label", volumes)
    edges_with_strength = graph.look_up(
        graph.edges, "src", assignments.select("node", "strength")
    )
    is_loop = col("src") == col("dst")
    candidates = (
        graph.look_up(edges_with_strength, "dst", communities)
        .groupBy(col("src").alias("node"), "strength", "label", "volume")
        .agg(
            *alias_columns(
                pull=sum_or_zero("weight", where=~is_loop), is_own=bool_or(is_loop)
            )
        )
    )
    strength = col("strength")
    is_current = col("is_own")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    score = (
        2
        * (col("pull") - strength * (volume_without_node / total_volume))
        / total_volume
    )
    candidate = struct(
        score.alias("merit"), is_current, struct("volume", "label").alias("group")
    )
    should_move = col("best.group") > col("own.group")
    return (
        candidates.groupBy("node", "strength")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("own"),
        )
        .select(
            "node",
            "strength",
            greatest("best.group", "own.group")["label"].alias("label"),
            when(should_move, col("best.merit") - col("own.merit")).alias("gain"),
        )
    )
