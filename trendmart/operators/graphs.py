"""Join-based iterative graph algorithms. Each iteration is materialized, so losing an executor costs only one step."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, stack

from trendmart.operators.joins import find_hot_keys, lookup_join, salted_join
from trendmart.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Edges ``a``-``b`` are undirected.

    In addition to label propagation, each iteration applies tree hooking and shortcutting
    (FastSV; Zhang, Azad and Hu, 2020), so long chains converge in a logarithmic number of iterations.
    """
    adjacency = materialize(
        edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
    )
    with_self_loops = (
        nodes.select("node", "node").toDF(*adjacency.columns).union(adjacency)
    )
    labels = materialize(
        with_self_loops.groupBy("node").agg(F.min("neighbour").alias("component"))
    )
    hot_keys = find_hot_keys(adjacency, "neighbour")
    while True:
        grandparents = lookup_join(
            labels, labels.toDF("component", "next"), "component"
        )
        messages = salted_join(
            adjacency,
            grandparents.select(col("node").alias("neighbour"), "next"),
            "neighbour",
            hot=hot_keys,
        )
        # Each node proposes the smallest label it has seen as a candidate for itself and for its parent.
        candidates = grandparents.join(
            messages.groupBy("node").agg(F.min("next").alias("heard")), "node", "left"
        ).select(
            least("next", "heard").alias("offer"),
            stack(lit(2), "node", "component", "component", lit(None)).alias(
                "receiver", "old"
            ),
        )
        updates = materialize(
            candidates.groupBy("receiver").agg(
                F.min("offer").alias("new"), F.min("old").alias("old")
            )
        )
        labels = updates.select("receiver", "new").toDF("node", "component")
        if updates.filter(col("new") != col("old")).isEmpty():
            return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with ``source``, ``target`` and ``weight``.

    Runs for ``iterations`` steps. Scores start uniform and sum to 1. A dangling node (no outgoing edges)
    distributes its score evenly across all nodes. ``nodes`` and ``edges`` are read twice.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = lookup_join(edges, out_weights, "source").select(
        "source", "target", col("weight") / col("outgoing")
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result of every iteration.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", lit(0.0))).toDF(
            "node", "target", "share"
        )
    )

    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    hot_keys = find_hot_keys(transitions, "node")
    for _ in range(iterations):
        damped_sum = damping * F.sum(col("score") * col("share"))
        contribs = (
            salted_join(transitions, scores, "node", hot=hot_keys)
            .groupBy("target")
            .agg(damped_sum.alias("received"))
        )
        metrics = Observation()
        contribs = materialize(
            contribs.observe(metrics, F.sum("received").alias("total"))
        )
        # Distribute the remaining probability mass (teleportation and dangling nodes) uniformly.
        base_score = (1 - (metrics.get["total"] or 0)) / num_nodes
        scores = contribs.select(
            col("target").alias("node"), (col("received") + base_score).alias("score")
        )
    return scores
