"""Graph algorithms using iterative joins. Each step is checkpointed, and ``lookup`` handles high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup, repeated_lookup
from tillroll.runtime import MeasuredFrame, checkpoint, checkpoint_and_measure


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in undirected ``input_edges`` (``a``, ``b``) to ``root``, its component's minimum node.

    Roots themselves are omitted. Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which never add edges and roughly halve a chain per iteration.
    """
    edges = checkpoint(
        input_edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower"))
        .distinct()
    )
    while True:
        large_star_result = _large_star(edges)
        small_star_result = _small_star(large_star_result.frame)
        edges = small_star_result.frame
        if not (large_star_result.totals["moved"] or small_star_result.totals["moved"]):
            return edges.select("node", F.col("lower").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> MeasuredFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "lower"), ["lower"]
    )
    updated_edges = joined.select(
        "node",
        F.coalesce("least", "lower").alias("lower"),
        F.col("least").isNotNull().alias("moved"),
    )
    return checkpoint_and_measure(updated_edges, moved=F.bool_or("moved"))


def _small_star(edges: DataFrame) -> MeasuredFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    changed = F.col("lower") != F.col("least")
    updated_edges = (
        lookup(edges, _min_neighbours(edges), ["node"], "inner")
        .select(
            F.when(changed, F.col("lower")).otherwise(F.col("node")).alias("node"),
            "least",
            changed.alias("moved"),
        )
        .groupBy("node", F.col("least").alias("lower"))
        .agg(F.bool_or("moved").alias("moved"))
    )
    return checkpoint_and_measure(updated_edges, moved=F.bool_or("moved"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node`` over ``edges`` (``source``, ``target``, ``weight``).

    Dangling nodes distribute their score uniformly. Scores sum to 1, so any mass not propagated along an edge is
    redistributed uniformly. Each iteration therefore needs one join and one global sum, but no scan of the nodes.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    all_nodes = checkpoint_and_measure(nodes)
    node_count = max(all_nodes.rows, 1)
    edges = checkpoint(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = checkpoint(
        lookup(edges, out_weights, ["source"], "inner").select(
            F.col("source").alias("node"),
            "target",
            (F.col("weight") / F.col("outflow")).alias("share"),
        )
    )

    scored_edges = transitions
    score = F.lit(1 / node_count)
    with repeated_lookup(transitions, ["node"], iterations) as join_transitions:
        for _ in range(iterations):
            inflows = (
                scored_edges.groupBy("target")
                .agg(F.sum(score * F.col("share")))
                .toDF("node", "inflow")
            )
            measured_inflows = checkpoint_and_measure(inflows, flow=F.sum("inflow"))
            base_score = (
                1 - damping * (measured_inflows.totals["flow"] or 0.0)
            ) / node_count
            scored_edges, score = join_transitions(
                measured_inflows
            ), base_score + damping * F.zeroifnull("inflow")
    return lookup(all_nodes.frame, measured_inflows, ["node"]).select(
        "node", score.alias("score")
    )
