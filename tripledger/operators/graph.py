"""Iterative algorithms on weighted, directed graphs with ``source`` and ``target`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripledger.functions.values import safe_divide
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.reshape import union_by_name
from tripledger.session import get_task_slots
from tripledger.sources.scratch import materialize

# Path cost is encoded as length * _LEG_LIMIT + legs: a single additive value that sorts paths by
# length, then hop count.
_LEG_LIMIT = 1 << 24
_STEPS_PER_CHECKPOINT = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by ``length``, breaking ties by fewest hops (``legs``).

    Edges must be unique, with no self-loops and a positive integer ``length``. Each iteration
    doubles the hops covered: a shortest path of more than n hops has a shortest-path prefix of
    exactly n, so only those paths are extended, and the search ends when there are none.
    """
    num_partitions = get_task_slots(edges.sparkSession)
    best_paths = materialize(
        edges.selectExpr("source", "target", f"length * {_LEG_LIMIT}L + 1 AS cost")
    )
    hops = 1
    while not (
        prefixes := best_paths.filter(f"cost % {_LEG_LIMIT} = {hops}")
    ).isEmpty():
        suffixes = broadcast_if_small(best_paths.toDF("via", "target", "rest"))
        # The join fans out, so repartition to keep its small input from coalescing into one task.
        extended_paths = (
            prefixes.toDF("source", "via", "cost")
            .repartition(num_partitions, "source")
            .join(suffixes, "via")
            .filter("source <> target")
            .selectExpr("source", "target", "cost + rest AS cost")
        )
        paths_by_pair = best_paths.union(extended_paths).groupBy("source", "target")
        best_paths = materialize(paths_by_pair.agg(F.min("cost").alias("cost")))
        hops *= 2
    return best_paths.selectExpr(
        "source",
        "target",
        f"cost div {_LEG_LIMIT} AS length",
        f"int(cost % {_LEG_LIMIT}) AS legs",
    )


def random_walk_shares(edges: DataFrame, num_steps: int) -> DataFrame:
    """Compute the node distribution after a random walk weighted by edge ``weight``.

    Returns each ``node`` with its ``outflow``, ``start_share`` (its fraction of total outflow) and
    ``end_share``. Nodes with no outgoing edges are absorbing states.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        [
            edges.selectExpr("source AS node", "weight"),
            edges.selectExpr("target AS node"),
        ]
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(expr("coalesce(sum(weight), 0) AS outflow"))
        .withColumn(
            "start_share", safe_divide("outflow", edges.agg(F.sum("weight")).scalar())
        )
    )
    probability = safe_divide(
        "weight", F.sum("weight").over(Window.partitionBy("source"))
    )
    normalized_edges = edges.select("source", "target", probability).toDF(
        "node", "target", "chance"
    )
    self_loops = nodes.filter("outflow = 0").selectExpr(
        "node", "node AS target", "1D AS chance"
    )
    transitions = broadcast_if_small(materialize(normalized_edges.union(self_loops)))

    shares = nodes.selectExpr("node", "start_share AS end_share")
    for step in range(num_steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            shares = materialize(shares)
        inflows = shares.join(transitions, "node").groupBy(expr("target AS node"))
        shares = inflows.agg(expr("sum(end_share * chance) AS end_share"))
    return nodes.join(shares, "node", "left").fillna({"end_share": 0.0})
