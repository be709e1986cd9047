"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from tripledger.operators.lookup import salted_left_join
from tripledger.sources.scratch import materialize

# No step adds edges, so up to this limit the broadcast table (two longs per node) is at most 24 MB.
MAX_BROADCAST_EDGES = 1_000_000


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two BIGINT columns. The iteration count is logarithmic even for long chains.
    """
    edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.filter("high <> low").distinct())
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges.toDF("node", "root")
        use_broadcast = edge_count <= MAX_BROADCAST_EDGES
        edges = _small_star(_large_star(edges, use_broadcast), use_broadcast)


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("degree")
    )
    return degrees.selectExpr(
        "sum(down)", "count_if(down > 0 AND degree > 1) = 0"
    ).first()


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", "high", use_broadcast)
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = _with_min_neighbour(edges, "high", "low", use_broadcast)
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _with_min_neighbour(
    edges: DataFrame, end: str, other_end: str, use_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the smallest neighbour of the ``end`` node, or null if none is below it."""
    min_neighbours = (
        edges.toDF("node", "below")
        .groupBy("node")
        .agg(F.min("below"))
        .toDF(end, "lowest")
    )
    if use_broadcast:
        return edges.join(broadcast(min_neighbours), end, "left")
    return salted_left_join(edges, min_neighbours, [end], other_end)
