"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_lowest(edges: DataFrame, near: DataFrame, further: bool) -> DataFrame:
    """Tie each node's neighbours to the lowest node among them and the node itself.

    ``edges`` run from high to low. ``near`` has the neighbours looked at;
    with ``further``, only those above the node move.
    """
    lowest = near.groupBy("high").agg(F.min("low").alias("lowest"))
    lowest = lowest.select("high", F.least("high", "lowest").alias("lowest"))
    moved = near.join(lowest, "high")
    if further:
        moved = moved.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = (moved.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .union(lowest.select("high", F.col("lowest").alias("low"))))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing moves: tie all larger neighbours of a
    node to the smallest one, then all smaller ones. The number of steps
    grows with the logarithm of the graph's size, a node's neighbours are
    never gathered in one row, and only a checksum reaches the driver. Edges
    with a null end are ignored; nodes without edges are not returned.
    """
    state = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        both = state.union(state.select("low", "high"))
        state = _hang_on_lowest(state, both, further=True)
        state = _hang_on_lowest(state, state, further=False).checkpoint()
        now = state.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                state.select("low", "low").distinct())
        seen = now
