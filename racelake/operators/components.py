"""Connected components of a graph given as an edge table.

Edges are rewired towards the smallest node they can see, in two alternating
steps, until each component is a star around its smallest node. The number of
rounds grows with the logarithm of the component size, not with the length of
its longest chain, and the edge table never grows. Every step is a
pre-aggregated minimum and a join, so a node with very many edges is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.sources.lake import stored


def _towards_minimum(neighbours: DataFrame) -> DataFrame:
    """(node, other) rows joined with ``low``, the smallest of the node and its others."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("__low"))
    return neighbours.join(lowest, "node").select("node", "other", F.least("node", "__low").alias("low"))


def _round(edges: DataFrame) -> DataFrame:
    """One rewiring of (node, other) edges with node > other."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    outer = (
        _towards_minimum(both)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )
    inner = _towards_minimum(outer)
    return (
        inner.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        .where(F.col("node") > F.col("other"))
        .distinct()
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """node, component: one row per node that reaches a smaller one, with the smallest it reaches.

    ``a`` and ``b`` name the columns holding the two ends, of one orderable
    type. Links to itself, repeated links and NULL ends are ignored. Nodes
    without a row, linked or not, are the smallest of their component.
    """
    x, y = F.col(a), F.col(b)
    current = stored(edges.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("other")).distinct())
    state = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return current.select("node", F.col("other").alias("component"))
        state = found
        current = stored(_round(current))
