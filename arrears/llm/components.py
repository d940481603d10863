"""Connected components of a graph held as a table of edges.

Each round moves every node's larger neighbours, and then its smaller ones, to
the smallest node among them (the large-star and small-star steps of Kiveris et
al.). The edges never grow in number and end as one star per component around
its smallest node. Rounds are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.staging import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Edges (a, b) with a > b; each node's larger (or smaller) neighbours get its smallest neighbour instead of it."""
    if large:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.where("v > u") if large else near.union(near.select("u", "u"))
    return moved.join(least, "u").where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long) but the smallest of each component."""
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-edges")
    state = None
    while True:
        edges = staged(_star(_star(edges, True), False), "component-edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
