"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bourse.llm.tables import kept


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    if large:
        ways = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ways = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    if large:
        linked = ways.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = ways.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links(a, b)``, where component is the smallest node connected to it.

    Each step is written out, so a lost executor costs one step at most. The steps end when every node points
    straight at its root; their number grows with the logarithm of the longest chain.
    """
    edges, before = links.select("a", "b").filter("a != b"), None
    while True:
        edges = kept(_star(_star(edges, True), False), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
