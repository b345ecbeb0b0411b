"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.sources.stored import discard, stored


def _to_smallest(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hangs each node's larger (or smaller) neighbours below its smallest one.

    The smallest neighbour comes from a pre-aggregated grouping and a join, so
    a node with very many neighbours is never gathered in one task."""
    near = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("root"))
    if smaller:
        hung = near.join(least, "a")
        moved = hung.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()
    least = least.withColumn("root", F.least("a", "root"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Alternates two steps that keep connectivity and shrink every component to
    a star around its smallest node. A link of a node with itself adds nothing."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == before:
            break
        before = seen
        shrunk = stored(_to_smallest(_to_smallest(edges, False), True), "edges")
        discard(edges)
        edges = shrunk
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
