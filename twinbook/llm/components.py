"""Connected components of a graph that no single machine holds.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire the edges until every node points at the
smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.llm.common import stored


def _step(edges: DataFrame, large: bool) -> DataFrame:
    """Point the larger (or the smaller and own) neighbours of each node at its smallest one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    found = both.where(F.col("b") > F.col("a")) if large else both
    moved = found.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge but is not itself the smallest of its component.

    ``edges`` has two columns of one orderable type; their order, loops and
    repeated edges make no difference.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(F.col("a") > F.col("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_step(_step(edges, large=True), large=False), "edges")
