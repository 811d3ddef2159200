"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``), the component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are. Each
    step is one aggregation and one join, the number of edges never grows, and
    the number of steps grows with the logarithm of the longest chain. Every
    round is cut with a checkpoint, so lost executors cost one round.
    """
    checkpoint_root(edges.sparkSession)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Links point from the larger node a to the smaller node b.
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = smaller.union(roots).distinct().checkpoint()
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
