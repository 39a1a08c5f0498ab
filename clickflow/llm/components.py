"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable from it, for every node of `links` (`a`, `b`) but the smallest ones.

    Each round hangs every node's larger neighbours, and then its smaller ones, under its
    smallest neighbour, until each component is a star. Rounds grow with the logarithm of the
    longest chain. Only minima are gathered per node, so a node with very many links is no
    burden. Links of a node to itself and repeated links are ignored.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(), "links")
    while True:
        parents = edges.groupBy("child").agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
        chained = edges.select(F.col("parent").alias("child")).join(edges.select("child"), "child", "left_semi")
        if parents.where("low <> high").isEmpty() and chained.isEmpty():
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("near")).union(edges.select("parent", "child"))
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = both.where("near > node").join(lowest, "node").select(F.col("near").alias("child"), F.col("root").alias("parent"))
        large = written(large.where("child <> parent").distinct(), "links")
        lowest = large.groupBy("child").agg(F.min("parent").alias("root"))
        small = large.join(lowest, "child").select(F.explode(F.array(F.struct("parent", "root"), F.struct(F.col("child").alias("parent"), "root"))).alias("x"))
        edges = written(small.select(F.col("x.parent").alias("child"), F.col("x.root").alias("parent")).where("child <> parent").distinct(), "links")
