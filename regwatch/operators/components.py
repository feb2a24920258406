"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the edges (``a``, ``b``).

    First, each node keeps one edge, to its smallest neighbour, and its other smaller
    neighbours are joined to that one instead; in a group of many members these edges
    coincide. Then every round gives each node the smallest root among its neighbours
    and that root's own root, until nothing changes. Rounds end in a checkpoint, so lineage
    stays short and a lost executor costs one round.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    fewer = least.withColumnRenamed("least", "b").union(moved)
    both = fewer.union(fewer.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        step = lower.join(above, "root", "left").select("node", "old", F.least("root", "top").alias("root")).checkpoint()
        roots = step.select("node", "root")
        if step.where("root < old").isEmpty():
            return roots
