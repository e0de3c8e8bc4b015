"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; ``links`` is (a, b), a root is the smallest node.

    Each round hangs the larger neighbours of every node on its smallest one,
    then its smaller neighbours, until every node hangs on a root. Rounds grow
    with the logarithm of the longest path, and no group is gathered in a task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(down.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        # Done when every node hangs on one other, and that one on none.
        ends = edges.select(F.col("a").alias("node"), F.lit(2).alias("weight")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(1).alias("weight")).distinct())
        if ends.groupBy("node").agg(F.sum("weight").alias("weight")).where("weight > 2").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
