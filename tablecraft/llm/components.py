"""Connected components of links, kept in Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import in_few_files, saved


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b); component is the smallest id reachable.

    Alternating star contraction: each round hangs all neighbours of a node on the
    smallest one, first the larger neighbours, then the smaller ones, until every
    node hangs on a root. The number of rounds grows with the logarithm of the longest
    path, and links never multiply.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        # larger neighbours of a node get its smallest neighbour, or the node itself
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # a node and its smaller neighbours get the smallest of them
        roots = large.groupBy("a").agg(F.min("b").alias("least"))
        hung = large.join(roots, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(in_few_files(hung.union(roots.select("a", F.col("least").alias("b"))).distinct()), "links")
        # done when no node hangs on two others or on one that hangs itself
        places = edges.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("b", F.lit(0), F.lit(1)))
        if places.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1").isEmpty():
            found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return found.union(edges.select("b", "b").distinct())
