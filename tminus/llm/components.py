"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tminus.llm.staging import staged


def connected(links: DataFrame, job: str) -> DataFrame:
    """``node`` and the smallest node it is linked with, ``root``, for every node in ``links`` (``a``, ``b``).

    Links are turned towards smaller nodes until all of a component lead straight to its
    smallest one; the number of steps grows with the logarithm of the longest path.  Each step
    takes minima before it shuffles, so a node with many links costs no task more than others.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = staged(links, job), None
    while True:
        # Larger neighbours of each node, then the smaller ones, move to the smallest.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staged(large.distinct(), job)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), job)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
