"""Connected components of a link table, by alternating large and small stars.

A large star links each node's greater neighbours to its smallest one; a small star does so with
the rest.  Each round keeps the components and about halves their depth, until each is a star around its smallest node.
Each round is a written table, so a lost executor never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` (a > b) with every node's greater neighbours linked to its smallest neighbour or itself."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` (a > b) with every node and its smaller neighbours linked to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def stars(links: DataFrame, path: str) -> DataFrame:
    """``a, b``: each linked node and the smallest node of its component; ``path`` is a new folder for the rounds' tables.

    ``links`` has comparable columns ``a, b`` without nulls, in any order, repeats allowed.
    """
    spark = links.sparkSession
    now = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, number = None, 0
    while True:
        now.write.parquet(f"{path}/{number}")
        now = spark.read.parquet(f"{path}/{number}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before, number = state, number + 1
        now = _small_star(_large_star(now))


def smallest_reachable(links: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """``nodes`` (``node, label``) with the smallest label within each component; a node without links keeps its own."""
    members = stars(links, path).select(F.col("a").alias("node"), F.col("b").alias("root"))
    rooted = nodes.join(members, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.drop("label").join(smallest, "root").select("node", "label")
