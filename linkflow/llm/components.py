"""Connected components of a link table, by alternating star contractions.

Every step replaces links by links to smaller neighbours, so a chain halves
and a component ends as a star around its smallest member.  Steps are joins and
aggregations on the link table alone; no component is ever gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that can be reached.  Links count in both
    directions; links with a null end and links of a node to itself count for
    nothing, so nodes that have no others are absent, as they are from an empty
    table.
    """
    state = None
    links = links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = durable(_small_star(_large_star(links)).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
