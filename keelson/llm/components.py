"""Connected components of a link table, with stars that alternate until every node points to its smallest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.files import written


def components(links: DataFrame) -> DataFrame:
    """From links ``a, b`` to ``node, component``, where ``component`` is the smallest node that can be reached.

    Every linked node but the smallest of its component has one row. Links may
    repeat and point either way. Each round writes its links to the shared
    folder, so a lost executor costs one round at most; a node with very many
    links is summed up before it is shuffled.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        # Every larger neighbour of a node is linked to the smallest node in the neighbourhood.
        both = edges.union(edges.select("b", "a"))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        # Then every node and its smaller neighbours are linked to the smallest of them.
        joined = large.join(smallest(large), "a")
        small = joined.select("a", F.col("low").alias("b")).union(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(small.distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
