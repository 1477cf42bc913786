"""Connected components of links between documents, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import written



def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id that it can reach.

    In each round every node joins its neighbour that comes first in an order drawn anew, and links between
    what has become one node go. That takes rounds in the order of the logarithm of the number of nodes,
    whatever the shape. Only counts and minima are aggregated, so that a node may have any number of links.
    """
    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a != b")
    own = written(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("node", F.col("id")))
    turn = 0
    while True:
        links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if links.isEmpty():
            break
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("o"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = written(both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a")))["node"].alias("to")))
        links = (
            links.join(joined, "a").select(F.col("to").alias("c"), "b")
            .join(joined.select(F.col("a").alias("b"), F.col("to").alias("d")), "b")
            .select(F.col("c").alias("a"), F.col("d").alias("b")).where("a != b")
        )
        own = own.join(joined.select(F.col("a").alias("node"), "to"), "node", "left").select("id", F.coalesce("to", "node").alias("node"))
    smallest = own.groupBy("node").agg(F.min("id").alias("component"))
    return own.join(smallest, "node").select("id", "component")
