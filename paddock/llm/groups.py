"""Connected components of links held in a DataFrame, and joins against sets of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import stored

BROADCAST_ITEMS = 1_000_000


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``links`` (a, b).

    Links are replaced, round after round, by links to the smallest neighbour
    (the large-star and small-star steps), until each node hangs directly on
    its root.  Nodes with very many links are reduced before every shuffle.
    """
    def step(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    links = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        large = step(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        small = step(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        links = stored(spark, small.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select("b", "b").distinct())
        before = now


def join_ids(rows: DataFrame, ids: DataFrame, on: str | list[str], how: str, items: Column | None = None) -> DataFrame:
    """``rows`` joined with the stored table ``ids``; the rows are shuffled only where that is large.

    ``items`` is how many values a row of ``ids`` holds, if it has a list.
    """
    small = (ids.agg(F.sum(F.lit(1) if items is None else items)).first()[0] or 0) <= BROADCAST_ITEMS
    return rows.join(F.broadcast(ids) if small else ids, on, how)
