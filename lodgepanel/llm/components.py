"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepanel.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of links.

    ``links`` has columns a and b of equal type, without nulls. Only nodes other than their
    root are listed. Each step points the larger neighbours of every node at its smallest
    one, then the smaller ones; the number of steps grows with the logarithm of the longest
    path, and no list of neighbours is ever gathered in one place.
    """
    edge = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = written(links.where("a != b").select(*edge).distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(moved.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
