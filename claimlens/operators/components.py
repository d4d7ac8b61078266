"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Re-link each node's neighbours to the least node around it.

    The large star moves only greater neighbours, the small star only lesser ones and the
    node itself. Both keep the components as they are.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(back).distinct() if large else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from every linked node: columns ``node`` and ``root``.

    ``links`` has one row per link in columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Each round is written to shared storage and only its row count and
    checksum reach the driver; the number of rounds grows with the logarithm of the longest
    chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, seen = stored(links, "links"), None
    while True:
        n, checksum = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, checksum) == seen:
            break
        seen = n, checksum
        links = stored(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
