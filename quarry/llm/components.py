"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the least node in reach: the larger neighbours of each node, or the smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if large:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                             F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return out.filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the least node of its component.

    ``links`` has columns a and b of one orderable type. Each round shortens
    the paths to the root, so the rounds grow with the logarithm of the
    longest path. The links stay distributed throughout.
    """
    links = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        # Stars are the fixed point: the same number of links with the same content.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
