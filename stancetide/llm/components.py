"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node of its neighbourhood.

    The large step moves only neighbours above the node and keeps the small
    ones in place; the small step moves the node and its neighbours below it.
    Minima are partial sums, so a node with very many links costs no more than
    its share of each partition.
    """
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(flipped) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every linked node but the roots.

    ``links`` has two long columns of node ids, in either direction and with
    repeats; links with a null end or to themselves say nothing and are left
    out.  Every round writes its links to shared storage, so a lost executor
    costs one round at most.  The rounds end when the links no longer change,
    after about the logarithm of the longest path.
    """
    a, b = links.columns
    # Every step reads written links: they are used several times, and plans stay small.
    now = written(links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        for larger in (True, False):
            now = written(_star(now, larger), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
