"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.storage import stored


def _stars(links: DataFrame) -> DataFrame:
    """Point the neighbours of every node at the least id among them.

    Links run from the larger id ``a`` to the smaller ``b``. First the larger neighbours of
    each node move to its least neighbour, then each node and its smaller neighbours do.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = stored(large.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct(), "large-stars")
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id of its component, of every node that is not a root.

    ``links`` has two columns of numbers, ``a`` and ``b``; loops and repeated links do no
    harm. Each round halves the longest path at least, and its links are stored.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(ordered.where("a > b").distinct(), "links")
    state = None
    while True:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = links.agg(F.count(F.lit(1)), total).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
        links = stored(_stars(links), "stars")
