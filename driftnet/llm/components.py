"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.llm.store import kept


def _stars(links: DataFrame, low: DataFrame) -> DataFrame:
    """Hook ``b`` of every row (a, b) to the smallest node seen by ``a``."""
    return links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node reachable from every linked node.

    ``links`` has two columns of one ordered type; direction, repeats and self-links do not matter.
    Each round hangs every node under the smallest neighbour it or its neighbours know, first from
    above, then from below, until nothing changes; rounds grow with the logarithm of the longest chain.
    A node without a link to another node is absent.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = kept(links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _stars(both.where("b > a"), low).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        large_up = large.unionByName(low.select("a", F.col("a").alias("b")))
        links = kept(_stars(large_up, low).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
