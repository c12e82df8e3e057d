"""Connected components of a graph given as links, by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse.llm.storage import materialise


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of these."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, from links ``a`` > ``b``: rows (node, component).

    Both steps keep every component connected and pull its nodes towards its smallest one; when neither
    changes anything, each component is a star around it.  Each pass is stored, so a lost executor costs one
    pass at most.
    """
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = materialise(links.distinct(), "links")
    before, now = None, state(links)
    while now != before:
        larger = materialise(_hang_larger(links).distinct(), "links")
        links = materialise(_hang_smaller(larger).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
