"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.tables import saved


def _stars(links: DataFrame) -> DataFrame:
    """Hangs every node's larger neighbours, and then its smaller ones and itself, on the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    lower = larger.groupBy("a").agg(F.min("b").alias("least"))
    others = larger.join(lower, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(lower.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node of ``links`` (``a``, ``b``) that isn't that member.

    Each step joins neighbours into stars around their smallest member, until
    nothing changes; the number of steps grows with the logarithm of the
    longest chain.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    stars = saved(links.where("a <> b").select(*ends).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, stars = now, saved(_stars(stars), "links")
