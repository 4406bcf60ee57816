"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.texts import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every end of ``links`` (columns a and b).

    Each round ties the neighbours of a vertex to the smallest of them, first
    the larger ones, then the smaller ones, until only stars around the
    smallest ids are left.  Rounds grow with the logarithm of the longest
    path.  A vertex with many links is one row per task before the shuffle,
    and its rows can be split in the join.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("end")).join(least, "a")
        larger = larger.select(F.col("end").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        tied = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(least.toDF("a", "b"))
        links = saved(tied.distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the set of links: one row."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
