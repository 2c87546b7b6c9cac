"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.staging import stage


def _toward_smallest(links: DataFrame, of: str, other: str) -> DataFrame:
    """For each ``of``, its smallest neighbour ``low``, itself included."""
    return links.groupBy(of).agg(F.least(F.min(other), F.col(of)).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``links`` but the roots.

    ``links`` has ``a`` and ``b`` of any kind that can be ordered. Two steps
    alternate until nothing changes: every node hands its larger neighbours,
    then its smaller ones and itself, to the smallest of them. This takes a
    number of rounds that grows with the logarithm of the longest path. Each
    round is written to the shared folder.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.where("b > a").join(_toward_smallest(both, "a", "b"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.union(_toward_smallest(both, "a", "b").where("low < a")).distinct()
        smaller = larger.join(_toward_smallest(larger, "a", "b"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = smaller.union(_toward_smallest(larger, "a", "b")).where("a > b").distinct()
        links = stage(smaller, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
