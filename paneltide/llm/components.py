"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach.

    ``links`` has the whole-number columns ``a`` and ``b``.  Returns ``id``
    and ``component_id`` for each id that is linked with another one.  Every
    pass links the larger neighbours of an id, then the smaller ones, to the
    smallest, until nothing changes; the passes grow with the logarithm of
    the longest chain.
    """
    known = ("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    edges = stored(links.where(known).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
