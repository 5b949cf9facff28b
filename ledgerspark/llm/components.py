"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of `links` (a, b, both long).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the smallest
    node it knows, then itself and its smaller neighbours. The number of rounds grows with the
    logarithm of the longest chain. Null ends and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a is not null and b is not null and a <> b")
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        before = state
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
        upper = edges.select(F.col("low").alias("node"), "high").join(stored(least, "least-neighbours"), "node")
        edges = stored(upper.select("high", F.col("least").alias("low")).distinct(), "links")
        least = stored(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least-neighbours")
        lower = edges.select(F.col("high").alias("node"), "low").join(least, "node").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(lower.union(least).distinct(), "links")
