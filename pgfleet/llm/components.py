"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node in ``links`` (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, under
    the smallest neighbour; long chains so halve per round.  A node with very
    many links only takes part in sums and joins that Spark can split.
    """

    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (a, b) with a > b."""
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = pairs.join(low, "a").where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("low"))
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        return (out if larger else out.unionByName(low.select("a", F.col("low").alias("b")))).where("a != b").distinct()

    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        pairs = stored(hung(hung(pairs, True), False), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
