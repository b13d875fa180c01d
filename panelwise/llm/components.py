"""Connected components by star contraction, with every round written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every linked ``node`` and ``root``, the smallest node it can reach.

    Each round ties the larger neighbours of every node to its smallest neighbour,
    then its smaller ones, which shortens paths until only stars are left. Only
    minima and joins on the node are used, never a node's list of neighbours.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    pairs, before = keep(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = keep(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
