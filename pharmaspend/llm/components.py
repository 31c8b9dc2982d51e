"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import checkpointed


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    Each round points every larger neighbour of a node at the node's smallest
    neighbour, then every node at the smallest node it knows. The graph turns
    into one star per component after a number of rounds that grows with the
    logarithm of its size. Only minima per node are aggregated, so hubs combine
    before the shuffle. Edges with a null end are ignored.
    """
    pairs = checkpointed(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).distinct())
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        raised = (both.join(low, "node").where(F.col("to") > F.col("node"))
                  .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        low = raised.groupBy("node").agg(F.min("to").alias("low"))
        pairs = checkpointed(
            raised.join(low, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
            .where(F.col("node") != F.col("to"))
            .union(low.select("node", F.col("low").alias("to"))).distinct())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == seen:
            break
        seen = now
    return pairs.select("node", F.col("to").alias("component")).union(
        pairs.select("to", "to").distinct())
