"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.texts import store

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Each node's component, as the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Rounds of two
    steps attach each node's neighbours to the smallest one among them until
    every component is a star. Neighbours are never gathered in lists, and the
    smallest ones are stored before they are joined, which lets adaptive execution
    split a node with very many links over several tasks. Returns
    (``node``, ``component``); rows with a null are ignored, and an empty input
    gives no rows.
    """
    edges = store(links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    seen = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = store(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "nearest")
        large = store(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "attached")
        least = store(large.groupBy("u").agg(F.min("v").alias("m")), "nearest")
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components not settled after {MAX_ROUNDS} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
