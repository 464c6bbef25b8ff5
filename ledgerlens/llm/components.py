"""Connected components of a table of links, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it knows, until all edges are stars. Tables only; nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (u, v), u > v, after one contraction around each u."""
    around = edges.select("u", "v")
    if larger:
        around = around.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Written first, so that a node with very many neighbours can be split in the join.
    least = saved(around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "least")
    met = around.join(least, "u")
    moved = met.where("v > u" if larger else "v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (u, v), also the smallest, its ``node`` and the ``root``: the smallest node it reaches."""
    edges = saved(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = saved(_star(_star(edges, larger=True), larger=False), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
