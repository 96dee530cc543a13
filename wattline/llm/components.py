"""Connected components of a graph given as edges, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import stage


def _stars(edges: DataFrame, larger: bool, crowd: int) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node next to it.

    The smallest neighbour is an aggregate and comes back by a join. For nodes
    with more than ``crowd`` neighbours it is sent to every task, so that their
    edges stay where they are.
    """
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")).withColumn("least", F.least("a", "least"))
    crowded = F.broadcast(least.where(F.col("n") > crowd).drop("n"))
    least = least.where(F.col("n") <= crowd).drop("n")
    met = both.join(crowded.select("a"), "a", "left_anti").join(least, "a").unionByName(both.join(crowded, "a"))
    least = least.unionByName(crowded)
    if larger:
        out = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; loops,
    repeats and either direction are fine, rows with a NULL are left out. The
    number of passes grows with the logarithm of the longest path. Each pass
    is written to the shared work folder.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stage(now, "edges"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        if mark[0]:
            # At most two million nodes can have more neighbours than this.
            crowd = max(1000, mark[0] // 1_000_000)
            now = stage(_stars(_stars(now, True, crowd), False, crowd), "edges")
