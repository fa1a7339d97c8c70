"""Connected components of a graph given as edges, by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the smallest neighbour. The
rounds work on stored tables, so lineage stays short and no part of the graph visits the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize


def _point_at_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace each node's edges to its larger (or smaller) neighbours by edges to its least neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = edges.join(least, "a")
    if larger:
        return met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (met.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node with an edge; ``root`` is its component's smallest node.

    ``edges`` has two columns of one type, in any order and with repeats; loops are ignored.
    """
    spark, (u, v) = edges.sparkSession, edges.columns
    now = edges.filter(F.col(u) != F.col(v)).select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b")).distinct()
    now, seen = materialize(spark, now, "component_edges"), None
    while True:
        mark = tuple(now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = materialize(spark, _point_at_least(_point_at_least(now, True), False), "component_edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
