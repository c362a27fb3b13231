"""Connected components of a graph whose edges are rows, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.tables import written


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least of a and its neighbours; a busy node is pre-aggregated and its join can be split."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").withColumn("m", F.least("a", "m"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every node on an edge between columns ``a`` and ``b``.

    Alternates two steps until nothing changes: larger neighbours of a node move to its least neighbour, then smaller
    ones do.  Every step keeps components whole and shortens paths, so a few rounds are enough for long chains.  Null ends,
    self-links and repeated edges have no effect.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = written(spark, edges, "component-edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = found
        both = edges.union(edges.select("b", "a"))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least_neighbour(large)
        edges = small.select("a", F.col("m").alias("b")).union(small.where("b != m").select("b", "m")).distinct()
