"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.session import checkpoint_root


def _checkpoint(edges: DataFrame, step: int) -> DataFrame:
    return edges.checkpoint()


def connected_components(edges: DataFrame, store: Callable[[DataFrame, int], DataFrame] = _checkpoint) -> DataFrame:
    """(node, root) for every node of ``edges``, two columns of ids; root is the smallest id reached.

    Alternates two steps until nothing changes: each node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. The number of steps grows with the logarithm of the longest
    path, and no task holds a component. ``store`` cuts the lineage after each step.
    """
    checkpoint_root(edges.sparkSession)
    current = store(edges.toDF("a", "b").where("a <> b"), 0)
    step, before = 0, None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).where("a <> b").distinct())
        step += 1
        current = store(small, step)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(current.select("b", "b").distinct()))
        before = now
