"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the edges (a, b), which are longs.

    A component is named after its smallest node. Edges are re-pointed at ever
    smaller neighbours until each node points at its component's smallest one
    (alternating large and small stars); the number of passes grows with the
    logarithm of the longest chain. Each pass aggregates a node's smallest
    neighbour before the join, so a node with very many edges is no single task,
    and ends in a checkpoint. Loops and repeated edges don't matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, state = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        edges = (
            both.where("b > a")
            .join(least, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = edges.join(least, F.col("a") == F.col("node")).where("b != least")
        edges = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
        edges = edges.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
