"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densitywatch.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(``id``, ``root``) for each node of the edges (``a``, ``b``): the smallest id it is connected with.

    Each round takes the smallest label among a node's neighbours and then that label's own label,
    so the rounds grow with the logarithm of the longest path. Every round is written down.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", F.col("a").alias("b"))).union(edges.select("b", "b"))
    both = checkpointed(both.toDF("id", "near").distinct(), "edges")
    labels = checkpointed(both.groupBy("id").agg(F.min("near").alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("near"), "root"), "near").groupBy("id").agg(F.min("root").alias("nearest"))
        further = labels.select(F.col("id").alias("nearest"), F.col("root").alias("further"))
        moved = near.join(further, "nearest").join(labels, "id").select("id", F.least("nearest", "further").alias("root"), (F.least("nearest", "further") != F.col("root")).alias("moved"))
        labels = checkpointed(moved, "labels")
        if labels.where("moved").isEmpty():
            return labels.select("id", "root")
