"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """One row per node of the edges (a, b): node and label, the smallest node it reaches.

    Labels spread along the edges, and each label is replaced by its own label, so the
    number of steps grows with the logarithm of the longest path. Every step is stored
    before the next reads it. An edge with a NULL end is ignored.
    """
    both = (
        edges.select("a", "b")
        .union(edges.select("b", "a"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("label")).checkpoint()
    while True:
        heard = (
            both.join(labels, F.col("a") == F.col("node"))
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("heard"))
        )
        spread = labels.join(heard, "node").select(
            "node", "label", F.least("label", "heard").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = (
            spread.join(jump, "next")
            .select("node", F.col("label").alias("before"), F.least("next", "beyond").alias("label"))
            .checkpoint()
        )
        labels = moved.select("node", "label")
        if moved.where(F.col("before") != F.col("label")).isEmpty():
            return labels
