"""Distributed connected components that never collects a whole component on one node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.staging import StagingArea


def connected_components(staging: StagingArea, edges: DataFrame) -> DataFrame:
    """Map each non-root `row` to the smallest row in its component, returned as `parent`.

    `edges` point from a `row` to a smaller `parent`. Each iteration keeps a row's minimum parent,
    reattaches its other parents to that one, and then applies pointer jumping. This flattens a
    chain in a logarithmic number of iterations. Spark splits skewed join keys across many tasks.
    """
    edges, num_changed = staging.counted(edges.select("row", "parent"))
    while num_changed:
        min_parents = staging.write(
            edges.groupBy("row").agg(F.min("parent").alias("least"))
        )
        is_reattached = F.col("parent") != F.col("least")
        reattached_edges = edges.join(min_parents, "row").select(
            F.when(is_reattached, F.col("parent")).otherwise(F.col("row")).alias("row"),
            F.col("least").alias("parent"),
            is_reattached.alias("hooked"),
        )
        compressed_edges = (
            reattached_edges.join(
                min_parents.toDF("parent", "grandparent"), "parent", "left"
            )
            .groupBy("row", F.coalesce("grandparent", "parent").alias("parent"))
            .agg(
                F.max(F.col("hooked") | F.col("grandparent").isNotNull()).alias(
                    "changed"
                )
            )
        )
        previous_edges = edges
        edges, num_changed = staging.counted(compressed_edges, F.col("changed"))
        staging.release(previous_edges, min_parents)
    return edges
