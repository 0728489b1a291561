"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round merges every node into its smallest neighbour, if that is smaller,
    and goes on with the edges that are left between merged nodes. At least
    half of the nodes with an edge go in a round, and repeated edges collapse.
    """
    names = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(
            F.col("a").alias("node"), F.least("a", "near").alias("component")))
        if names is None:
            names = into
        elif into.isEmpty():
            return names
        else:
            onward = into.select(F.col("node").alias("component"), F.col("component").alias("name"))
            names = stored(names.join(onward, "component", "left").select(
                "node", F.coalesce("name", "component").alias("component")))
        a, b = (into.select(F.col("node").alias(c), F.col("component").alias(f"{c}_name")) for c in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").filter("a_name != b_name")
                       .select(F.col("a_name").alias("a"), F.col("b_name").alias("b")).distinct())
