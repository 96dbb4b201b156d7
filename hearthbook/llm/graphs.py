"""Connected components of large graphs with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, from rows (a, b).

    Returns (node, component) for every node with an edge.  ``edges`` should be a stored table,
    since every pass reads it.  Each pass takes the smallest
    label among neighbours and then that label's own label, so chains shorten quickly; it
    ends when no label changes.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    labels = stored(links.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        moved = nearer.join(jump, "low").select("node", F.col("component").alias("old"), F.least("low", "beyond").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
