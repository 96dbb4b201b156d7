"""Connected components of large graphs with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, from the first two columns of ``edges``.

    Returns (node, component) for every node with an edge.  Each pass takes the smallest
    label among a node's neighbours and then that label's own label, so long chains shorten
    quickly; it ends when no label changes.  Passes are cut apart with ``checkpoint()``.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    links = edges.select(a, b).union(edges.select(b, a)).toDF("node", "other").distinct().checkpoint()
    labels = links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        beyond = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        moved = lower.join(beyond, "low").select("node", "old", F.least("low", "beyond").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
