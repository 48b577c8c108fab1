"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.llm.tables import keep_written


def connected(links: DataFrame) -> DataFrame:
    """Each node of the links (a, b) with the smallest node it is connected to, as ``component``.

    Every round each node takes the smallest label among its neighbours' and its
    own, and then its label's own label, so long chains need few rounds.  It
    ends when nothing changes.
    """
    both = keep_written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links-both-ways")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        least = labels.union(heard).groupBy("node").agg(F.min("component").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        before = labels.withColumnRenamed("component", "before")
        new = least.join(further, "near").join(before, "node")
        new = keep_written(new.select("node", F.least("near", "far").alias("component"), "before"), "component-labels")
        labels = new.select("node", "component")
        if new.where("component != before").isEmpty():
            return labels
