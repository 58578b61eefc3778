"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``.

    ``links`` has two columns ``a`` and ``b`` of one type; the direction does not matter. Each
    round, both ends of a link and the ends' present components take the smaller of the two
    components, then every node takes its component's component. Long chains therefore settle
    in a number of rounds that grows with the logarithm of their length. Every step is a
    minimum, combined before the shuffle. Ends when a round changes nothing. Each round's
    labels are checkpointed.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node")).checkpoint()
    while True:
        ends = links.join(labels.select(F.col("node").alias("a"), F.col("component").alias("ca")),
                          "a").join(
            labels.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b")
        offers = ends.where("ca <> cb").select(
            F.explode(F.array("a", "b", "ca", "cb")).alias("node"),
            F.least("ca", "cb").alias("component"))
        hooked = labels.union(offers).groupBy("node").agg(F.min("component").alias("component"))
        jumped = hooked.join(
            hooked.select(F.col("node").alias("component"), F.col("component").alias("next")),
            "component").select("node", F.col("next").alias("component")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("component", "old"), "node").where(
            "component <> old")
        labels = jumped
        if changed.isEmpty():
            return labels
