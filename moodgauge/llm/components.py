"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links(a, b)``.

    Each round takes the smallest label among a node's neighbours and then that label's own label, so
    the rounds grow with the logarithm of a component's width.  Every round is written down.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both, "component-links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "component-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select("a", "component").unionByName(
            labels.select(F.col("node").alias("a"), "component"))
        near = stored(near.groupBy("a").agg(F.min("component").alias("near")), "component-near")
        next_labels = stored(
            near.join(labels, near["near"] == labels["node"]).select(F.col("a").alias("node"), "component", (F.col("component") < F.col("near")).alias("jumped")),
            "component-labels")
        moved = next_labels.select(F.col("node").alias("n"), F.col("component").alias("c")).join(
            labels, (F.col("n") == F.col("node")) & (F.col("c") < F.col("component"))).isEmpty()
        labels = next_labels.select("node", "component")
        if moved:
            return labels
