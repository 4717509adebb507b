"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node of ``links`` (a, b).

    Each step takes over the smallest component among a node's neighbours and
    then the component of that one, so long chains shrink by more than half.
    """
    both = tables.written(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    labels = tables.written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = tables.written(
            stepped.join(jump, "next").select("node", F.least("next", "further").alias("next"), "component"), "components"
        )
        changed = not moved.where("next != component").isEmpty()
        labels = moved.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
