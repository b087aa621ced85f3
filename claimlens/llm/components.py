"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.frames import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` (integers). Every round gives each
    node the smallest label among its neighbours, then follows labels one step
    further, so long chains shorten quickly. Labels live in tables in the
    shared checkpoint folder; only a count reaches the driver.
    """
    both = settled(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        label = labels.select(F.col("node").alias("b"), F.col("component").alias("seen"))
        near = both.join(label, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "seen").alias("low"))
        ahead = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = settled(
            lower.join(ahead, "low", "left").select("node", F.col("component").alias("was"), F.least("low", "next").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return labels
