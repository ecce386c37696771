"""Connected components of a link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (smallest id it is linked to) for every id in ``links`` (a, b).

    Every round links each id to the smallest label around it and then follows that label
    once more, so chains shorten quickly.  Each round is a checkpoint; no link or label
    passes through the driver.
    """
    both = checkpointed(links.union(links.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    labels = checkpointed(labels)
    while True:
        around = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, labels["id"] == around["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("next"))
        new = checkpointed(nearer.join(jump, "via").select(
            "id", "old", F.least("via", "next").alias("component")))
        labels = new.select("id", "component")
        if new.where("old <> component").limit(1).count() == 0:
            return labels
