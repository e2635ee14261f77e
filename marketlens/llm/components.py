"""Connected components of a link table, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node in `links` (a, b); the label is the smallest node that links reach.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so long chains need few rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    total = None
    while True:
        # Labels only ever fall, so an unchanged sum means that none did.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("label")).checkpoint()
        targets = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = lower.join(targets, "label").select("node", F.col("next").alias("label")).checkpoint()
