"""Connected components of a link table, by label propagation over joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with.

    ``links`` has integer columns ``a`` and ``b``; direction and repeats don't
    matter. Nodes without a link to another node are left out.

    Every round gives a node the smallest label around it and then follows
    that label's own label, so a chain of n links takes about log n rounds.
    Minima are formed before the shuffle, so a node with very many links is no
    hot spot.
    """
    links = links.where(F.col("a") != F.col("b")).select("a", "b")
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "labels",
    )
    while True:
        around = (
            edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        own = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        after = stored(
            labels.join(own, "component", "left")
            .join(around, "node")
            .select(
                "node",
                F.least("component", "above", "near").alias("component"),
                (F.least("above", "near") < F.col("component")).alias("moved"),
            ),
            "labels",
        )
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels
