"""Grouping rows that are connected through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.layout import cut_lineage


def shared_key_groups(memberships: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id reachable over shared keys.

    ``memberships`` has one row per ``id`` and ``key``; repeats don't matter.
    Two ids with a key in common belong together, and so do all that are
    connected through others. Pairs of ids are never formed: every round gives
    each key the smallest group of its ids and each id the smallest of its
    keys, then follows that group's own group, which shortens long chains.
    """
    memberships = cut_lineage(memberships.select("id", "key").distinct())
    groups = memberships.select("id", F.col("id").alias("group_id")).distinct()
    while True:
        of_key = memberships.join(groups, "id").groupBy("key").agg(F.min("group_id").alias("near"))
        of_id = memberships.join(of_key, "key").groupBy("id").agg(F.min("near").alias("near"))
        above = groups.select(F.col("id").alias("near"), F.col("group_id").alias("above"))
        after = cut_lineage(
            groups.join(of_id.join(above, "near"), "id").select(
                "id", F.col("above").alias("group_id"), (F.col("above") < F.col("group_id")).alias("moved")
            )
        )
        groups = after.drop("moved")
        if after.where("moved").isEmpty():
            return groups
