"""Physical plans: what a value comparison cannot see."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests import support
from verdant.plans import aggregates, classify, columns, joins, monitoring, ordering


def test_broadcast_join_keeps_the_large_side_in_place(spark, sf001):
    plan = support.plan_text(joins.join_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_bucketed_join_needs_no_exchange(spark, sf001):
    plan = support.plan_text(joins.join_bucketed(spark, sf001))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_top_k_is_a_take_ordered(spark, sf001):
    plan = support.plan_text(ordering.top_k(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = support.plan_text(columns.array_contains(spark, sf001))
    assert "PushedFilters: [IsNotNull(notes)]" in plan


def test_row_ids_are_unique_stable_and_cover_every_row(spark, odd):
    ids = columns.row_id(spark, odd)
    source = spark.read.parquet(f"{odd}/flower_samples.parquet")
    stats = ids.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_id").alias("ids"),
        F.min("row_id").alias("low"),
    ).first()
    assert stats["rows"] == source.count()
    assert stats["ids"] == stats["rows"]
    assert stats["low"] >= 0
    # Every input row, exact repeats included, appears as often as in the source.
    keys = ["sample_id", "received_at"]
    per_key = ids.groupBy(*keys).count()
    expected = source.groupBy(*keys).count()
    assert per_key.exceptAll(expected).count() == 0
    assert expected.exceptAll(per_key).count() == 0
    # Reading again gives the same ids.
    first = sorted(tuple(r) for r in ids.collect())
    assert sorted(tuple(r) for r in ids.collect()) == first


def test_old_tract_count_pushes_its_filter_to_the_scan(spark, sf001):
    plan = support.plan_text(aggregates.old_tracts_per_highway(spark, sf001))
    assert "GreaterThan(AGE,30.0)" in plan
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas == ["struct<AGE:double,RAD:int>"]
    assert "partial_count" in plan


def test_split_reads_only_keys_and_covers_every_row(spark, sf001):
    sides = classify.train_test_split(spark, sf001)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", support.plan_text(sides))
    assert schemas == ["struct<sample_id:bigint,received_at:timestamp_ntz>"]
    source = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    assert sides.count() == source.count()
    share = sides.where(F.col("side") == "train").count() / sides.count()
    assert 0.79 <= share <= 0.81
    # Exact repeats of a delivery share a side.
    per_key = sides.groupBy("sample_id", "received_at").agg(
        F.countDistinct("side").alias("n")
    )
    assert per_key.where(F.col("n") > 1).count() == 0


def test_profile_counts_the_values_of_one_column_at_a_time(spark, sf001):
    plan = support.plan_text(monitoring.table_profile_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas and all(s.count(":") == 1 for s in schemas)
    assert "Generate" not in plan
