"""Operators on small tables built here, with nulls, ties and hot keys."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import support
from verdant.functions import argmax_position, coerced_literal, has_word, numeric_text
from verdant.operators import (
    broadcast_join,
    fits_broadcast,
    heavy_keys,
    partition_profile,
    salted_group_stats,
    salted_join,
    split_heavy_join,
)
from verdant.operators.quality import merge_latest, read_latest
from verdant.sources import (
    preview_csv,
    read_csv,
    read_format,
    read_partition,
    read_partitioned,
    write_format,
    write_partitioned,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def skewed(spark):
    """A hot key holding most rows, a null key, duplicates and a lonely key."""
    big = [("hot", i) for i in range(300)] + [("warm", 1), ("warm", 1), (None, 7), ("only_left", 2)]
    small = [("hot", "h"), ("warm", "w1"), ("warm", "w2"), (None, "n"), ("only_right", "r")]
    left = spark.createDataFrame(big, "key string, value bigint")
    right = spark.createDataFrame(small, "key string, note string")
    return left, right


def test_salted_join_equals_plain_join(skewed):
    left, right = skewed
    plain = left.join(right, "key")
    assert rows(salted_join(left, right, "key", n_salts=7)) == rows(plain)


def test_salted_left_join_keeps_unmatched(skewed):
    left, right = skewed
    plain = left.join(right, "key", "left")
    assert rows(salted_join(left, right, "key", n_salts=4, how="left")) == rows(plain)


def test_salted_join_refuses_right_join(skewed):
    left, right = skewed
    with pytest.raises(ValueError):
        salted_join(left, right, "key", how="right")


def test_split_heavy_join_equals_plain_join(skewed):
    left, right = skewed
    assert heavy_keys(left, "key", 0.5) == [("hot",)]
    plain = left.join(right, "key")
    assert rows(split_heavy_join(left, right, "key", min_share=0.5)) == rows(plain)


def test_split_heavy_join_with_empty_side(spark, skewed):
    left, _ = skewed
    empty = spark.createDataFrame([], "key string, note string")
    assert split_heavy_join(left, empty, "key", 0.5).count() == 0


def test_broadcast_join_falls_back_when_too_big(skewed):
    left, right = skewed
    joined = broadcast_join(left, right, "key", max_rows=2)
    assert rows(joined) == rows(left.join(right, "key"))
    hinted = broadcast_join(left, right, "key", max_rows=100)
    assert "BroadcastHashJoin" in support.plan_text(hinted)


def test_salted_group_stats_equals_plain_grouping(spark):
    data = [("a", float(i)) for i in range(50)] + [("b", None), ("b", None), (None, 1.5)]
    df = spark.createDataFrame(data, "k string, x double")
    got = salted_group_stats(df, "k", ["x"], n_salts=5)
    want = df.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("x").alias("n_x"),
        F.sum("x").alias("sum_x"),
        F.avg("x").alias("avg_x"),
    )
    assert rows(got.select("k", "n_rows", "n_x", "sum_x", "avg_x")) == rows(want)
    b = got.where(F.col("k") == "b").first()
    assert b["n_rows"] == 2 and b["n_x"] == 0 and b["sum_x"] is None and b["avg_x"] is None


def test_partition_profile_counts_rows(spark):
    df = spark.range(1000).repartition(16)
    prof = partition_profile(df).collect()
    assert len(prof) == 16
    assert sum(r["n_rows"] for r in prof) == 1000
    assert max(r["n_rows"] for r in prof) <= 2 * 1000 / 16


def test_argmax_position_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0, 3.0, None), (None, None, None, None), (2.0, 1.0, 0.0, 2.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(argmax_position(["a", "b", "c", "d"])).collect()]
    assert got == [1, None, 0]


def test_numeric_text_is_plain_decimal(spark):
    df = spark.createDataFrame(
        [(5.0,), (51.0,), (0.5,), (1.0e7,), (3.0e-4,), (None,)], "x double"
    )
    got = [r[0] for r in df.select(numeric_text("x")).collect()]
    assert got == ["5.0", "51.0", "0.5", "10000000.0", "0.0003", None]


def test_coerced_literal_matches_nothing_for_text(spark):
    df = spark.createDataFrame([(4,), (5,), (None,)], "rad int")
    t = T.IntegerType()
    out = df.where(
        F.col("rad").isin(coerced_literal("4", t), coerced_literal("05", t))
        | (F.col("rad") == coerced_literal("x", t))
    )
    assert sorted(r[0] for r in out.collect()) == [4, 5]


def test_has_word_is_whole_word_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("leaf damaged",), ("undamaged",), ("Damaged stem",), (None,), ("damaged",)], "n string"
    )
    assert df.where(has_word("n", "damaged")).count() == 2


AWKWARD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("part", T.StringType()),
    ]
)


def awkward_rows():
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    # Text made up for the test: separators, quotes, line breaks, padding.
    return [
        (1, 'comma, "quoted"', at, "a"),
        (2, "line\nbreak", at, "a"),
        (3, "  padded  ", None, None),
        (4, "", at, "b"),
        (5, None, at, "Ünïcode"),
        (6, "back\\slash \\\"x\\\"", at, "b"),
    ]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_text_round_trips(spark, scratch_dir, fmt):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = f"{scratch_dir}/{fmt}"
    write_format(df, fmt, path)
    write_format(df, fmt, path)
    if fmt == "csv":
        back = read_csv(spark, path, schema=AWKWARD, multiline=True)
    else:
        back = read_format(spark, fmt, path, schema=AWKWARD)
    assert rows(back) == rows(df)


def test_partitioned_layout_keeps_null_and_variants(spark, scratch_dir):
    data = [(1, "setosa"), (2, "setosa "), (3, "virginica\t"), (4, None), (5, "Setosa")]
    df = spark.createDataFrame(data, "id bigint, species string")
    write_partitioned(df, f"{scratch_dir}/p", "species")
    back = read_format(spark, "parquet", f"{scratch_dir}/p", schema=df.schema)
    assert rows(back) == rows(df)
    only = back.where(F.col("species") == "setosa")
    assert re.search(r"PartitionFilters: \[.*species#\d+ = setosa", support.plan_text(only))
    assert only.count() == 1


def test_unsorted_layout_keeps_every_row_of_many_values(spark, scratch_dir):
    # More values than files may be open, in turns, all in one task.
    df = spark.range(0, 600, 1, 1).select("id", F.concat(F.lit("v"), F.col("id") % 30).alias("v"))
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(open_files)
    write_partitioned(df, f"{scratch_dir}/p", "v", spread="as_is")
    assert spark.conf.get(open_files) == before
    assert rows(read_partitioned(spark, f"{scratch_dir}/p", df.schema, "v")) == rows(df)


def test_merge_latest_is_idempotent_and_order_free(spark, scratch_dir):
    schema = "k bigint, v string, at timestamp_ntz"
    t0 = dt.datetime(2024, 1, 1)
    b1 = spark.createDataFrame([(1, "a", t0), (2, "b", t0)], schema)
    b2 = spark.createDataFrame([(1, "a2", t0 + dt.timedelta(days=1)), (3, "c", t0)], schema)
    stale = spark.createDataFrame([(1, "old", t0 - dt.timedelta(days=1))], schema)
    forward, backward = f"{scratch_dir}/f", f"{scratch_dir}/b"
    for batch in (b1, b2, stale, b2):
        merge_latest(spark, batch, forward, "k", "at", n_buckets=4)
    for batch in (stale, b2, b1):
        merge_latest(spark, batch, backward, "k", "at", n_buckets=4)
    want = {(1, "a2", t0 + dt.timedelta(days=1)), (2, "b", t0), (3, "c", t0)}
    assert set(tuple(r) for r in read_latest(spark, forward).collect()) == want
    assert set(tuple(r) for r in read_latest(spark, backward).collect()) == want


def test_broadcast_join_falls_back_for_few_wide_rows(spark):
    large = spark.createDataFrame([(i % 3, i) for i in range(30)], "key int, v int")
    wide = spark.createDataFrame(
        [(k, "x" * 5000) for k in range(3)], "key int, text string"
    )
    assert fits_broadcast(wide, max_rows=10)
    assert not fits_broadcast(wide, max_rows=10, max_bytes=10_000)
    joined = broadcast_join(large, wide, "key", max_rows=10, max_bytes=10_000)
    assert rows(joined) == rows(large.join(wide, "key"))
    empty = spark.createDataFrame([], "key int, text string")
    assert fits_broadcast(empty)


@pytest.mark.parametrize("spread", ["rebalance", "as_is"])
def test_partitioned_write_modes_keep_every_row(spark, scratch_dir, spread):
    # One hot value holds most rows; a null value gets its own folder.
    data = [(i, "hot" if i % 10 else ("cold" if i % 20 else None)) for i in range(2000)]
    df = spark.createDataFrame(data, "id bigint, species string").repartition(4)
    write_partitioned(df, f"{scratch_dir}/p", "species", spread=spread)
    back = read_format(spark, "parquet", f"{scratch_dir}/p", schema=df.schema)
    assert rows(back) == rows(df)


def test_rebalanced_write_splits_a_hot_value(spark, scratch_dir):
    data = [(i, "hot" if i % 50 else "cold", "x" * 200) for i in range(20000)]
    df = spark.createDataFrame(data, "id bigint, species string, pad string").repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitioned(df, f"{scratch_dir}/p", "species")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = (
        spark.read.parquet(f"{scratch_dir}/p")
        .select("species", F.input_file_name().alias("f"))
        .distinct()
        .groupBy("species")
        .count()
    )
    per_value = {r["species"]: r["count"] for r in files.collect()}
    assert per_value["hot"] > 1


def test_heavy_keys_from_given_counts_match_a_scan(spark, skewed):
    left, _ = skewed
    counts = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    scanned = sorted(heavy_keys(left, "key", 0.2))
    given = sorted(heavy_keys(left, "key", 0.2, key_counts=counts, count_col="n"))
    assert given == scanned and scanned
    _, right = skewed
    joined = split_heavy_join(left, right, "key", 0.2, key_counts=counts, count_col="n")
    assert rows(joined) == rows(left.join(right, "key"))


def test_preview_allows_line_breaks_in_quoted_values(spark, scratch_dir):
    path = f"{scratch_dir}/notes.csv"
    with open(path, "w") as f:
        f.write('id,note\n1,"two\nlines"\n2,one\n')
    first, _ = preview_csv(spark, path, 2, multiline=True)
    assert [tuple(r) for r in first.collect()] == [(1, "two\nlines"), (2, "one")]


def test_merge_refuses_another_bucket_count(spark, scratch_dir):
    batch = spark.range(100).select("id", F.lit(1).alias("version"))
    merge_latest(spark, batch, f"{scratch_dir}/t", "id", "version", n_buckets=4)
    with pytest.raises(ValueError):
        merge_latest(spark, batch, f"{scratch_dir}/t", "id", "version", n_buckets=8)
    assert read_latest(spark, f"{scratch_dir}/t").count() == 100


def test_partition_values_read_back_unchanged(spark, scratch_dir):
    values = [None, "", " ", "\u0001", "\u0001x", "a", "A", "a/b=c%", "7"]
    df = spark.createDataFrame(list(enumerate(values)), "id long, kind string")
    write_partitioned(df, f"{scratch_dir}/kinds", "kind")
    back = read_partitioned(spark, f"{scratch_dir}/kinds", df.schema, "kind")
    assert sorted(map(tuple, back.collect())) == list(enumerate(values))
    for i, value in enumerate(values[1:], 1):
        one = read_partition(spark, f"{scratch_dir}/kinds", df.schema, "kind", value)
        assert [tuple(r) for r in one.collect()] == [(i, value)]
