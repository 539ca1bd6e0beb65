"""Every job with an exact answer equals its reference SQL, run by DuckDB.

Each job runs on the scale-0.01 tables and on the odd copy, whose rows carry
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import support
from verdant.plans import (
    columns,
    monitoring,
    quality,
    sql,
)


def test_monthly_drift_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        support.assert_same_rows(
            monitoring.measure_drift_job(spark, folder), support.duck(folder), monitoring.MEASURE_DRIFT_SQL
        )


def test_upsert_matches_latest_delivery(spark, odd, duck_odd, scratch_dir):
    samples = spark.read.parquet(f"{odd}/flower_samples.parquet")
    halves = samples.randomSplit([0.5, 0.5], seed=3)
    # Later half first, then the earlier half, then everything again.
    table = quality.upsert_batches(spark, [halves[1], halves[0], samples], f"{scratch_dir}/t")
    support.assert_same_rows(table, duck_odd, quality.LATEST_DELIVERY_SQL)


def test_upsert_with_several_tasks_per_bucket(spark, odd, duck_odd, scratch_dir):
    samples = spark.read.parquet(f"{odd}/flower_samples.parquet")
    halves = samples.randomSplit([0.5, 0.5], seed=5)
    table = quality.upsert_batches(
        spark,
        [halves[0], samples, halves[1]],
        f"{scratch_dir}/t",
        n_buckets=4,
        tasks_per_bucket=3,
    )
    support.assert_same_rows(table, duck_odd, quality.LATEST_DELIVERY_SQL)
    # Each slice of a bucket is written by one task, so no bucket folder holds
    # more files than slices.
    files = spark.read.parquet(f"{scratch_dir}/t").select(
        "_bucket", F.input_file_name().alias("f")
    ).distinct().groupBy("_bucket").count()
    assert files.agg(F.max("count")).first()[0] <= 3


def test_validation_folders_split_the_input(spark, odd, duck_odd, scratch_dir):
    run = quality.run_validation(spark, odd, f"{scratch_dir}/v")
    clean = spark.read.parquet(run.clean_path)
    held = spark.read.parquet(run.quarantine_path)
    assert clean.where(F.col("reason").isNotNull() | F.col("clean_species").isNull()).count() == 0
    assert held.where(F.col("reason").isNull()).count() == 0
    source_columns = spark.read.parquet(f"{odd}/flower_samples.parquet").columns
    assert set(source_columns) <= set(held.columns)
    assert "clean_species" in clean.columns
    total = duck_odd.execute("SELECT COUNT(*) FROM flower_samples").fetchone()[0]
    assert clean.count() + held.count() == total
    assert run.counts.agg(F.sum("n_rows")).first()[0] == total
