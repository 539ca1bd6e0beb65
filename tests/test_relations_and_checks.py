"""Travelling parties, doubtful labels and feature importance, on made-up rows
and on the stored tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.operators import shared_key_groups
from verdant.plans import model_checks, relations
from verdant.schemas import MEASURES


def _parties(passengers) -> dict[int, int]:
    """Smallest id of every passenger's party, by merging sets one at a time."""
    parent = {p["passenger_id"]: p["passenger_id"] for p in passengers}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holder: dict[tuple[str, str], int] = {}
    for p in passengers:
        codes = [("t", p["ticket"])] if p["ticket"].strip(" ") else []
        codes += [("c", c) for c in (p["cabin"] or "").split(" ") if c]
        for code in codes:
            a, b = top(p["passenger_id"]), top(holder.setdefault(code, p["passenger_id"]))
            parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in parent}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_parties_equal_merged_sets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    passengers = spark.read.parquet(f"{folder}/passengers.parquet").collect()
    want = _parties(passengers)
    sizes = Counter(want.values())
    saved = Counter(want[p["passenger_id"]] for p in passengers if p["survived"] == 1)
    got = relations.travel_party_job(spark, folder).collect()
    assert {tuple(r) for r in got} == {(i, p, sizes[p], saved[p]) for i, p in want.items()}
    assert len(got) == len(passengers)


def test_long_chains_are_one_group(spark):
    links = [(i, k) for i in range(300) for k in (i, i + 1)] + [(900, 5000), (901, 5000), (902, 6000)]
    got = dict(shared_key_groups(spark.createDataFrame(links, "id long, key long")).collect())
    assert got == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900, 902: 902}


def test_replaced_labels_are_suspected(spark, sf0001):
    samples = spark.read.parquet(f"{sf0001}/flower_samples.parquet").dropna(subset=["species", *MEASURES])
    # Made-up errors: one specimen in fifty gets another species.
    other = F.when(F.lower(F.trim("species")) == "setosa", "virginica").otherwise("setosa")
    wrong = F.xxhash64("sample_id") % 50 == 0
    rows = samples.select("sample_id", F.when(wrong, other).otherwise(F.col("species")).alias("species"), *MEASURES)
    judged = model_checks.suspect_labels(rows).withColumn("wrong", wrong).toPandas()
    assert len(judged) == samples.count()
    assert judged["suspect"].mean() <= 0.12
    assert judged.loc[judged["wrong"], "suspect"].mean() >= 0.8
    assert judged["own_probability"].between(0, 1).all()


def test_labels_without_other_specimens(spark):
    schema = "sample_id long, species string, " + ", ".join(f"{m} double" for m in MEASURES)
    alone = spark.createDataFrame([(5, "a", 1.0, 1.0, 1.0, 1.0), (10, "b", 2.0, 1.0, 1.0, 1.0)], schema)
    for row in model_checks.suspect_labels(alone).collect():
        assert row["suggested"] is None and row["suspect"] is None and row["own_probability"] == 0
    assert model_checks.suspect_labels(alone.limit(0)).count() == 0
    # One species among the others: it is suggested with certainty.
    two = spark.createDataFrame([(1, "a ", 1.0, 1.0, 1.0, 1.0), (2, "B", 2.0, 1.0, 1.0, 1.0)], schema)
    got = {r["sample_id"]: (r["suggested"], r["suspect"], r["own_probability"]) for r in model_checks.suspect_labels(two).collect()}
    assert got == {1: ("b", True, 0.0), 2: ("a", True, 0.0)}


def test_petals_matter_most(spark, sf0001):
    got = model_checks.feature_importance_job(spark, sf0001).toPandas().set_index("feature")
    assert list(got.index) == MEASURES and got["n_test"].nunique() == got["accuracy"].nunique() == 1
    assert got["accuracy"].iloc[0] >= 0.9
    petals, sepals = got.loc[MEASURES[2:], "importance"], got.loc[MEASURES[:2], "importance"]
    assert petals.min() >= 0.05 and sepals.max() < petals.min()
