"""Phrases, benchmark passages and hard negatives against direct computations.

All texts and vectors are made up here.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import support
from verdant.llm import collocations, contamination, hard_negatives

WORDS = "amber birch cedar dune ember fjord grove heath inlet joint".split()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_match_sql(spark, folder):
    path = support.data_dir(folder)
    con = support.duck(path)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    support.assert_same_rows(collocations.mine_collocations(docs), con, collocations.reference_sql())


def test_later_waves_give_the_same_phrases(spark, monkeypatch):
    """A short frontier leaves languages open, so they need further waves."""
    docs = spark.read.parquet(f"{support.data_dir('sf0.01')}/documents.parquet")
    want = collocations.mine_collocations(docs, top=40).collect()
    monkeypatch.setattr(collocations, "AHEAD", 0.1)
    monkeypatch.setattr(collocations, "FURTHER", 3)
    assert sorted(collocations.mine_collocations(docs, top=40).collect()) == sorted(want)


def test_phrases_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n long")
    assert collocations.mine_collocations(docs).count() == 0


def _hits(text: str | None, items: list[tuple[str, str | None]], window: int) -> tuple[int, int, list[str]]:
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for name, item in items:
        of = words(item)
        size = min(window, len(of))
        for i in range(len(of) - size + 1 if of else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == of[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [contamination.BLOCK, 300])
def test_leaks_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    rng = random.Random(5)
    items = [(str(i), " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))) for i in range(20)]
    items += [("20", items[3][1].upper()), ("21", None), ("22", "?!"), ("23", "zwölf Boote")]
    texts = [None, "", "zwölf, Boote!", "amber " * 3000]
    for i in range(60):
        text = rng.choices(WORDS, k=rng.randint(0, 40))
        if i % 3 == 0:
            text[5:5] = items[i % 20][1].split()
        texts.append("; ".join(text))
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_leaks(docs.withColumn("leaks", F.lit(1)), benchmark, window=6).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        leaks = row["leaks"]
        assert (leaks["n_words"], leaks["n_hit"], leaks["items"]) == _hits(texts[row["doc_id"]], items, 6)
    kept = contamination.remove_leaked(docs, benchmark, window=6)
    assert kept.columns == ["doc_id", "text"]
    assert kept.count() == sum(r["leaks"]["n_hit"] == 0 for r in found)


def test_longest_match_and_where_it_is(spark):
    docs = spark.createDataFrame([(1, "so it goes: one two three four five, and six")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, "zero one two three four five six")], "item_id int, text string")
    [row] = contamination.find_leaks(docs, benchmark, window=3).collect()
    assert [tuple(m) for m in row["leaks"]["matches"]] == [("9", 1, 3, 5)]
    none = benchmark.where("item_id = 0")
    assert contamination.find_leaks(docs, none).first()["leaks"]["n_hit"] == 0


def _negatives(rows: list[tuple[int, list[float], int]]) -> set[tuple]:
    """Negatives by comparing every anchor with every row."""
    usable = {}
    for i, x, label in rows:
        if i is not None and label is not None and x is not None:
            if all(c is not None and math.isfinite(c) for c in x):
                usable[i] = (label, [math.floor(256 * c) for c in x])
    out = set()
    for a, (label, x) in usable.items():
        if a % 4:
            continue
        scores = sorted(
            (-sum(p * q for p, q in zip(x, y)), i, other)
            for i, (other, y) in usable.items()
            if i != a and len(x) == len(y)
        )
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scores if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits[:3])}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "RUN", 16)
    monkeypatch.setattr(hard_negatives, "GATHERED", 500)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 12))
    rows = [
        (i, (centres[i % 6] + rng.normal(size=12) * 0.2).round(2).tolist(), int(rng.integers(3))) for i in range(300)
    ]
    # Copies, large vectors, another length, zeros and rows that take no part.
    rows += [(300 + i, rows[8][1], i % 3) for i in range(30)]
    rows += [(400 + i, [x * 1e5 for x in rows[i][1]], i % 2) for i in range(20)]
    rows += [(500 + i, rows[i][1][:5], i % 2) for i in range(40)]
    rows += [(600, [0.0] * 12, 1), (604, [], 1), (608, None, 1), (612, rows[0][1], None)]
    rows += [(616, [float("nan")] * 12, 1), (620, [None] * 12, 1), (None, rows[0][1], 1), rows[4]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in found} == _negatives(rows)
    assert len(found) == len(set(found))


def test_near_runs_only_are_scored(monkeypatch):
    """Runs whose bounds miss the wanted scores are passed over."""
    rng = np.random.default_rng(7)
    steps = np.floor(256 * np.repeat(np.eye(8), 50, axis=0) + rng.normal(size=(400, 8)))
    norm = np.linalg.norm(steps, axis=1)
    angles = np.arccos(np.clip(steps / norm[:, None], -1, 1))
    rows = hard_negatives._Rows(np.arange(400), np.zeros(400), steps, norm, angles)
    for first in range(0, 400, 50):
        run = rows.part(slice(first, first + 50))
        least, most = rows.bounds(run)
        scores = rows.scores(run)
        assert (scores.min(axis=1) >= least).all() and (scores.max(axis=1) <= most).all()
        assert (most < 0.5 * 256**2).sum() == 350


def test_negatives_of_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).count() == 0
