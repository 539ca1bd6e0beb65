"""Splits, features, the softmax booster, metrics and model floors."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from verdant.ml import (
    OneVsRestBoostClassifier,
    SoftmaxBoostClassifier,
    family_estimator,
    fit_classifier,
    multiclass_metrics,
    quantile_cuts,
    score,
)
from verdant.plans import classify
from verdant.schemas import MEASURES


def test_quantile_cuts_are_close_in_rank(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    cuts = quantile_cuts(samples, MEASURES, 32).collect()
    assert len(cuts) == 4 * 31
    for feature in MEASURES:
        values = np.sort(
            np.array([r[0] for r in samples.select(feature).collect() if r[0] is not None])
        )
        n = len(values)
        mine = sorted((r["q"], r["cut"]) for r in cuts if r["feature"] == feature)
        assert all(x[1] <= y[1] for x, y in zip(mine, mine[1:]))
        for q, cut in mine:
            target = math.ceil(q * n / 32)
            lo = np.searchsorted(values, cut, side="left") + 1
            hi = np.searchsorted(values, cut, side="right")
            assert hi >= lo, "cut must be a value of the feature"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _toy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label, centre in enumerate([(0.0, 0.0), (3.0, 0.0), (0.0, 3.0)]):
        for _ in range(60):
            x = rng.normal(centre, 0.7)
            rows.append((float(x[0]), float(x[1]), float(label)))
    df = spark.createDataFrame(rows, "a double, b double, label double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def _numpy_round(x, y, cuts, k, depth, eta, lam, min_child):
    """One boosting round from zero margins, written out directly."""
    bins = np.stack([np.searchsorted(np.asarray(c), x[:, j], side="left") for j, c in enumerate(cuts)], 1)
    p = np.full((len(y), k), 1.0 / k)
    margins = np.zeros((len(y), k))
    for c in range(k):
        g = p[:, c] - (y == c)
        h = np.maximum(p[:, c] * (1 - p[:, c]), 1e-16)
        node = np.zeros(len(y), dtype=int)
        for _ in range(depth):
            new_node = node * 2
            for nd in np.unique(node):
                m = node == nd
                G, H = g[m].sum(), h[m].sum()
                best = (1e-12, None, None)
                for j in range(x.shape[1]):
                    for t in range(len(cuts[j])):
                        left = m & (bins[:, j] <= t)
                        right = m & (bins[:, j] > t)
                        hl, hr = h[left].sum(), h[right].sum()
                        if hl < min_child or hr < min_child or hl <= 0 or hr <= 0:
                            continue
                        gl, gr = g[left].sum(), g[right].sum()
                        gain = gl**2 / (hl + lam) + gr**2 / (hr + lam) - G**2 / (H + lam)
                        if gain > best[0]:
                            best = (gain, j, t)
                if best[1] is not None:
                    go = m & (bins[:, best[1]] > best[2])
                    new_node[go] += 1
            node = new_node
        for nd in np.unique(node):
            m = node == nd
            margins[m, c] = -eta * g[m].sum() / (h[m].sum() + lam)
    return margins


def test_booster_round_matches_numpy(spark):
    data = _toy(spark)
    model = SoftmaxBoostClassifier(numRounds=1, maxDepth=2, numBins=8).fit(data)
    spec = json.loads(model.getOrDefault(model.treesJson))
    local = data.select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r["x"] for r in local])
    y = np.array([int(r["label"]) for r in local])
    want = _numpy_round(x, y, spec["cuts"], 3, 2, 0.3, 1.0, 1.0)
    got = np.array(
        [r[0] for r in model.transform(data).select(vector_to_array("rawPrediction")).collect()]
    )
    assert np.allclose(got, want, atol=1e-9)


def test_booster_learns_saves_and_reloads(spark, scratch_dir):
    data = _toy(spark)
    pipeline = Pipeline(stages=[SoftmaxBoostClassifier(numRounds=10, maxDepth=3)])
    model = pipeline.fit(data)
    scored = model.transform(data)
    acc = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
    assert acc > 0.9
    sums = scored.select(
        F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, v: a + v)
    ).collect()
    assert all(abs(r[0] - 1) < 1e-9 for r in sums)
    model.write().overwrite().save(f"{scratch_dir}/m")
    again = PipelineModel.load(f"{scratch_dir}/m").transform(data)
    before = [r[0] for r in scored.orderBy("a", "b").select("prediction").collect()]
    after = [r[0] for r in again.orderBy("a", "b").select("prediction").collect()]
    assert before == after


def _jobs(spark, group: str, fit) -> int:
    spark.sparkContext.setJobGroup(group, group)
    fit()
    count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return count


@pytest.mark.parametrize("family", ["ovr_gbt", "softmax_boost"])
def test_a_boosting_round_runs_one_job_per_level(spark, family):
    data = _toy(spark)
    rounds, depth = ("maxIter" if family == "ovr_gbt" else "numRounds"), 2
    few, many = (
        _jobs(spark, f"{family}-{n}", lambda: family_estimator(family, 3, 2, {rounds: n, "maxDepth": depth}).fit(data))
        for n in (1, 4)
    )
    assert many - few <= 3 * depth


def test_one_vs_rest_trees_match_mllib(spark):
    data = _toy(spark).selectExpr("round(a) AS a", "round(b) AS b", "label")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(data)
    mine = OneVsRestBoostClassifier(maxIter=5, maxDepth=2, stepSize=0.2).fit(data)
    gbt = GBTClassifier(maxIter=5, maxDepth=2, stepSize=0.2)
    theirs = OneVsRest(classifier=gbt).fit(data)
    columns = ["a", "b", "label", vector_to_array("rawPrediction").alias("m")]
    got, want = (
        np.array([r["m"] for r in m.transform(data.coalesce(1)).select(*columns).collect()]) for m in (mine, theirs)
    )
    # Both give the margin of each class.
    assert np.allclose(got, want, atol=1e-6)


def test_metrics_match_mllib(spark):
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 4 + [(2.0, 0.0)] * 3 + [(2.0, 2.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    mine = {r["metric"]: r["value"] for r in multiclass_metrics(spark, df, "label", "prediction").collect()}
    names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "weightedFMeasure",
        "weighted_false_positive_rate": "weightedFalsePositiveRate",
        "hamming_loss": "hammingLoss",
    }
    for mine_name, mllib_name in names.items():
        ev = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert mine[mine_name] == pytest.approx(ev.evaluate(df), abs=1e-12), mine_name


def test_feature_prep_uses_training_rows_only(spark, sf001):
    out = classify.feature_prep_fit(spark, sf001)
    train = out.where(F.col("side") == "train").select(
        *[F.col("features")[i].alias(f"f{i}") for i in range(4)]
    )
    stats = train.agg(*[F.avg(f"f{i}") for i in range(4)], *[F.stddev_samp(f"f{i}") for i in range(4)]).first()
    assert all(abs(stats[i]) < 1e-9 for i in range(4))
    assert all(abs(stats[4 + i] - 1) < 1e-9 for i in range(4))


def test_logistic_reaches_floor_and_masks_missing(spark, sf001):
    out = classify.train_logistic(spark, sf001)
    acc = out.where(F.col("predicted_species") == F.col("species")).count() / out.count()
    assert acc >= 0.9
    scored = classify.score_table(spark, sf001)
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    assert scored.count() == samples.count()
    incomplete = scored.join(
        samples.where(" OR ".join(f"{m} IS NULL" for m in MEASURES)).select(
            "sample_id", "received_at"
        ).distinct(),
        ["sample_id", "received_at"],
    )
    assert incomplete.where(F.col("predicted_species").isNotNull()).count() == 0


def test_label_ties_order_by_text_and_unseen_classes_still_score(spark):
    rows = []
    for i in range(40):
        rows.append((f"b{i}", "b", float(i % 4), 0.0))
        rows.append((f"a{i}", "a", 10.0 + i % 4, 1.0))
        rows.append((f"C{i}", "C", 20.0 + i % 4, 2.0))
    train = spark.createDataFrame(rows, "id string, kind string, x1 double, x2 double")
    model = fit_classifier(train, "logistic", "kind", ["x1", "x2"])
    # Equal counts: code-point order puts upper case first.
    assert list(model.stages[0].labels) == ["C", "a", "b"]
    # Made-up rows: a class the model never saw, a missing class, a missing feature.
    new = spark.createDataFrame(
        [("z1", "zzz", 21.0, 2.0), ("z2", None, 1.0, 0.0), ("z3", "a", None, 1.0)],
        "id string, kind string, x1 double, x2 double",
    )
    got = {r["id"]: r["predicted_species"] for r in score(model, new, ["x1", "x2"], ["id"]).collect()}
    assert got == {"z1": "C", "z2": "b", "z3": None}
