"""Gradient-boosted trees for several classes, on Spark.

Each round fits one regression tree per class, all classes together. With a
softmax objective they are fitted to the gradients of softmax cross-entropy,
following the second-order method of Chen and Guestrin, "XGBoost: A Scalable
Tree Boosting System" (KDD 2016); one-vs-rest ensembles are fitted to the
residuals of a binary loss per class.

1. Each feature is cut into at most as many bins as asked for, at approximate
   quantiles (one distributed sketch per feature).
2. Rows are replaced by their bin vector and label, grouped with a weight
   (row count). The grouped table is bounded by ``bins ** features * classes``
   rows whatever the input size, and every row of a group shares its leaf in
   every tree, so training on it gives exactly the trees training on the
   rows would. It is kept as NumPy blocks spread over the cluster.
3. Trees grow level by level: one small job sums gradients ``g`` and hessians
   ``h`` per class, node, feature and bin. Their size depends on the tree shape,
   not on the data, so the driver picks each node's split with the highest gain
   ``GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda)``.
4. A leaf's value is ``-eta G / (H + lambda)``. The blocks take their new margins
   along with the next round's first job and are checkpointed every few rounds,
   so their lineage stays short.

Scoring walks the stored trees with vectorised NumPy inside an Arrow-batched
pandas UDF on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.layout import persisted
from verdant.session import checkpoint_dir

_HESSIAN_FLOOR = 1e-16
_MIN_GAIN = 1e-12
_LEAST_GROUPS = 2_000
_GROUPS_PER_BLOCK = 25_000
_CHECKPOINT_ROUNDS = 10


class _BoostParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
):
    numRounds = Param(Params._dummy(), "numRounds", "boosting rounds", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each tree", TypeConverters.toInt)
    learningRate = Param(
        Params._dummy(), "learningRate", "shrinkage of each leaf (eta)", TypeConverters.toFloat
    )
    regLambda = Param(
        Params._dummy(), "regLambda", "L2 penalty on leaf values", TypeConverters.toFloat
    )
    minChildWeight = Param(
        Params._dummy(),
        "minChildWeight",
        "least hessian sum a child must keep",
        TypeConverters.toFloat,
    )
    numBins = Param(Params._dummy(), "numBins", "most bins per feature", TypeConverters.toInt)
    numClasses = Param(
        Params._dummy(),
        "numClasses",
        "class count; 0 takes the highest label + 1",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numRounds=50,
            maxDepth=6,
            learningRate=0.3,
            regLambda=1.0,
            minChildWeight=1.0,
            numBins=32,
            numClasses=0,
        )


def _softmax(margins: Column) -> Column:
    top = F.array_max(margins)
    exps = F.transform(margins, lambda m: F.exp(m - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)


def _quantile_cuts(rows: DataFrame, n_features: int, n_bins: int) -> list[list[float]]:
    """Sorted distinct cut points per feature, from one distributed sketch."""
    probs = [q / n_bins for q in range(1, n_bins)]
    sketch = rows.select(
        *[
            F.percentile_approx(F.col("x")[i], probs, 10_000).alias(f"c{i}")
            for i in range(n_features)
        ]
    ).first()
    return [sorted({float(v) for v in (sketch[i] or [])}) for i in range(n_features)]


def _bin(value: Column, feature_cuts: list[float], first: int = 0) -> Column:
    """How many of a feature's sorted cut points lie below ``value``, found by
    halving; ``first`` cut points are known to lie below it."""
    if not feature_cuts:
        return F.lit(first)
    mid = len(feature_cuts) // 2
    return F.when(
        value > feature_cuts[mid], _bin(value, feature_cuts[mid + 1 :], first + mid + 1)
    ).otherwise(_bin(value, feature_cuts[:mid], first))


def _group_by_bins(rows: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """Rows collapsed to one row per bin vector (``b0``, ``b1``, ...) and label,
    with the number of rows as its weight."""
    bins = [_bin(F.col("x")[i], c).alias(f"b{i}") for i, c in enumerate(cuts)]
    return (
        rows.select(*bins, "y")
        .groupBy(*[f"b{i}" for i in range(len(cuts))], "y")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def _blocks(groups: DataFrame, n_features: int, n_classes: int) -> RDD:
    """Groups as NumPy blocks (bins, label, weight, margins), one a partition."""

    def block(rows: Iterable) -> Iterator[tuple]:
        table = np.array([tuple(r) for r in rows], dtype=float)
        if len(table):
            bins = table[:, :n_features].astype(np.int32)
            labels = table[:, n_features].astype(np.int64)
            yield bins, labels, table[:, n_features + 1], np.zeros((len(table), n_classes))

    n_groups = groups.count()
    # Small tables still use every core; large ones get blocks of bounded size.
    busy = min(n_groups // _LEAST_GROUPS, groups.sparkSession.sparkContext.defaultParallelism)
    n_partitions = max(1, busy, math.ceil(n_groups / _GROUPS_PER_BLOCK))
    return groups.repartition(n_partitions).rdd.mapPartitions(block)


# The functions below return closures, not module functions, so that Spark ships
# them to the Python workers by value together with the arrays they use.


def _descent():
    """Closure walking rows down the levels of one tree per class."""

    def descend(bins: np.ndarray, feats: list[np.ndarray], thrs: list[np.ndarray], n_classes: int) -> np.ndarray:
        rows = (np.arange(len(bins)) * bins.shape[1])[:, None]
        classes = np.arange(n_classes)[None, :]
        node = np.zeros((len(bins), n_classes), dtype=np.int64)
        for feat, thr in zip(feats, thrs):
            at = classes * feat.shape[1] + node
            # No bin lies above the highest threshold, so unsplit nodes send rows left.
            limit = np.where(feat >= 0, thr, np.iinfo(np.int64).max)
            node = 2 * node + (bins.take(rows + np.maximum(feat, 0).take(at)) > limit.take(at))
        return node

    return descend


def _softmax_sums(hessian_floor: float = _HESSIAN_FLOOR):
    """Gradient and hessian of softmax cross-entropy per row and class."""

    def sums(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = np.exp(margins - margins.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        target = labels[:, None] == np.arange(margins.shape[1])
        w = weights[:, None]
        return w * (p - target), w * np.maximum(p * (1 - p), hessian_floor)

    return sums


def _one_vs_rest_sums(first_round: bool, n_classes: int):
    """Negative residual and weight per row and class, each class against the rest.

    Trees are fitted to the residuals of the loss ``2 log(1 + exp(-2 t F))`` for
    the target ``t`` of 1 or -1; the first tree is fitted to the targets. The
    classes repeat for every ensemble that grows.
    """

    def sums(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        target = np.where(labels[:, None] == np.arange(margins.shape[1]) % n_classes, 1.0, -1.0)
        residual = target if first_round else 4 * target / (1 + np.exp(2 * target * margins))
        w = np.broadcast_to(weights[:, None], margins.shape)
        return -w * residual, w

    return sums


def _histogram(blocks: RDD, sums, feats: list, thrs: list, n_classes: int, n_bins: int):
    """Gradient and hessian sums per class, node, feature and bin.

    Their size depends on the shape of the trees, not on the data.
    """
    descend = _descent()
    n_nodes = 1 << len(feats)

    def count(block: tuple) -> np.ndarray:
        bins, labels, weights, margins = block
        node = descend(bins, feats, thrs, n_classes)
        place = (np.arange(n_classes)[None, :] * n_nodes + node) * n_bins
        size = n_classes * n_nodes * n_bins
        out = np.empty((2, n_classes, n_nodes, bins.shape[1], n_bins))
        for total, values in zip(out, sums(margins, labels, weights)):
            for f in range(bins.shape[1]):
                cell = (place + bins[:, f, None]).ravel()
                total[:, :, f, :] = np.bincount(cell, values.ravel(), size).reshape(n_classes, n_nodes, n_bins)
        return out

    # Sums of few blocks meet on the driver at once, those of many in two steps.
    return blocks.map(count).treeReduce(lambda a, b: a + b, 1 if blocks.getNumPartitions() <= 32 else 2)


def _best_splits(G, H, lam: float, min_child: float, growing: np.ndarray):
    """Per class and node: feature, bin threshold and the children's sums.

    A node keeps no split (feature -1) when no threshold gains anything or
    leaves a child lighter than ``min_child``, or when its tree is no longer
    ``growing``.
    """
    g_tot = G[:, :, 0, :].sum(axis=2)
    h_tot = H[:, :, 0, :].sum(axis=2)
    gl = np.cumsum(G, axis=3)[..., :-1]
    hl = np.cumsum(H, axis=3)[..., :-1]
    gr = g_tot[:, :, None, None] - gl
    hr = h_tot[:, :, None, None] - hl
    ok = (hl >= min_child) & (hr >= min_child) & (hl > 0) & (hr > 0)
    # Empty nodes and children divide by zero; ``ok`` leaves them out.
    with np.errstate(divide="ignore", invalid="ignore"):
        parent = (g_tot**2 / (h_tot + lam))[:, :, None, None]
        gain = gl**2 / (hl + lam) + gr**2 / (hr + lam) - parent
    gain = np.where(ok, gain, -np.inf)
    k, n, f, t = gain.shape
    if t == 0:
        gain, t = np.full((k, n, f, 1), -np.inf), 1
        gl = hl = np.zeros((k, n, f, 1))
    flat = gain.reshape(k, n, f * t)
    best = flat.argmax(axis=2)
    best_gain = np.take_along_axis(flat, best[..., None], axis=2)[..., 0]
    split = (best_gain > _MIN_GAIN) & growing[:, None]
    feat = np.where(split, best // t, -1)
    thr = np.where(split, best % t, 0)
    ci, ni = np.meshgrid(np.arange(k), np.arange(n), indexing="ij")
    left_g = np.where(split, gl[ci, ni, np.maximum(feat, 0), thr], g_tot)
    left_h = np.where(split, hl[ci, ni, np.maximum(feat, 0), thr], h_tot)
    children_g = np.stack([left_g, g_tot - left_g], axis=2).reshape(k, 2 * n)
    children_h = np.stack([left_h, h_tot - left_h], axis=2).reshape(k, 2 * n)
    return feat, thr, children_g, children_h


def _grow_round(
    blocks: RDD, sums, n_bins: int, depths: np.ndarray, eta: np.ndarray, lam: float, min_child: float
) -> tuple[dict, RDD]:
    """Grow one tree per class, one small job a level; return the trees and the
    blocks with their new margins.

    ``depths`` and ``eta`` hold the depth and shrinkage of each class's tree.
    """
    n_classes, depth = len(depths), int(depths.max())
    feats, thrs = [], []
    for level in range(depth):
        G, H = _histogram(blocks, sums, feats, thrs, n_classes, n_bins)
        feat, thr, children_g, children_h = _best_splits(G, H, lam, min_child, depths > level)
        feats.append(feat)
        thrs.append(thr)
        if not (feat >= 0).any():
            # No node splits, so deeper levels would see the same rows and
            # split nothing either: every remaining level sends rows left.
            for deeper in range(level + 1, depth):
                feats.append(np.full((n_classes, 1 << deeper), -1))
                thrs.append(np.zeros((n_classes, 1 << deeper), dtype=int))
            break
    weight = children_h + lam
    values = np.where(weight > 0, -eta[:, None] * children_g / np.where(weight > 0, weight, 1.0), 0.0)
    leaves = np.zeros((n_classes, 1 << depth))
    leaves[:, np.arange(values.shape[1]) << (depth - 1 - level)] = values
    descend = _descent()

    def move(block: tuple) -> tuple:
        bins, labels, weights, margins = block
        node = descend(bins, feats, thrs, n_classes)
        return bins, labels, weights, margins + leaves[np.arange(n_classes)[None, :], node]

    return {"feat": feats, "thr": thrs, "leaf": leaves}, blocks.map(move)


def _ensemble_json(cuts: list[list[float]], rounds: list[dict], classes: slice, depth: int) -> str:
    """The trees of one ensemble, which grew up to ``depth`` among deeper ones."""
    trees = []
    for tree in rounds:
        # Below its own depth a tree splits nothing, so all rows went left there.
        below = tree["leaf"].shape[1] >> depth
        trees.append(
            {
                "feat": [f[classes].tolist() for f in tree["feat"][:depth]],
                "thr": [t[classes].tolist() for t in tree["thr"][:depth]],
                "leaf": tree["leaf"][classes, ::below].tolist(),
            }
        )
    return json.dumps({"cuts": cuts, "depth": depth, "trees": trees})


def _boost(
    dataset: DataFrame,
    features_col: str,
    label_col: str,
    n_classes: int,
    n_bins: int,
    n_rounds: int,
    depths: Sequence[int],
    min_child: float,
    lam: float,
    round_settings: Callable[[int, int], tuple],
) -> tuple[int, list[str]]:
    """Grow ``n_rounds`` trees per class; return the class count and the trees as JSON.

    One ensemble grows for each of ``depths``, all in the same jobs.
    ``round_settings`` gives, for a round and the class count, the gradient
    function and the shrinkage of each ensemble.
    """
    checkpoint_dir(dataset.sparkSession)
    rows = dataset.select(
        vector_to_array(F.col(features_col)).alias("x"), F.col(label_col).cast("int").alias("y")
    )
    n_features = rows.select(F.size("x")).first()[0]
    n_classes = n_classes or int(rows.agg(F.max("y")).first()[0]) + 1
    cuts = _quantile_cuts(rows, n_features, n_bins)
    most_bins = max(len(c) for c in cuts) + 1
    with persisted(_group_by_bins(rows, cuts)) as groups:
        blocks = _blocks(groups, n_features, n_classes * len(depths)).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    trees = []
    earlier = None
    for i in range(n_rounds):
        sums, etas = round_settings(i, n_classes)
        tree, moved = _grow_round(
            blocks, sums, most_bins, np.repeat(depths, n_classes), np.repeat(etas, n_classes), lam, min_child
        )
        trees.append(tree)
        moved.persist(StorageLevel.MEMORY_AND_DISK)
        if i % _CHECKPOINT_ROUNDS == _CHECKPOINT_ROUNDS - 1:
            moved.checkpoint()
        # The next round fills ``moved`` from ``blocks``, so only older ones can go.
        if earlier is not None:
            earlier.unpersist()
        earlier, blocks = blocks, moved
    for kept in (earlier, blocks):
        if kept is not None:
            kept.unpersist()
    return n_classes, [
        _ensemble_json(cuts, trees, slice(e * n_classes, (e + 1) * n_classes), depth) for e, depth in enumerate(depths)
    ]


class SoftmaxBoostClassifier(Estimator, _BoostParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator for jointly boosted multiclass trees (see module notes)."""

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        probabilityCol: str = "probability",
        rawPredictionCol: str = "rawPrediction",
        numRounds: int = 50,
        maxDepth: int = 6,
        learningRate: float = 0.3,
        regLambda: float = 1.0,
        minChildWeight: float = 1.0,
        numBins: int = 32,
        numClasses: int = 0,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, **kwargs):
        return self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "SoftmaxBoostModel":
        eta = self.getOrDefault(self.learningRate)
        n_classes, [trees] = _boost(
            dataset,
            self.getFeaturesCol(),
            self.getLabelCol(),
            self.getOrDefault(self.numClasses),
            self.getOrDefault(self.numBins),
            self.getOrDefault(self.numRounds),
            [self.getOrDefault(self.maxDepth)],
            self.getOrDefault(self.minChildWeight),
            self.getOrDefault(self.regLambda),
            lambda *_: (_softmax_sums(), [eta]),
        )
        return SoftmaxBoostModel(
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
            probabilityCol=self.getProbabilityCol(),
            rawPredictionCol=self.getRawPredictionCol(),
            numClasses=n_classes,
            treesJson=trees,
        )


class _ModelParams(HasFeaturesCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol):
    numClasses = Param(Params._dummy(), "numClasses", "class count", TypeConverters.toInt)
    treesJson = Param(
        Params._dummy(), "treesJson", "cut points and trees as JSON", TypeConverters.toString
    )


def _tree_arrays(spec: dict):
    """Arrays for scoring: per round, class and heap-ordered node.

    A node without a split has an infinite threshold, which sends rows left.
    """
    cuts, depth, rounds = spec["cuts"], spec["depth"], spec["trees"]
    shape = (len(rounds), len(rounds[0]["leaf"]) if rounds else 0)
    n_inner = (1 << depth) - 1
    feat = np.zeros((*shape, n_inner), dtype=np.int64)
    thr = np.full((*shape, n_inner), np.inf)
    leaf = np.zeros((*shape, 1 << depth))
    longest = max((len(c) for c in cuts), default=0) or 1
    padded = np.array([c + [np.inf] * (longest - len(c)) for c in cuts])
    for r, tree in enumerate(rounds):
        for level in range(depth):
            place = slice((1 << level) - 1, (2 << level) - 1)
            f = np.asarray(tree["feat"][level], dtype=np.int64)
            t = np.asarray(tree["thr"][level], dtype=np.int64)
            feat[r, :, place] = np.maximum(f, 0)
            thr[r, :, place] = np.where(f >= 0, padded[np.maximum(f, 0), t], np.inf)
        leaf[r] = np.asarray(tree["leaf"])
    return feat, thr, leaf, depth


def _margin_function(feat, thr, leaf, depth: int):
    """Closure summing leaf values per class for each row of a feature matrix.

    All trees are walked together, a few hundred rows at a time, so that the
    arrays in use stay in the processor's cache.
    """
    n_rounds, n_classes, n_inner = feat.shape
    trees = np.arange(n_rounds * n_classes)[None, :]
    feat, thr, leaf = feat.ravel(), thr.ravel(), leaf.ravel()

    def margins(x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(x), n_classes))
        for start in range(0, len(x), 256):
            part = np.ascontiguousarray(x[start : start + 256])
            first = (np.arange(len(part)) * part.shape[1])[:, None]
            place = np.broadcast_to(trees * n_inner, (len(part), trees.size))
            node = np.zeros(place.shape, dtype=np.int64)
            for _ in range(depth):
                at = place + node
                right = part.take(first + feat.take(at)) > thr.take(at)
                node = 2 * node + 1 + right
            values = leaf.take(trees * (n_inner + 1) + node - n_inner)
            out[start : start + 256] = values.reshape(len(part), n_rounds, n_classes).sum(axis=1)
        return out

    return margins


def _with_margins(dataset: DataFrame, features_col: str, trees_json: str) -> DataFrame:
    """Add ``_raw``, the margins of each class; null where a feature is missing."""
    walk = _margin_function(*_tree_arrays(json.loads(trees_json)))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def margins(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(xs.to_numpy()).astype(float)
        m = walk(x)
        bad = np.isnan(x).any(axis=1)
        return pd.Series([None if b else row for b, row in zip(bad, m)])

    return dataset.withColumn("_raw", margins(vector_to_array(F.col(features_col))))


class SoftmaxBoostModel(Model, _ModelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds raw margins, class probabilities and prediction."""

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        predictionCol: str = "prediction",
        probabilityCol: str = "probability",
        rawPredictionCol: str = "rawPrediction",
        numClasses: int = 0,
        treesJson: str = "{}",
    ) -> None:
        super().__init__()
        self._setDefault(
            featuresCol="features",
            predictionCol="prediction",
            probabilityCol="probability",
            rawPredictionCol="rawPrediction",
            numClasses=0,
            treesJson="{}",
        )
        self._set(**self._input_kwargs)

    @property
    def numClassesValue(self) -> int:
        return self.getOrDefault(self.numClasses)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = _with_margins(dataset, self.getFeaturesCol(), self.getOrDefault(self.treesJson))
        out = scored.withColumn("_prob", _softmax(F.col("_raw")))
        best = F.array_position(F.col("_prob"), F.array_max(F.col("_prob"))) - 1
        return (
            out.withColumn(self.getRawPredictionCol(), array_to_vector("_raw"))
            .withColumn(self.getProbabilityCol(), array_to_vector("_prob"))
            .withColumn(self.getPredictionCol(), best.cast("double"))
            .drop("_raw", "_prob")
        )


class OneVsRestBoostClassifier(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasMaxIter,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """One binary boosted-tree ensemble per class against the rest.

    The ensembles do not influence each other, so they grow side by side, one
    tree each per round, with the trees, loss and step size of ``GBTClassifier``.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each tree", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins per feature", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        rawPredictionCol: str = "rawPrediction",
        maxIter: int = 20,
        maxDepth: int = 5,
        stepSize: float = 0.1,
        maxBins: int = 32,
    ) -> None:
        super().__init__()
        self._setDefault(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneVsRestBoostModel":
        return self.fit_together(dataset, [{}])[0]

    def fit_together(self, dataset: DataFrame, param_maps: Sequence[dict]) -> list["OneVsRestBoostModel"]:
        """One model per parameter map, all grown in the same jobs.

        The maps may differ in depth, step size and number of trees. Each model
        is the one that a fit of its own would give; those that differ only in
        their number of trees share them.
        """
        each = [self.copy(p) for p in param_maps]
        settled = {(c.getFeaturesCol(), c.getLabelCol(), c.getOrDefault(c.maxBins)) for c in each}
        if len(settled) != 1:
            raise ValueError("models fitted together must share their columns and bins")
        [(features_col, label_col, n_bins)] = settled
        shapes = [(c.getOrDefault(c.maxDepth), c.getOrDefault(c.stepSize)) for c in each]
        kinds = sorted(set(shapes))
        _, trees = _boost(
            dataset,
            features_col,
            label_col,
            0,
            n_bins,
            max(c.getOrDefault(c.maxIter) for c in each),
            [depth for depth, _ in kinds],
            1.0,
            0.0,
            lambda i, k: (_one_vs_rest_sums(i == 0, k), [1.0 if i == 0 else step for _, step in kinds]),
        )
        return [
            OneVsRestBoostModel(
                featuresCol=features_col,
                predictionCol=c.getPredictionCol(),
                rawPredictionCol=c.getRawPredictionCol(),
                treesJson=trees[kinds.index(shape)],
            ).first_trees(c.getOrDefault(c.maxIter))
            for c, shape in zip(each, shapes)
        ]


@dataclass
class BinaryEnsemble:
    """The trees that tell one class from the rest."""

    label: int
    getNumTrees: int


class OneVsRestBoostModel(
    Model, HasFeaturesCol, HasPredictionCol, HasRawPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted ensembles; adds their margins and the class of the highest one."""

    treesJson = Param(
        Params._dummy(), "treesJson", "cut points and trees as JSON", TypeConverters.toString
    )

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        predictionCol: str = "prediction",
        rawPredictionCol: str = "rawPrediction",
        treesJson: str = "{}",
    ) -> None:
        super().__init__()
        self._setDefault(treesJson="{}")
        self._set(**self._input_kwargs)

    @property
    def models(self) -> list[BinaryEnsemble]:
        trees = json.loads(self.getOrDefault(self.treesJson))["trees"]
        return [BinaryEnsemble(label, len(trees)) for label in range(len(trees[0]["leaf"]) if trees else 0)]

    def first_trees(self, n: int) -> "OneVsRestBoostModel":
        """The model as it stood after ``n`` rounds."""
        spec = json.loads(self.getOrDefault(self.treesJson))
        return self.copy({self.treesJson: json.dumps({**spec, "trees": spec["trees"][:n]})})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = _with_margins(dataset, self.getFeaturesCol(), self.getOrDefault(self.treesJson))
        best = F.array_position(F.col("_raw"), F.array_max(F.col("_raw"))) - 1
        return (
            scored.withColumn(self.getRawPredictionCol(), array_to_vector("_raw"))
            .withColumn(self.getPredictionCol(), best.cast("double"))
            .drop("_raw")
        )
