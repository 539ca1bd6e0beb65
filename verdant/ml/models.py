"""Classifier families, fitting, scoring and saving.

A fitted species classifier is a ``PipelineModel`` of: label index, vector
assembly, scaling, the model itself, and an ``IndexToString`` that turns the
predicted index back into a class name. It saves and loads as one unit.
Scoring skips the label index, so rows with a missing or unseen class can
still be scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.ml.boost import OneVsRestBoostClassifier, OneVsRestBoostModel, SoftmaxBoostClassifier
from verdant.ml.features import FEATURES, LABEL, feature_stages
from verdant.session import checkpoint_dir

PREDICTED = "predicted_species"

# Default settings of each family.
FAMILY_DEFAULTS = {
    "logistic": {"maxIter": 20, "regParam": 0.1, "elasticNetParam": 0.0},
    "ovr_gbt": {"maxIter": 50, "maxDepth": 5, "stepSize": 0.2},
    "neural": {"hidden": (32, 16), "maxIter": 50},
    "softmax_boost": {"numRounds": 50},
}

FAMILIES = tuple(FAMILY_DEFAULTS)

# Families that group equal rows once and grow their trees on the groups.
BOOSTED = ("ovr_gbt", "softmax_boost")


def family_estimator(
    family: str,
    n_classes: int,
    n_features: int,
    params: dict | None = None,
    seed: int = 42,
):
    """An unfitted classifier of ``family`` reading ``features``/``label``.

    Parameters given in ``params`` override the family defaults one by one.
    """
    if family not in FAMILY_DEFAULTS:
        raise ValueError(f"unknown model family {family!r}; choose from {FAMILIES}")
    p = {**FAMILY_DEFAULTS[family], **(params or {})}
    if family == "logistic":
        return LogisticRegression(
            featuresCol=FEATURES, labelCol=LABEL, family="multinomial", **p
        )
    if family == "ovr_gbt":
        return OneVsRestBoostClassifier(featuresCol=FEATURES, labelCol=LABEL, **p)
    if family == "neural":
        hidden = list(p.pop("hidden"))
        return MultilayerPerceptronClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            layers=[n_features, *hidden, n_classes],
            seed=seed,
            **p,
        )
    return SoftmaxBoostClassifier(
        featuresCol=FEATURES, labelCol=LABEL, numClasses=n_classes, **p
    )


def label_names(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOutputCol() == LABEL:
            return list(stage.labels)
    raise ValueError("the model has no label index stage")


def with_class_names(model: PipelineModel) -> PipelineModel:
    """Append the stage that names each predicted class."""
    namer = IndexToString(
        inputCol="prediction", outputCol=PREDICTED, labels=label_names(model)
    )
    return PipelineModel(stages=[*model.stages, namer])


def prepare_iterative_fit(spark, family: str) -> None:
    """Make sure long boosting fits can cut their lineage.

    They checkpoint their margins every few rounds. Setting the folder up front
    (from ``spark.checkpoint.dir``) means a lost executor costs at most a few
    rounds, not a replay of the whole fit.
    """
    if family in BOOSTED:
        checkpoint_dir(spark)


def training_partitions(df: DataFrame) -> int:
    """Partitions for an iterative fit: as many as the input's file splits.

    The number follows the size of the input alone, so it does not depend on
    how many executors are up when the fit starts, and a partition never holds
    more than a file split. No pass over the data is needed.
    """
    return max(1, df.rdd.getNumPartitions())


def fit_classifier(
    train: DataFrame,
    family: str,
    label_col: str,
    feature_cols: Sequence[str],
    params: dict | None = None,
    seed: int = 42,
) -> PipelineModel:
    """Fit feature stages and a ``family`` classifier on ``train``.

    The feature stages are fitted on ``train`` alone, so test rows never
    influence a fitted statistic. The columns in use are cached, for iterative
    fits spread over partitions sized for them, then released.
    """
    prepare_iterative_fit(train.sparkSession, family)
    rows = train.select(label_col, *feature_cols)
    # Boosting reads the rows a few times only, so they stay where they are.
    spread = rows if family in BOOSTED else rows.repartition(training_partitions(train))
    cached = spread.persist()
    try:
        features = Pipeline(stages=feature_stages(label_col, feature_cols)).fit(cached)
        n_classes = len(label_names(features))
        estimator = family_estimator(family, n_classes, len(feature_cols), params, seed)
        prepared = features.transform(cached)
        model = estimator.fit(prepared)
    finally:
        cached.unpersist()
    return with_class_names(PipelineModel(stages=[*features.stages, model]))


def fit_on_prepared(
    prepared: DataFrame,
    features: PipelineModel,
    family: str,
    n_features: int,
    params: dict | None = None,
    seed: int = 42,
) -> PipelineModel:
    """Fit a ``family`` classifier on rows already prepared by ``features``."""
    prepare_iterative_fit(prepared.sparkSession, family)
    n_classes = len(label_names(features))
    estimator = family_estimator(family, n_classes, n_features, params, seed)
    model = estimator.fit(prepared)
    return with_class_names(PipelineModel(stages=[*features.stages, model]))


def scoring_stages(model: PipelineModel) -> PipelineModel:
    """The model without its label index, for scoring rows of any class."""
    return PipelineModel(
        stages=[
            s
            for s in model.stages
            if not (isinstance(s, StringIndexerModel) and s.getOutputCol() == LABEL)
        ]
    )


def score(
    model: PipelineModel | Transformer,
    df: DataFrame,
    feature_cols: Sequence[str],
    keep: Sequence[str],
    with_probability: bool = True,
) -> DataFrame:
    """Class name and, where the model has them, class probabilities.

    Rows with any missing feature get null outputs. ``probability`` lists the
    classes in label-index order.
    """
    complete = F.lit(True)
    for c in feature_cols:
        complete = complete & F.col(c).isNotNull()
    scored = scoring_stages(model).transform(df)
    cols = [*keep, F.when(complete, F.col(PREDICTED)).alias(PREDICTED)]
    if with_probability:
        cols.append(
            F.when(complete, vector_to_array(F.col("probability"))).alias("probability")
        )
    return scored.select(*cols)


def has_probability(model: PipelineModel) -> bool:
    """One-vs-rest models give no class probabilities."""
    return not any(isinstance(s, OneVsRestBoostModel) for s in model.stages)
