"""Species classification on Spark: splits, features, four model families,
scoring, evaluation and tuning. Only model-sized data (class lists, moments,
histograms, metrics) ever reaches the driver."""

from verdant.ml.boost import (
    OneVsRestBoostClassifier,
    OneVsRestBoostModel,
    SoftmaxBoostClassifier,
    SoftmaxBoostModel,
)
from verdant.ml.evaluate import accuracy, confusion_counts, multiclass_metrics
from verdant.ml.external import best_class, external_scores, linear_scorer
from verdant.ml.features import complete_rows, feature_stages, fit_features, quantile_cuts
from verdant.ml.models import (
    FAMILIES,
    family_estimator,
    fit_classifier,
    fit_on_prepared,
    score,
    scoring_stages,
)

__all__ = [
    "FAMILIES",
    "OneVsRestBoostClassifier",
    "OneVsRestBoostModel",
    "SoftmaxBoostClassifier",
    "SoftmaxBoostModel",
    "accuracy",
    "best_class",
    "complete_rows",
    "confusion_counts",
    "external_scores",
    "family_estimator",
    "feature_stages",
    "fit_classifier",
    "fit_features",
    "fit_on_prepared",
    "linear_scorer",
    "multiclass_metrics",
    "quantile_cuts",
    "score",
    "scoring_stages",
]
