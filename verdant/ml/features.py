"""Feature preparation: label index, vector assembly, scaling, quantile cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "label"
ASSEMBLED = "features_assembled"
FEATURES = "features"


def complete_rows(
    df: DataFrame, label_col: str | None, feature_cols: Sequence[str]
) -> DataFrame:
    """Rows whose label (when given) and every feature are known."""
    cond = F.col(label_col).isNotNull() if label_col else F.lit(True)
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def feature_stages(
    label_col: str,
    feature_cols: Sequence[str],
    handle_invalid_label: str = "error",
) -> list:
    """Unfitted stages: label index, assembly, standardisation.

    - The label index orders classes by falling frequency; equal counts are
      ordered by the label text.
    - The assembler packs the features in the given order; a missing value
      becomes NaN (and its prediction is masked later) instead of an error.
    - The scaler subtracts the mean and divides by the sample standard
      deviation; a constant feature becomes 0.
    """
    return [
        StringIndexer(
            inputCol=label_col,
            outputCol=LABEL,
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid_label,
        ),
        VectorAssembler(
            inputCols=list(feature_cols), outputCol=ASSEMBLED, handleInvalid="keep"
        ),
        StandardScaler(inputCol=ASSEMBLED, outputCol=FEATURES, withMean=True, withStd=True),
    ]


def fit_features(
    train: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit the feature stages on training rows only.

    Only class counts and per-feature moments reach the driver.
    """
    return Pipeline(stages=feature_stages(label_col, feature_cols)).fit(train)


def quantile_cuts(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_bins: int = 32,
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate cut points dividing each feature into ``n_bins`` equal bins.

    One row per feature and ``q`` in ``1..n_bins-1``: ``cut`` is a value of the
    feature whose rank is within ``1/accuracy`` of the relative rank
    ``q / n_bins``. All features are sketched in one pass over the rows, and
    only the sketches of the tasks are shuffled.
    """
    probs = [q / n_bins for q in range(1, n_bins)]
    sketches = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in feature_cols]
    )
    cuts = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("cuts")) for c in feature_cols])
    return (
        sketches.select(F.inline(cuts))
        .select("feature", F.posexplode("cuts").alias("pos", "cut"))
        .select("feature", (F.col("pos") + 1).cast("int").alias("q"), "cut")
    )
