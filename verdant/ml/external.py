"""Scoring with models that are not Spark stages.

Any model that maps a NumPy feature matrix to a score matrix can score a
DataFrame here. The model runs on the executors inside an Arrow-batched
pandas UDF, one batch of rows at a time; rows never travel to the driver, and
predictions stay attached to their own rows, so no positional re-alignment is
ever needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ScoreFn = Callable[[np.ndarray], np.ndarray]


def external_scores(feature_cols: Sequence[str], score_fn: ScoreFn) -> Column:
    """Per-row score array from ``score_fn`` applied to batches of features.

    ``score_fn`` receives an (n, d) float array and returns an (n, k) array.
    Rows with any missing feature get a null score array.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def scores(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        if x.shape[0] == 0:
            return pd.Series([], dtype=object)
        bad = np.isnan(x).any(axis=1)
        out = np.asarray(score_fn(np.where(bad[:, None], 0.0, x)), dtype=float)
        return pd.Series([None if b else row for b, row in zip(bad, out.tolist())])

    return scores(*[F.col(c) for c in feature_cols])


def linear_scorer(weights: Sequence[Sequence[float]], biases: Sequence[float]) -> ScoreFn:
    """Score function ``x @ W.T + b`` for fixed class weights and biases."""
    w = np.asarray(weights, dtype=float)
    b = np.asarray(biases, dtype=float)

    def apply(x: np.ndarray) -> np.ndarray:
        return x @ w.T + b

    return apply


def best_class(scores: Column) -> Column:
    """0-based index of the highest score; the first wins ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
