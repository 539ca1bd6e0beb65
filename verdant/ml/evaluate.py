"""Quality measures for class predictions.

All measures come from one pass: a count per (label, prediction) pair. That
table has at most classes-squared rows, so everything after it is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """One row: n_rows, n_correct and their ratio.

    A null prediction, or a label the model never saw, counts as wrong.
    """
    correct = F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(correct.cast("long")).cast("bigint").alias("n_correct"),
    ).select(
        F.col("n_rows"),
        F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("accuracy"),
    )


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Rows per (label, prediction) pair."""
    return df.groupBy(
        F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def confusion_table(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence[str]
) -> DataFrame:
    """``species``, ``predicted_species`` and ``n_rows`` for every pair of
    ``classes``; labels and predictions are positions in that list."""
    names = F.array(*[F.lit(c) for c in classes])
    pairs = (
        df.sparkSession.range(1)
        .select(F.posexplode(names).alias("label", "species"))
        .select("*", F.posexplode(names).alias("prediction", "predicted_species"))
    )
    counts = confusion_counts(df, label_col, prediction_col)
    return pairs.join(counts, ["label", "prediction"], "left").select(
        "species", "predicted_species", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
    )


def class_measures(confusion: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Counts, precision, recall, F1 and false positive rate of each class.

    ``confusion`` is a table as ``confusion_table`` makes it. A ratio whose
    divisor is 0 is 0.
    """
    is_label = F.col("species") == F.col("class")
    is_predicted = F.col("predicted_species") == F.col("class")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0)).cast("bigint")

    counts = (
        confusion.withColumn("class", F.explode(F.array(*[F.lit(c) for c in classes])))
        .groupBy("class")
        .agg(
            rows_where(is_label).alias("n_label"),
            rows_where(is_predicted).alias("n_predicted"),
            rows_where(is_label & is_predicted).alias("n_correct"),
            rows_where(~is_label).alias("n_other"),
        )
    )
    correct, predicted, label = F.col("n_correct"), F.col("n_predicted"), F.col("n_label")
    return counts.select(
        F.col("class").alias("species"),
        "n_label",
        "n_predicted",
        "n_correct",
        _safe_ratio(correct, predicted).alias("precision"),
        _safe_ratio(correct, label).alias("recall"),
        _safe_ratio(2 * correct, predicted + label).alias("f1"),
        _safe_ratio(predicted - correct, F.col("n_other")).alias("false_positive_rate"),
    )


def log_loss(df: DataFrame, label_col: str, logits: Column, least: float = 1e-15) -> DataFrame:
    """One row: ``n_rows`` and the mean of -ln(p) over them, null without rows.

    p is the softmax of ``logits`` at the row's label, at least ``least``. The
    largest logit is subtracted first, so large ones don't overflow.
    """
    scored = df.select(F.col(label_col).cast("int").alias("label"), logits.alias("logits"))
    top = F.array_max("logits")
    total = F.aggregate("logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    loss = F.log(total) + top - F.col("logits")[F.col("label")]
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.least(loss, -F.log(F.lit(least)))).alias("log_loss"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def multiclass_metrics(
    spark: SparkSession, df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Accuracy, weighted precision, recall, F1 and false positive rate, and
    Hamming loss, as (metric, value) rows.

    Per class c with n_c labelled rows among N: precision is correct c over
    rows predicted c; recall is correct c over n_c; F1 is their harmonic mean;
    false positive rate is rows wrongly predicted c over N - n_c. Each
    weighted measure sums the per-class value times n_c / N over the labels
    present. Every ratio with a zero denominator is 0.
    """
    pairs = confusion_counts(df, label_col, prediction_col).persist()
    try:
        per_label = pairs.groupBy("label").agg(
            F.sum("n").alias("n_c"),
            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias(
                "tp"
            ),
        )
        per_pred = pairs.groupBy(F.col("prediction").alias("label")).agg(
            F.sum("n").alias("predicted")
        )
        total = pairs.agg(F.sum("n").alias("N"), F.sum(
            F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
        ).alias("correct")).first()
        n_all = float(total["N"] or 0)
        correct = float(total["correct"] or 0)
        joined = per_label.join(per_pred, "label", "left").fillna(0, subset=["predicted"])
        precision = _safe_ratio(F.col("tp"), F.col("predicted"))
        recall = _safe_ratio(F.col("tp"), F.col("n_c"))
        f1 = F.when(
            (precision + recall) > 0, 2 * precision * recall / (precision + recall)
        ).otherwise(F.lit(0.0))
        fpr = _safe_ratio(F.col("predicted") - F.col("tp"), F.lit(n_all) - F.col("n_c"))
        weight = F.col("n_c") / F.lit(n_all) if n_all else F.lit(0.0)
        weighted = joined.agg(
            F.sum(weight * precision).alias("weighted_precision"),
            F.sum(weight * recall).alias("weighted_recall"),
            F.sum(weight * f1).alias("weighted_f1"),
            F.sum(weight * fpr).alias("weighted_false_positive_rate"),
        ).first()
    finally:
        pairs.unpersist()
    acc = correct / n_all if n_all else 0.0
    rows = [
        ("accuracy", acc),
        ("weighted_precision", float(weighted["weighted_precision"] or 0.0)),
        ("weighted_recall", float(weighted["weighted_recall"] or 0.0)),
        ("weighted_f1", float(weighted["weighted_f1"] or 0.0)),
        (
            "weighted_false_positive_rate",
            float(weighted["weighted_false_positive_rate"] or 0.0),
        ),
        ("hamming_loss", 1.0 - acc),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
