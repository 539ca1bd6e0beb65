"""Checks around the species classifier: doubtful labels, what measures matter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.ml import complete_rows, fit_classifier, score
from verdant.ml.models import PREDICTED, label_names
from verdant.operators import clean_label, with_positions
from verdant.schemas import MEASURES
from verdant.tables import read_table

N_GROUPS = 5


def suspect_labels(rows: DataFrame) -> DataFrame:
    """``rows`` judged by classifiers that never saw their specimen.

    Specimens form five groups; each is scored by a model of the other four.
    ``suggested`` is the most likely species, ``own_probability`` that of the
    row's own and ``suspect`` tells whether they differ. Case and outer white
    space of species don't matter.
    """
    rows = rows.withColumns(
        {"kind": clean_label("species"), "group": F.pmod("sample_id", F.lit(N_GROUPS))}
    )
    sizes = dict(rows.groupBy("group").count().collect())
    parts = []
    for group in sorted(sizes):
        own = rows.where(F.col("group") == group)
        if len(sizes) == 1:
            # No other specimens to learn from.
            nothing = {"suggested": F.lit(None).cast("string"), "own_probability": F.lit(0.0)}
            parts.append(own.withColumns(nothing))
            continue
        model = fit_classifier(rows.where(F.col("group") != group), "logistic", "kind", MEASURES)
        place = F.array_position(F.array(*map(F.lit, label_names(model))), F.col("kind"))
        chance = F.coalesce(F.get("probability", (place - 1).cast("int")), F.lit(0.0))
        scored = score(model, own, MEASURES, rows.columns)
        parts.append(scored.select(*rows.columns, F.col(PREDICTED).alias("suggested"), chance.alias("own_probability")))
    if not parts:
        parts = [rows.withColumns({"suggested": F.lit(None).cast("string"), "own_probability": F.lit(0.0)})]
    judged = reduce(DataFrame.unionByName, parts)
    return judged.withColumn("suspect", F.col("suggested") != F.col("kind")).drop("kind", "group")


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled measurement with the species that its measures suggest."""
    samples = complete_rows(read_table(spark, data_dir, "flower_samples"), "species", MEASURES)
    return suspect_labels(samples.select("sample_id", "received_at", "species", *MEASURES)).drop(*MEASURES)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far test accuracy falls when one measure is shuffled.

    Test rows stand in one random order. Shuffling a measure moves its values
    on by some places in that order, a different number for each measure.
    """
    samples = complete_rows(read_table(spark, data_dir, "flower_samples"), "species", MEASURES).select(
        "sample_id", "received_at", "species", *MEASURES
    )
    is_test = F.pmod("sample_id", F.lit(5)) == 0
    model = fit_classifier(samples.where(~is_test), "logistic", "species", MEASURES)
    keys = ["sample_id", "received_at"]
    order = [F.xxhash64(F.lit(42), *keys), *map(F.col, keys)]
    test = with_positions(samples.where(is_test), order, "pos").select("pos", "species", *MEASURES)
    n = test.count()

    def accuracy(rows: DataFrame) -> float | None:
        right = F.col(PREDICTED) == F.col("species")
        return score(model, rows, MEASURES, ["species"], with_probability=False).agg(F.avg(right.cast("double"))).first()[0]

    plain = accuracy(test)
    result = []
    for step, measure in enumerate(MEASURES, 1):
        moved = test.select(((F.col("pos") - 1 + step) % max(n, 1) + 1).alias("pos"), measure)
        shuffled = accuracy(test.drop(measure).join(moved, "pos"))
        result.append((measure, n, plain, shuffled, None if plain is None else plain - shuffled))
    return spark.createDataFrame(
        result, "feature string, n_test bigint, accuracy double, shuffled_accuracy double, importance double"
    )
