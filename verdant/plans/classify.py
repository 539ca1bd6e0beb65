"""Species classification jobs on the measurement table.

Labelled rows are measurement rows whose species and four measures are all
known; the label is the species exactly as stored, so case and white-space
variants are classes of their own. Two splits are used:

- the jobs (``*_job``) draw a repeatable random 80/20 split, seed 42;
- the single-model tasks use a fixed split: ``sample_id % 5 == 0`` is test.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.ml import (
    best_class,
    complete_rows,
    correct_rate,
    external_scores,
    fit_classifier,
    fit_features,
    fit_on_prepared,
    linear_scorer,
    multiclass_metrics,
    quantile_cuts,
    score,
    tune,
    with_side,
)
from verdant.ml.evaluate import accuracy as accuracy_table
from verdant.ml.evaluate import class_measures, confusion_table, log_loss
from verdant.ml.features import FEATURES
from verdant.ml.models import PREDICTED, has_probability, scoring_stages, training_partitions
from verdant.operators import persisted
from verdant.schemas import MEASURES
from verdant.session import fresh_dir
from verdant.sources import read_partitioned, write_partitioned
from verdant.tables import read_table

KEYS = ["sample_id", "received_at"]
LABEL_COL = "species"

# The three canonical species, in class-index order.
CANONICAL_SPECIES = ["setosa", "versicolor", "virginica"]

# A fixed linear scorer over [sepal_length, sepal_width, petal_length,
# petal_width]: one weight row and bias per canonical species.
FIXED_WEIGHTS = [[0.0, 0.0, -1.0, 0.0], [0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]]
FIXED_BIASES = [2.5, 0.0, -4.85]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows with species and all four measures known."""
    samples = read_table(spark, data_dir, "flower_samples").select(
        *KEYS, LABEL_COL, *MEASURES
    )
    return complete_rows(samples, LABEL_COL, MEASURES)


def modulo_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows have ``sample_id % 5 != 0``; the rest are test rows."""
    is_test = F.pmod(F.col("sample_id"), F.lit(5)) == 0
    return rows.where(~is_test), rows.where(is_test)


def random_split(rows: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Repeatable random 80/20 split (see ``verdant.ml.split``)."""
    sided = with_side(rows, (0.8, 0.2), seed)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )


# ---------------------------------------------------------------- features


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Every measurement row marked 'train' or 'test', about 80/20.

    The side comes from a hash of the seed and the row's key (specimen and
    receipt time), so it is the same on every run and any partitioning.
    Rows with equal keys are exact repeats of one delivery, so repeats still
    land together, and only the two key columns are read from storage.
    """
    keys = read_table(spark, data_dir, "flower_samples").select(*KEYS)
    return with_side(keys, (0.8, 0.2), seed)



def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class number of each species value, by falling frequency.

    Equal counts are ordered by the value's text. The index is fitted with
    ``StringIndexer``; the per-value counts come from one grouping.
    """
    rows = read_table(spark, data_dir, "flower_samples").select(LABEL_COL).where(
        F.col(LABEL_COL).isNotNull()
    )
    indexer = StringIndexer(
        inputCol=LABEL_COL, outputCol="label_index", stringOrderType="frequencyDesc"
    ).fit(rows)
    counts = rows.groupBy(LABEL_COL).agg(F.count(F.lit(1)).alias("n_rows"))
    return indexer.transform(counts).select(LABEL_COL, "n_rows", "label_index")


SPECIES_INDEX_SQL = """
SELECT species, COUNT(*) AS n_rows,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, species) - 1 AS DOUBLE) AS label_index
FROM flower_samples WHERE species IS NOT NULL GROUP BY species
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures of each complete row packed into one vector."""
    rows = complete_rows(read_table(spark, data_dir, "flower_samples"), None, MEASURES)
    assembled = VectorAssembler(inputCols=MEASURES, outputCol="vec").transform(rows)
    return assembled.select(*KEYS, vector_to_array("vec").alias("features"))


MEASURE_VECTORS_SQL = """
SELECT sample_id, received_at,
       [sepal_length, sepal_width, petal_length, petal_width] AS features
FROM flower_samples
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures standardised by mean and sample deviation."""
    rows = complete_rows(read_table(spark, data_dir, "flower_samples"), None, MEASURES)
    assembled = VectorAssembler(inputCols=MEASURES, outputCol="vec").transform(rows)
    scaler = StandardScaler(inputCol="vec", outputCol="scaled_vec", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    return scaled.select(*KEYS, vector_to_array("scaled_vec").alias("scaled"))


def _scaled_sql(where: str) -> str:
    stats = ", ".join(
        f"AVG({m}) OVER () AS mean_{m}, STDDEV_SAMP({m}) OVER () AS sd_{m}" for m in MEASURES
    )
    scaled = ", ".join(
        f"CASE WHEN sd_{m} = 0 THEN 0.0 ELSE ({m} - mean_{m}) / sd_{m} END" for m in MEASURES
    )
    return (
        f"SELECT sample_id, received_at, [{scaled}] AS scaled FROM "
        f"(SELECT sample_id, received_at, {', '.join(MEASURES)}, {stats} "
        f"FROM flower_samples WHERE {where})"
    )


STANDARDISED_MEASURES_SQL = _scaled_sql(
    " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
)


def feature_prep_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index and scaling fitted on training rows, applied to all rows.

    A test species absent from training gets a null label.
    """
    rows = labelled_rows(spark, data_dir).withColumn(
        "side",
        F.when(F.pmod(F.col("sample_id"), F.lit(5)) == 0, "test").otherwise("train"),
    )
    fitted = fit_features(rows.where(F.col("side") == "train"), LABEL_COL, MEASURES)
    indexer, assembler, scaler = fitted.stages
    labels = list(indexer.labels)
    known = F.array(*[F.lit(x) for x in labels])
    position = F.array_position(known, F.col(LABEL_COL))
    prepared = PipelineModel(stages=[assembler, scaler]).transform(rows)
    return prepared.select(
        *KEYS,
        "side",
        F.when(position > 0, (position - 1).cast("double")).alias("label"),
        vector_to_array(FEATURES).alias("features"),
    )


def feature_quantile_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 32
) -> DataFrame:
    """Approximate cut points dividing each measure into ``n_bins`` bins."""
    return quantile_cuts(read_table(spark, data_dir, "flower_samples"), MEASURES, n_bins)


# ------------------------------------------------------------- single models


def _test_predictions(
    spark: SparkSession, data_dir: str, family: str, params: dict | None = None
) -> DataFrame:
    train, test = modulo_split(labelled_rows(spark, data_dir))
    model = fit_classifier(train, family, LABEL_COL, MEASURES, params)
    return score(
        model, test, MEASURES, [*KEYS, LABEL_COL], with_probability=has_probability(model)
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression: test rows with class probabilities."""
    return _test_predictions(spark, data_dir, "logistic")


def train_ovr_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree ensemble per class against the rest: test predictions."""
    return _test_predictions(spark, data_dir, "ovr_gbt")


def train_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network 4-32-16-k with softmax output: test rows with
    probabilities. Training rows stay distributed (L-BFGS over partitions)."""
    return _test_predictions(spark, data_dir, "neural")


def train_softmax_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly boosted multiclass trees: test rows with probabilities."""
    return _test_predictions(spark, data_dir, "softmax_boost")


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic classifier applied to every measurement row.

    Rows with a missing measure get null class and probabilities.
    """
    train, _ = modulo_split(labelled_rows(spark, data_dir))
    model = fit_classifier(train, "logistic", LABEL_COL, MEASURES)
    samples = read_table(spark, data_dir, "flower_samples")
    return score(model, samples, MEASURES, KEYS)


def model_roundtrip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save the logistic classifier with its feature stages, reload it, and
    score the test rows with both copies in one pass over the rows."""
    target = path or fresh_dir(spark, "logistic-model")
    train, test = modulo_split(labelled_rows(spark, data_dir))
    model = fit_classifier(train, "logistic", LABEL_COL, MEASURES)
    model.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    first = scoring_stages(model).transform(test).select(
        *KEYS, LABEL_COL, *MEASURES, F.col(PREDICTED).alias("prediction_before")
    )
    return scoring_stages(reloaded).transform(first).select(
        *KEYS, LABEL_COL, "prediction_before", F.col(PREDICTED).alias("prediction_after")
    )


# -------------------------------------------------------------------- jobs


def _accuracy_row(spark: SparkSession, name: str, n_train: int, n_test: int, acc: float):
    return spark.createDataFrame(
        [(name, n_train, n_test, acc)],
        "model string, n_train bigint, n_test bigint, accuracy double",
    )


def _side_counts(rows: DataFrame, seed: int = 42) -> tuple[int, int]:
    """Training and test row counts of ``random_split``, in one pass."""
    counts = dict(
        with_side(rows, (0.8, 0.2), seed).groupBy("side").count().collect()
    )
    return counts.get("train", 0), counts.get("test", 0)


def _classify_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    rows = labelled_rows(spark, data_dir)
    train, test = random_split(rows)
    model = fit_classifier(train, family, LABEL_COL, MEASURES)
    scored = score(model, test, MEASURES, [LABEL_COL], with_probability=False)
    acc = correct_rate(scored, LABEL_COL, PREDICTED)
    return _accuracy_row(spark, family, *_side_counts(rows), acc)


def classify_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic classifier on a random 80/20 split; one row with test accuracy."""
    return _classify_job(spark, data_dir, "logistic")


def classify_ovr_gbt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest boosted trees on a random 80/20 split; test accuracy."""
    return _classify_job(spark, data_dir, "ovr_gbt")


def compare_model_families_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four families on one split and one feature preparation.

    The label index and scaling are fitted once on training rows; the
    prepared training rows are cached and reused by every family, and every
    family trains and scores on the cluster.
    """
    rows = labelled_rows(spark, data_dir)
    train, test = random_split(rows)
    n_train, n_test = _side_counts(rows)
    spread = train.repartition(training_partitions(train))
    features = fit_features(spread, LABEL_COL, MEASURES)
    rows = []
    with persisted(features.transform(spread)) as prepared:
        for family in ("logistic", "ovr_gbt", "neural", "softmax_boost"):
            model = fit_on_prepared(prepared, features, family, len(MEASURES))
            scored = score(model, test, MEASURES, [LABEL_COL], with_probability=False)
            rows.append((family, n_train, n_test, correct_rate(scored, LABEL_COL, PREDICTED)))
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, accuracy double"
    )


# Grids searched by the tuning jobs, first key varying slowest.
LOGISTIC_GRID = {"regParam": [0.01, 0.1, 0.5], "elasticNetParam": [0.0, 0.5, 1.0]}
OVR_GBT_GRID = {"maxDepth": [3, 5], "maxIter": [20, 50], "stepSize": [0.1, 0.2]}


def _tuning_table(result, test: DataFrame, renames: dict[str, str], types: dict[str, str], path: str):
    spark = test.sparkSession
    result.best_model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = score(reloaded, test, MEASURES, [LABEL_COL], with_probability=False)
    test_acc = correct_rate(scored, LABEL_COL, PREDICTED)
    rows = []
    for i, (cand, acc) in enumerate(zip(result.candidates, result.mean_accuracy)):
        best = i == result.best_index
        rows.append(
            tuple(cand[k] for k in renames) + (float(acc), best, test_acc if best else None)
        )
    cols = ", ".join(f"{renames[k]} {types[k]}" for k in renames)
    return spark.createDataFrame(
        rows, f"{cols}, mean_cv_accuracy double, is_best boolean, test_accuracy double"
    )


def tune_logistic_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Grid search of the logistic classifier by 3-fold accuracy; the best is
    refitted, tested, saved and reloaded."""
    target = path or fresh_dir(spark, "tuned-logistic")
    train, test = random_split(labelled_rows(spark, data_dir))
    result = tune(train, "logistic", LOGISTIC_GRID, LABEL_COL, MEASURES, parallelism=2)
    return _tuning_table(
        result,
        test,
        {"regParam": "reg_param", "elasticNetParam": "elastic_net"},
        {"regParam": "double", "elasticNetParam": "double"},
        target,
    )


def tune_ovr_gbt_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Grid search of one-vs-rest boosted trees by 3-fold accuracy, two
    candidates at a time; lists the winner's stages."""
    target = path or fresh_dir(spark, "tuned-ovr-gbt")
    train, test = random_split(labelled_rows(spark, data_dir))
    result = tune(train, "ovr_gbt", OVR_GBT_GRID, LABEL_COL, MEASURES, parallelism=2)
    table = _tuning_table(
        result,
        test,
        {"maxDepth": "max_depth", "maxIter": "num_trees", "stepSize": "step_size"},
        {"maxDepth": "int", "maxIter": "int", "stepSize": "double"},
        target,
    )
    return table.withColumn("stages", F.lit(stage_kinds(result.best_model)))


_STAGE_KINDS = {
    "StringIndexerModel": "label_index",
    "VectorAssembler": "assemble",
    "StandardScalerModel": "scale",
    "OneVsRestBoostModel": "one_vs_rest",
    "LogisticRegressionModel": "logistic",
    "MultilayerPerceptronClassificationModel": "neural",
    "SoftmaxBoostModel": "softmax_boost",
}


def stage_kinds(model: PipelineModel) -> str:
    """Comma-separated kinds of a fitted classifier's stages, in order,
    leaving out the class-naming step."""
    kinds = [
        _STAGE_KINDS.get(type(s).__name__, type(s).__name__)
        for s in model.stages
        if type(s).__name__ != "IndexToString"
    ]
    return ",".join(kinds)


# --------------------------------------------------------- fixed scorer


def _fixed_scores() -> "F.Column":
    return external_scores(MEASURES, linear_scorer(FIXED_WEIGHTS, FIXED_BIASES))


def score_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a fixed linear model run outside Spark's model stages, and
    the best class per row."""
    scored = read_table(spark, data_dir, "flower_samples").select(
        *KEYS, _fixed_scores().alias("scores")
    )
    return scored.select(*KEYS, "scores", best_class(F.col("scores")).alias("prediction"))


FIXED_SCORES_SQL = """
SELECT sample_id, received_at, scores,
       CAST(CASE WHEN scores IS NULL THEN NULL
                 ELSE list_position(scores, list_max(scores)) - 1 END AS INTEGER) AS prediction
FROM (
  SELECT sample_id, received_at,
         CASE WHEN sepal_length IS NULL OR sepal_width IS NULL
                OR petal_length IS NULL OR petal_width IS NULL THEN NULL
              ELSE [2.5 - petal_length, 0.0, petal_length - 4.85] END AS scores
  FROM flower_samples
)
"""


def _canonical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of the three species, with ``label``, the class number."""
    rows = read_table(spark, data_dir, "flower_samples").where(
        F.col(LABEL_COL).isin(CANONICAL_SPECIES)
    )
    rows = complete_rows(rows, LABEL_COL, MEASURES)
    label = F.array_position(F.array(*[F.lit(s) for s in CANONICAL_SPECIES]), F.col(LABEL_COL)) - 1
    return rows.select(*MEASURES, label.cast("double").alias("label"))


def _canonical_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _canonical_rows(spark, data_dir).select(
        "label",
        best_class(_fixed_scores()).cast("double").alias("prediction"),
    )


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of canonical-species rows the fixed scorer classifies right."""
    return accuracy_table(_canonical_predictions(spark, data_dir), "label", "prediction")


FIXED_SCORER_ACCURACY_SQL = """
WITH p AS (
  SELECT CASE species WHEN 'setosa' THEN 0 WHEN 'versicolor' THEN 1 ELSE 2 END AS label,
         CASE WHEN petal_length <= 2.5 THEN 0 WHEN petal_length > 4.85 THEN 2 ELSE 1 END
           AS prediction
  FROM flower_samples
  WHERE species IN ('setosa', 'versicolor', 'virginica')
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
)
SELECT COUNT(*) AS n_rows, CAST(SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS BIGINT)
         AS n_correct,
       SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) / COUNT(*) AS accuracy
FROM p
"""


def eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted multiclass measures of the fixed scorer's predictions."""
    return multiclass_metrics(
        spark, _canonical_predictions(spark, data_dir), "label", "prediction"
    )


FIXED_SCORER_METRICS_SQL = """
WITH p AS (
  SELECT CASE species WHEN 'setosa' THEN 0 WHEN 'versicolor' THEN 1 ELSE 2 END AS label,
         CASE WHEN petal_length <= 2.5 THEN 0 WHEN petal_length > 4.85 THEN 2 ELSE 1 END
           AS prediction
  FROM flower_samples
  WHERE species IN ('setosa', 'versicolor', 'virginica')
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
tot AS (SELECT COUNT(*) AS n, SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS ok FROM p),
lab AS (
  SELECT label, COUNT(*) AS n_c, SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp
  FROM p GROUP BY label
),
pred AS (SELECT prediction AS label, COUNT(*) AS predicted FROM p GROUP BY prediction),
per AS (
  SELECT lab.label, lab.n_c, lab.tp, COALESCE(pred.predicted, 0) AS predicted,
         CASE WHEN COALESCE(pred.predicted, 0) > 0 THEN lab.tp / pred.predicted ELSE 0.0 END
           AS prec,
         CASE WHEN lab.n_c > 0 THEN lab.tp / lab.n_c ELSE 0.0 END AS rec
  FROM lab LEFT JOIN pred ON lab.label = pred.label
),
scored AS (
  SELECT per.*, tot.n,
         CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1,
         CASE WHEN tot.n - n_c > 0 THEN (predicted - tp) / (tot.n - n_c) ELSE 0.0 END AS fpr
  FROM per, tot
)
SELECT 'accuracy' AS metric, (SELECT ok / n FROM tot) AS value
UNION ALL SELECT 'weighted_precision', SUM(n_c / n * prec) FROM scored
UNION ALL SELECT 'weighted_recall', SUM(n_c / n * rec) FROM scored
UNION ALL SELECT 'weighted_f1', SUM(n_c / n * f1) FROM scored
UNION ALL SELECT 'weighted_false_positive_rate', SUM(n_c / n * fpr) FROM scored
UNION ALL SELECT 'hamming_loss', 1 - (SELECT ok / n FROM tot)
"""


def eval_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the fixed scorer takes each species for each, zeros included."""
    return confusion_table(_canonical_predictions(spark, data_dir), "label", "prediction", CANONICAL_SPECIES)


_FIXED_PREDICTIONS = """
WITH p AS (
  SELECT species, petal_length AS x,
         CASE WHEN petal_length <= 2.5 THEN 'setosa' WHEN petal_length > 4.85 THEN 'virginica'
              ELSE 'versicolor' END AS predicted_species
  FROM flower_samples
  WHERE species IN ('setosa', 'versicolor', 'virginica')
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
names AS (SELECT unnest(['setosa', 'versicolor', 'virginica']) AS name)
"""

FIXED_SCORER_CONFUSION_SQL = _FIXED_PREDICTIONS + """
SELECT a.name AS species, b.name AS predicted_species,
       (SELECT COUNT(*) FROM p WHERE p.species = a.name AND p.predicted_species = b.name) AS n_rows
FROM names a, names b
"""


def eval_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and false positive rate of each species."""
    return class_measures(eval_confusion(spark, data_dir), CANONICAL_SPECIES)


FIXED_SCORER_PER_CLASS_SQL = _FIXED_PREDICTIONS + """,
n AS (
  SELECT name, COUNT(*) FILTER (species = name) AS n_label,
         COUNT(*) FILTER (predicted_species = name) AS n_predicted,
         COUNT(*) FILTER (species = name AND predicted_species = name) AS n_correct,
         COUNT(*) FILTER (species <> name) AS n_other
  FROM names LEFT JOIN p ON TRUE GROUP BY name
)
SELECT name AS species, n_label, n_predicted, n_correct,
       COALESCE(n_correct / NULLIF(n_predicted, 0), 0) AS "precision",
       COALESCE(n_correct / NULLIF(n_label, 0), 0) AS recall,
       COALESCE(2 * n_correct / NULLIF(n_predicted + n_label, 0), 0) AS f1,
       COALESCE((n_predicted - n_correct) / NULLIF(n_other, 0), 0) AS false_positive_rate
FROM n
"""


def eval_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the fixed scorer, its scores taken as logits."""
    return log_loss(_canonical_rows(spark, data_dir), "label", _fixed_scores())


FIXED_SCORER_LOG_LOSS_SQL = _FIXED_PREDICTIONS + """
SELECT COUNT(*) AS n_rows, AVG(-LN(GREATEST(1e-15, 1 / CASE species
         WHEN 'setosa' THEN 1 + EXP(LEAST(700, x - 2.5)) + EXP(LEAST(700, 2 * x - 7.35))
         WHEN 'versicolor' THEN 1 + EXP(2.5 - x) + EXP(LEAST(700, x - 4.85))
         ELSE 1 + EXP(4.85 - x) + EXP(7.35 - 2 * x) END))) AS log_loss
FROM p
"""


def score_saved_model(
    spark: SparkSession, data_dir: str, model_path: str, target: str | None = None
) -> DataFrame:
    """Score every measurement row with a saved classifier and store the
    predictions partitioned by predicted species; returns what was stored."""
    out = target or fresh_dir(spark, "predictions-by-species")
    model = PipelineModel.load(model_path)
    samples = read_table(spark, data_dir, "flower_samples")
    scored = score(model, samples, MEASURES, KEYS)
    write_partitioned(scored, out, PREDICTED)
    stored = read_partitioned(spark, out, scored.schema, PREDICTED)
    return stored.select(*KEYS, PREDICTED, "probability")
