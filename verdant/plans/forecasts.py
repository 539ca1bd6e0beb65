"""Prediction jobs: passenger survival, home values, a backtest over time.

Everything that is learned (fill values, categories, scaling, coefficients)
comes from training rows alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.ml import complete_rows, fit_classifier, score
from verdant.ml.models import PREDICTED, label_names
from verdant.operators import persisted
from verdant.schemas import MEASURES
from verdant.session import fresh_dir
from verdant.sources import write_format
from verdant.tables import read_table

NUMBERS = ["age", "sib_sp", "parch", "fare"]
CATEGORIES = ["pclass", "sex", "embarked"]
HOUSING_FEATURES = [
    "CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX", "PTRATIO", "LSTAT",
]


def _filled(values: dict[str, float]) -> list[str]:
    """SQL for each column as a number, its missing values filled."""
    return [f"coalesce(CAST({c} AS DOUBLE), CAST('{v!r}' AS DOUBLE)) AS {c}_filled" for c, v in values.items()]


def fit_survival(train: DataFrame) -> PipelineModel:
    """Logistic survival model with its feature preparation, fitted on ``train``.

    Missing numbers take the column's mean. A missing category is a category of
    its own, and one that ``train`` lacks is accepted when scoring.
    """
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in NUMBERS]).first().asDict()
    texts = [f"coalesce(CAST({c} AS STRING), '(none)') AS {c}_text" for c in CATEGORIES]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(_filled(means) + texts)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in NUMBERS], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True, withStd=True),
        StringIndexer(
            inputCols=[f"{c}_text" for c in CATEGORIES],
            outputCols=[f"{c}_index" for c in CATEGORIES],
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_flags" for c in CATEGORIES]
        ),
        VectorAssembler(inputCols=["scaled", *[f"{c}_flags" for c in CATEGORIES]], outputCol="features"),
        LogisticRegression(labelCol="survived", maxIter=20, regParam=0.1, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train)


def passenger_survival_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Chance of survival of every fifth passenger, learned from the others.

    The fitted model is saved at ``path``, replacing it, and its test accuracy
    stored beside it, in a folder of the same name ending in ``-accuracy``.
    """
    target = path or fresh_dir(spark, "survival-model")
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "survived", *NUMBERS, *CATEGORIES
    )
    held_out = F.pmod("passenger_id", F.lit(5)) == 0
    model = fit_survival(passengers.where(~held_out))
    model.write().overwrite().save(target)
    # Without survivors among the training rows there is one class only.
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    scored = model.transform(passengers.where(held_out)).select(
        "passenger_id", "survived", (chance > 0.5).cast("int").alias("prediction"), chance.alias("probability")
    )
    correct = F.avg((F.col("survived") == F.col("prediction")).cast("double"))
    report = scored.agg(F.count(F.lit(1)).alias("n_test"), correct.alias("accuracy"))
    write_format(report, "parquet", f"{target}-accuracy")
    return scored


def fit_prices(train: DataFrame) -> PipelineModel:
    """Least-squares home value by the housing figures, fitted on ``train``.

    Missing features take the mean of the known ones. Features without two
    different values are left out, so rounding can't give them influence.
    """
    columns = [f(c).alias(f"{name}_{c}") for c in HOUSING_FEATURES for name, f in (("avg", F.avg), ("min", F.min), ("max", F.max))]
    stats = train.agg(*columns).first().asDict()
    varied = [c for c in HOUSING_FEATURES if stats[f"min_{c}"] != stats[f"max_{c}"]]
    filled = _filled({c: stats[f"avg_{c}"] for c in varied})
    stages = [
        SQLTransformer(statement=f"SELECT {', '.join(['*', *filled])} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in varied], outputCol="features"),
        LinearRegression(labelCol="Price", predictionCol="predicted_price", regParam=0.0, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(train)


def housing_price_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Estimated home value of every tract, learned from four fifths of those
    with a known price.

    The fitted model is saved at ``path``, replacing it. Root mean squared error
    and R squared on the test rows are stored beside it, in a folder of the same
    name ending in ``-errors``.
    """
    target = path or fresh_dir(spark, "price-model")
    is_test = F.pmod("tract_id", F.lit(5)) == 0
    side = F.when(F.col("Price").isNull(), "unpriced").when(is_test, "test").otherwise("train")
    tracts = read_table(spark, data_dir, "housing_tracts").withColumn("side", side)
    model = fit_prices(tracts.where(F.col("side") == "train"))
    model.write().overwrite().save(target)
    priced = model.transform(tracts).select("tract_id", "side", "Price", "predicted_price")
    squares = F.pow(F.col("Price") - F.col("predicted_price"), 2)
    errors = priced.where(F.col("side") == "test").agg(
        F.sqrt(F.avg(squares)).alias("rmse"),
        (1 - F.try_divide(F.avg(squares), F.var_pop("Price"))).alias("r_squared"),
    )
    write_format(errors, "parquet", f"{target}-errors")
    return priced


def backtest_by_quarter(rows: DataFrame, quarter: str, label: str, features: list[str]) -> DataFrame:
    """Train on all quarters before each one and test on it.

    Every quarter fits its own label index, scaling and logistic classifier.
    A label that was not seen in training counts as wrong, with probability 0.
    """
    spark = rows.sparkSession
    results = []
    with persisted(rows) as cached:
        sizes = dict(cached.groupBy(quarter).count().collect())  # one row per quarter
        quarters = sorted(sizes)
        for i, start in enumerate(quarters[1:], 1):
            model = fit_classifier(cached.where(F.col(quarter) < F.lit(start)), "logistic", label, features)
            scored = score(model, cached.where(F.col(quarter) == F.lit(start)), features, [label])
            place = F.array_position(F.array(*map(F.lit, label_names(model))), F.col(label))
            chance = F.coalesce(F.get("probability", (place - 1).cast("int")), F.lit(0.0))
            right, loss = scored.agg(
                F.avg((F.col(PREDICTED) == F.col(label)).cast("double")),
                F.avg(-F.log(F.greatest(chance, F.lit(1e-15)))),
            ).first()
            results.append((start, sum(sizes[q] for q in quarters[:i]), sizes[start], right, loss))
    return spark.createDataFrame(
        results, "quarter_start date, n_train bigint, n_test bigint, accuracy double, log_loss double"
    )


def quarterly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the species classifier would have done in each quarter, had it been
    trained on everything received before."""
    samples = complete_rows(read_table(spark, data_dir, "flower_samples"), "species", MEASURES)
    quarter = F.date_trunc("quarter", "received_at").cast("date").alias("quarter_start")
    return backtest_by_quarter(samples.select(quarter, "species", *MEASURES), "quarter_start", "species", MEASURES)
