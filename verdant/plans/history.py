"""Version history of specimens: what was known when, and what changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.schemas import FLOWER_SAMPLES, MEASURES
from verdant.session import fresh_dir
from verdant.sources import write_format
from verdant.tables import read_table

# Columns in which versions of a specimen are compared, in report order.
COMPARED = [
    "site_code",
    "collected_at",
    *MEASURES,
    "species",
    "collector",
    "notes",
    "source_file",
]


def specimen_versions(samples: DataFrame) -> DataFrame:
    """Every delivery of each specimen with its validity and its changes.

    Rows equal in ``sample_id`` and ``received_at`` are copies and count once.
    All columns stay; added are ``version`` (from 1), ``valid_from``,
    ``valid_to`` (null for the last version), ``is_current`` and ``changed``,
    the names of the columns that differ from the version before. Rows are
    shuffled once, by specimen.
    """
    versions = samples.repartition("sample_id").dropDuplicates(["sample_id", "received_at"])
    order = Window.partitionBy("sample_id").orderBy("received_at")
    before = F.lag(F.struct(*COMPARED)).over(order)
    differs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in COMPARED
    ]
    return (
        versions.withColumns(
            {
                "version": F.row_number().over(order),
                "valid_to": F.lead("received_at").over(order),
                "_before": before,
            }
        )
        .withColumn("valid_from", F.col("received_at"))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("changed", F.when(F.col("version") > 1, F.array_compact(F.array(*differs))))
        .drop("_before")
    )


def known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The measurements as they were known at ``moment``, one row for each
    specimen delivered by then."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*FLOWER_SAMPLES.names)


def specimen_history_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the version history of all specimens at ``path`` and report it.

    The stored history keeps all columns, so ``known_at`` can rebuild the table
    of any moment from it.
    """
    target = path or fresh_dir(spark, "specimen-history")
    write_format(specimen_versions(read_table(spark, data_dir, "flower_samples")), "parquet", target)
    return spark.read.parquet(target).select(
        "sample_id", "version", "valid_from", "valid_to", "is_current", *MEASURES, "species", "changed"
    )


SPECIMEN_VERSIONS_SQL = f"""
WITH versions AS (
  SELECT *, ROW_NUMBER() OVER w AS version, LEAD(received_at) OVER w AS valid_to,
         {", ".join(f"LAG({c}) OVER w AS old_{c}" for c in COMPARED)}
  FROM (SELECT DISTINCT * FROM flower_samples)
  WINDOW w AS (PARTITION BY sample_id ORDER BY received_at)
)
SELECT sample_id, CAST(version AS INT) AS version, received_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current, {", ".join(MEASURES)}, species,
       CASE WHEN version > 1 THEN list_filter(
         [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in COMPARED)}],
         lambda c: c IS NOT NULL) END AS changed
FROM versions
"""


def monthly_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species figures of each month as first reported and as known today.

    A month is first reported when it ends. A version of a specimen counts in
    the month and species it states itself: in the first report if it was valid
    at that moment, in the latest figures if nothing replaced it since.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "collected_at", "species", "sepal_length", "petal_length"
    )
    order = Window.partitionBy("sample_id").orderBy("received_at")
    month = F.trunc("collected_at", "month")
    versions = (
        samples.repartition("sample_id")
        .dropDuplicates(["sample_id", "received_at"])
        .withColumns({"replaced_at": F.lead("received_at").over(order), "month_start": month})
    )
    reported = F.add_months("month_start", 1).cast("timestamp_ntz")
    latest = F.col("replaced_at").isNull()
    first = (F.col("received_at") < reported) & (latest | (F.col("replaced_at") >= reported))
    at = {"first": first, "latest": latest}
    return (
        versions.where(first | latest)
        .groupBy("month_start", "species")
        .agg(
            *[F.count_if(when).alias(f"n_{name}") for name, when in at.items()],
            *[
                F.avg(F.when(when, F.col(c))).alias(f"avg_{c}_{name}")
                for c in ("sepal_length", "petal_length")
                for name, when in at.items()
            ],
        )
    )


MONTHLY_RESTATEMENT_SQL = """
WITH samples AS (SELECT DISTINCT * FROM flower_samples),
months AS (SELECT DISTINCT date_trunc('month', collected_at) AS m FROM samples),
at_report AS (
  SELECT m, s.* FROM months JOIN samples s ON s.received_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, sample_id ORDER BY received_at DESC) = 1
),
today AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC) = 1),
counted AS (
  SELECT m, species, sepal_length, petal_length, TRUE AS is_first
  FROM at_report WHERE date_trunc('month', collected_at) = m
  UNION ALL
  SELECT date_trunc('month', collected_at), species, sepal_length, petal_length, FALSE FROM today
)
SELECT CAST(m AS DATE) AS month_start, species,
       count(*) FILTER (is_first) AS n_first, count(*) FILTER (NOT is_first) AS n_latest,
       avg(sepal_length) FILTER (is_first) AS avg_sepal_length_first,
       avg(sepal_length) FILTER (NOT is_first) AS avg_sepal_length_latest,
       avg(petal_length) FILTER (is_first) AS avg_petal_length_first,
       avg(petal_length) FILTER (NOT is_first) AS avg_petal_length_latest
FROM counted GROUP BY m, species
"""
