"""The species report: derive, join, write in three formats, answer in SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import broadcast_join
from verdant.schemas import FLOWER_SAMPLES
from verdant.session import fresh_dir
from verdant.sources import read_format, write_format
from verdant.tables import read_table, table_path

# Per-species averages, answered in SQL over the stored joined rows.
SPECIES_AVERAGES_QUERY = """
SELECT species, description, COUNT(*) AS n_rows,
       AVG(sepal_length) AS avg_sepal_length,
       AVG(petal_length) AS avg_petal_length,
       AVG(petal_area) AS avg_petal_area
FROM {view}
GROUP BY species, description
"""

# Text repeats the lookup's descriptions on every row, so it is compressed. A
# compressed file is read by one task, so each holds a bounded number of rows.
TEXT_COPY_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


@dataclass
class SpeciesReport:
    """Averages per species and where the joined rows were written."""

    averages: DataFrame
    joined_schema: str
    parquet_path: str
    csv_path: str
    json_path: str


def run_species_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view_name: str = "species_measurements",
) -> SpeciesReport:
    """Measurements with petal area, joined to the lookup, stored three ways.

    The joined rows are computed once and written as Parquet; the CSV and
    JSON Lines copies (each replacing its target) are then made from the
    stored Parquet files, so the join runs once without holding a cached copy
    of the table, and a lost executor re-reads files instead of recomputing.
    The averages are answered by SQL over a view of the stored Parquet rows,
    so the report reads what was written rather than recomputing the join.
    """
    root = out_dir or fresh_dir(spark, "species-report")
    samples = spark.read.schema(FLOWER_SAMPLES).parquet(
        table_path(data_dir, "flower_samples")
    )
    with_area = samples.withColumn("petal_area", F.col("petal_length") * F.col("petal_width"))
    lookup = read_table(spark, data_dir, "species_info")
    paths = {fmt: f"{root}/{fmt}" for fmt in ("parquet", "csv", "json")}
    joined = broadcast_join(with_area, lookup, "species")
    schema = joined.schema
    write_format(joined, "parquet", paths["parquet"])
    stored = read_format(spark, "parquet", paths["parquet"], schema=schema)
    for fmt in ("csv", "json"):
        write_format(stored, fmt, paths[fmt], **TEXT_COPY_OPTIONS)
    stored.createOrReplaceTempView(view_name)
    averages = spark.sql(SPECIES_AVERAGES_QUERY.format(view=view_name))
    return SpeciesReport(
        averages=averages,
        joined_schema=schema.simpleString(),
        parquet_path=paths["parquet"],
        csv_path=paths["csv"],
        json_path=paths["json"],
    )


def species_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-species averages of the report job (see ``run_species_report``)."""
    return run_species_report(spark, data_dir).averages


SPECIES_AVERAGES_SQL = """
SELECT f.species, s.description, COUNT(*) AS n_rows,
       AVG(f.sepal_length) AS avg_sepal_length,
       AVG(f.petal_length) AS avg_petal_length,
       AVG(f.petal_length * f.petal_width) AS avg_petal_area
FROM flower_samples f JOIN species_info s ON f.species = s.species
GROUP BY f.species, s.description
"""
