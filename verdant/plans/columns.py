"""Projection jobs: choose, rename, add, replace, drop and convert columns.

Each job reads only the columns it needs; Catalyst prunes the rest from the
Parquet scan. The ``*_SQL`` constants state each result in plain SQL over
tables registered under their own names, and the tests compare against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import argmax_position, has_word, numeric_text, word_count
from verdant.operators import cut_lineage
from verdant.schemas import MEASURES
from verdant.tables import read_table


def select_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("sample_id", "sepal_length", "species"),
) -> DataFrame:
    """Measurement columns named by a list decided at run time, in list order."""
    return read_table(spark, data_dir, "flower_samples").select(*columns)


MEASUREMENT_COLUMNS_SQL = "SELECT sample_id, sepal_length, species FROM flower_samples"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing columns under new names; source names resolve in any case."""
    return read_table(spark, data_dir, "housing_tracts").select(
        "tract_id",
        F.col("crim").alias("crime_rate"),
        F.col("rm").alias("rooms"),
        F.col("price").alias("median_value"),
    )


HOUSING_RENAMED_SQL = """
SELECT tract_id, CRIM AS crime_rate, RM AS rooms, Price AS median_value
FROM housing_tracts
"""


def literal_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species lookup with two constant columns added."""
    return read_table(spark, data_dir, "species_info").select(
        "species",
        "description",
        F.lit("lookup").alias("source"),
        F.lit(3).cast("int").alias("catalog_version"),
    )


SPECIES_WITH_CONSTANTS_SQL = """
SELECT species, description, 'lookup' AS source, CAST(3 AS INTEGER) AS catalog_version
FROM species_info
"""


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constant added to one housing column and two columns multiplied."""
    return read_table(spark, data_dir, "housing_tracts").select(
        "tract_id",
        (F.col("RAD") + 5).cast("int").alias("rad_plus_5"),
        (F.col("TAX") * F.col("Price")).cast("double").alias("tax_times_price"),
    )


HOUSING_ARITHMETIC_SQL = """
SELECT tract_id,
       CAST(RAD + 5 AS INTEGER) AS rad_plus_5,
       CAST(TAX AS DOUBLE) * Price AS tax_times_price
FROM housing_tracts
"""


def expr_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing values computed from SQL expression text with inline aliases."""
    return read_table(spark, data_dir, "housing_tracts").selectExpr(
        "tract_id",
        "RM + 1 AS rooms_plus_one",
        "AGE + 10 AS age_plus_10",
        "RAD = 24 AS high_access",
    )


HOUSING_EXPRESSIONS_SQL = """
SELECT tract_id, RM + 1 AS rooms_plus_one, AGE + 10 AS age_plus_10,
       RAD = 24 AS high_access
FROM housing_tracts
"""


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary replaced in place by a masking text; its type becomes string."""
    return read_table(spark, data_dir, "employees").withColumn(
        "salary", F.lit("hidden")
    )


EMPLOYEES_MASKED_SQL = """
SELECT emp_id, name, department, 'hidden' AS salary FROM employees
"""


def drop_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("ticket", "cabin", "boat"),
) -> DataFrame:
    """Passengers without the named columns; unknown names are ignored."""
    return read_table(spark, data_dir, "passengers").drop(*names)


PASSENGERS_TRIMMED_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, fare, embarked
FROM passengers
"""


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger columns converted for model input and display.

    Casting a double to an integer drops the fraction (0.75 gives 0).
    """
    return read_table(spark, data_dir, "passengers").select(
        "passenger_id",
        F.col("survived").cast("double").alias("label"),
        F.col("pclass").cast("string").alias("pclass_text"),
        F.col("age").cast("int").alias("age_years"),
    )


PASSENGERS_CAST_SQL = """
SELECT passenger_id, CAST(survived AS DOUBLE) AS label,
       CAST(pclass AS VARCHAR) AS pclass_text,
       CAST(trunc(age) AS INTEGER) AS age_years
FROM passengers
"""


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, stable numeric id for every measurement row.

    ``monotonically_increasing_id`` is unique but depends on partitioning, so
    the numbered rows are checkpointed: later reads see the stored ids, never
    a re-numbering.
    """
    numbered = read_table(spark, data_dir, "flower_samples").select(
        F.monotonically_increasing_id().alias("row_id"), "sample_id", "received_at"
    )
    return cut_lineage(numbered)


def array_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position (0-based) of the largest of the four measures of each row."""
    return read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", argmax_position(MEASURES).alias("argmax")
    )


LARGEST_MEASURE_POSITION_SQL = """
SELECT sample_id, received_at,
       CAST(CASE WHEN m IS NULL THEN NULL ELSE list_position(l, m) - 1 END AS INTEGER)
         AS argmax
FROM (
  SELECT sample_id, received_at,
         [sepal_length, sepal_width, petal_length, petal_width] AS l,
         list_max([sepal_length, sepal_width, petal_length, petal_width]) AS m
  FROM flower_samples
)
"""


def array_contains(
    spark: SparkSession, data_dir: str, word: str = "damaged"
) -> DataFrame:
    """Measurement rows whose note, split on spaces, holds ``word``."""
    return (
        read_table(spark, data_dir, "flower_samples")
        .where(has_word("notes", word))
        .select("sample_id", "received_at", word_count("notes").alias("n_words"))
    )


NOTES_WITH_WORD_SQL = """
SELECT sample_id, received_at, CAST(len(string_split(notes, ' ')) AS INTEGER) AS n_words
FROM flower_samples
WHERE list_contains(string_split(notes, ' '), 'damaged')
"""


def numeric_prefix(spark: SparkSession, data_dir: str, prefix: str = "5") -> DataFrame:
    """Rows whose sepal length, as plain decimal text, starts with ``prefix``."""
    return (
        read_table(spark, data_dir, "flower_samples")
        .where(numeric_text("sepal_length").startswith(prefix))
        .select("sample_id", "received_at", "sepal_length")
    )


SEPAL_TEXT_PREFIX_SQL = """
SELECT sample_id, received_at, sepal_length
FROM flower_samples
WHERE starts_with(CAST(sepal_length AS VARCHAR), '5')
"""


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with the size of their travelling family appended."""
    return read_table(spark, data_dir, "passengers").withColumn(
        "family_size", F.col("sib_sp") + F.col("parch") + 1
    )


PASSENGERS_WITH_FAMILY_SQL = """
SELECT *, CAST(sib_sp + parch + 1 AS INTEGER) AS family_size FROM passengers
"""
