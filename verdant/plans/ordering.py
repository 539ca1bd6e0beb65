"""Ordering jobs: full sort with positions, and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators import with_positions
from verdant.tables import read_table


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers by fare, highest first, unknown fares last, with positions.

    Ties are broken by passenger id, which makes the order total. Positions
    are computed by range partitioning, not by a single-task window.
    """
    passengers = read_table(spark, data_dir, "passengers").select("passenger_id", "fare")
    order = [F.col("fare").desc_nulls_last(), F.col("passenger_id").asc()]
    return with_positions(passengers, order, "pos").select("pos", "passenger_id", "fare")


PASSENGERS_BY_FARE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS BIGINT)
         AS pos,
       passenger_id, fare
FROM passengers
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` measurement rows with the longest sepals.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its
    best k rows and only those are merged.
    """
    return (
        read_table(spark, data_dir, "flower_samples")
        .orderBy(
            F.col("sepal_length").desc_nulls_last(),
            F.col("sample_id").asc(),
            F.col("received_at").asc(),
        )
        .limit(k)
        .select("sample_id", "received_at", "sepal_length", "species")
    )


LONGEST_SEPALS_SQL = """
SELECT sample_id, received_at, sepal_length, species FROM flower_samples
ORDER BY sepal_length DESC NULLS LAST, sample_id, received_at
LIMIT 5
"""


def limit_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` passengers by id, as a preview shows them."""
    return read_table(spark, data_dir, "passengers").orderBy("passenger_id").limit(n)


FIRST_PASSENGERS_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 5"


def top_earners_per_department(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Employees on the first ``places`` ranks of their department by salary.

    Equal salaries share a rank. Spark drops lower ranks before the shuffle.
    """
    paid = read_table(spark, data_dir, "employees").where(F.col("salary").isNotNull())
    by_salary = Window.partitionBy("department").orderBy(F.col("salary").desc())
    return (
        paid.withColumn("salary_rank", F.rank().over(by_salary))
        .where(F.col("salary_rank") <= places)
        .select("emp_id", "department", "salary_rank", "name", "salary")
    )


TOP_EARNERS_SQL = """
SELECT emp_id, department, salary_rank, name, salary
FROM (
  SELECT *, RANK() OVER (PARTITION BY department ORDER BY salary DESC) AS salary_rank
  FROM employees WHERE salary IS NOT NULL
) WHERE salary_rank <= 3
"""
