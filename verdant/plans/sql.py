"""SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.tables import read_table

# Column names resolve without regard to case, as in the rest of Spark SQL.
HOUSING_PROJECTION_QUERY = "SELECT tract_id, crim, rm FROM {view}"


def sql_select(
    spark: SparkSession, data_dir: str, view_name: str = "housing"
) -> DataFrame:
    """Housing tracts named as a view, three columns projected in SQL."""
    read_table(spark, data_dir, "housing_tracts").createOrReplaceTempView(view_name)
    return spark.sql(HOUSING_PROJECTION_QUERY.format(view=view_name))


HOUSING_PROJECTION_SQL = "SELECT tract_id, CRIM, RM FROM housing_tracts"


# Per-class means over a derived passenger view.
CLASS_MEANS_QUERY = """
SELECT pclass, COUNT(*) AS n_passengers, AVG(fare) AS avg_fare,
       AVG(family_size) AS avg_family_size
FROM {view}
GROUP BY pclass
"""


def sql_group_by(
    spark: SparkSession, data_dir: str, view_name: str = "passengers_with_family"
) -> DataFrame:
    """A SQL aggregate over a DataFrame derived in the API (family size)."""
    derived = read_table(spark, data_dir, "passengers").withColumn(
        "family_size", F.col("sib_sp") + F.col("parch") + 1
    )
    derived.createOrReplaceTempView(view_name)
    return spark.sql(CLASS_MEANS_QUERY.format(view=view_name))


CLASS_MEANS_SQL = """
SELECT pclass, COUNT(*) AS n_passengers, AVG(fare) AS avg_fare,
       AVG(sib_sp + parch + 1) AS avg_family_size
FROM passengers GROUP BY pclass
"""
