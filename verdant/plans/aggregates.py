"""Counting and grouping jobs.

Every grouping here aggregates partially on the map side first, so only one
partial row per key and task crosses the shuffle. Null keys form their own
group; ``count(col)`` skips nulls while ``count(*)`` does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import replicate_rows as repeat_rows
from verdant.operators import salted_group_stats
from verdant.operators.quality import clean_label
from verdant.tables import read_table


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of measurement rows, repeats and rows with nulls included."""
    return read_table(spark, data_dir, "flower_samples").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


MEASUREMENT_COUNT_SQL = "SELECT COUNT(*) AS n_rows FROM flower_samples"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows per collecting site."""
    return (
        read_table(spark, data_dir, "flower_samples")
        .groupBy("site_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


ROWS_PER_SITE_SQL = """
SELECT site_code, COUNT(*) AS n_rows FROM flower_samples GROUP BY site_code
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fares per passenger class and port of boarding."""
    return (
        read_table(spark, data_dir, "passengers")
        .groupBy("pclass", "embarked")
        .agg(F.sum("fare").alias("total_fare"))
    )


FARE_PER_CLASS_AND_PORT_SQL = """
SELECT pclass, embarked, SUM(fare) AS total_fare FROM passengers GROUP BY pclass, embarked
"""


def group_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several named aggregates of housing tracts per highway-access index."""
    return (
        read_table(spark, data_dir, "housing_tracts")
        .groupBy("RAD")
        .agg(
            F.count(F.lit(1)).alias("n_tracts"),
            F.count("Price").alias("n_priced"),
            F.sum("Price").alias("total_price"),
            F.avg("Price").alias("avg_price"),
            F.avg("RM").alias("avg_rooms"),
        )
    )


HOUSING_PER_ACCESS_SQL = """
SELECT RAD, COUNT(*) AS n_tracts, COUNT(Price) AS n_priced, SUM(Price) AS total_price,
       AVG(Price) AS avg_price, AVG(RM) AS avg_rooms
FROM housing_tracts GROUP BY RAD
"""


def group_salted(spark: SparkSession, data_dir: str, n_salts: int = 10) -> DataFrame:
    """Per-site petal statistics, aggregated in two salted steps.

    Each site is first split over ``n_salts`` sub-groups, then merged; the
    mean comes from the merged sum and count. The result equals a plain
    one-step grouping.
    """
    stats = salted_group_stats(
        read_table(spark, data_dir, "flower_samples"),
        "site_code",
        ["petal_length"],
        n_salts=n_salts,
    )
    return stats.select(
        "site_code",
        "n_rows",
        F.col("n_petal_length").alias("n_petal"),
        "sum_petal_length",
        "avg_petal_length",
    )


PETALS_PER_SITE_SQL = """
SELECT site_code, COUNT(*) AS n_rows, COUNT(petal_length) AS n_petal,
       SUM(petal_length) AS sum_petal_length, AVG(petal_length) AS avg_petal_length
FROM flower_samples GROUP BY site_code
"""


def employee_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, paid headcount, salary total and mean per department."""
    return (
        read_table(spark, data_dir, "employees")
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("n_employees"),
            F.count("salary").alias("n_paid"),
            F.sum("salary").cast("bigint").alias("total_salary"),
            F.avg("salary").alias("avg_salary"),
        )
    )


DEPARTMENT_PAY_SQL = """
SELECT department, COUNT(*) AS n_employees, COUNT(salary) AS n_paid,
       CAST(SUM(salary) AS BIGINT) AS total_salary, AVG(salary) AS avg_salary
FROM employees GROUP BY department
"""


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Every passenger repeated ``n`` times in one pass, counted per class."""
    repeated = repeat_rows(
        read_table(spark, data_dir, "passengers").select("pclass", "passenger_id"), n
    )
    return repeated.groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("passenger_id").alias("n_distinct"),
    )


PASSENGERS_REPEATED_SQL = """
SELECT pclass, CAST(200 * COUNT(*) AS BIGINT) AS n_rows,
       COUNT(DISTINCT passenger_id) AS n_distinct
FROM passengers GROUP BY pclass
"""


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean median value and mean rooms per river flag; nulls are skipped."""
    return (
        read_table(spark, data_dir, "housing_tracts")
        .groupBy("CHAS")
        .agg(F.avg("Price").alias("avg_price"), F.avg("RM").alias("avg_rooms"))
    )


HOUSING_MEANS_BY_RIVER_SQL = """
SELECT CHAS, AVG(Price) AS avg_price, AVG(RM) AS avg_rooms FROM housing_tracts GROUP BY CHAS
"""


def old_tracts_per_highway(
    spark: SparkSession, data_dir: str, min_old_share: float = 30.0
) -> DataFrame:
    """Tracts whose share of old homes exceeds ``min_old_share``, counted per
    highway-access index.

    The filter reaches the Parquet scan as a pushed predicate, only ``AGE``
    and ``RAD`` are read, and the count is combined map-side before the
    shuffle, so each task sends at most one row per index. Tracts with an
    unknown share are left out, as the comparison is not true for them.
    """
    return (
        read_table(spark, data_dir, "housing_tracts")
        .where(F.col("AGE") > F.lit(min_old_share))
        .groupBy("RAD")
        .agg(F.count(F.lit(1)).alias("n_tracts"))
    )


OLD_TRACTS_PER_HIGHWAY_SQL = """
SELECT RAD, COUNT(*) AS n_tracts FROM housing_tracts WHERE AGE > 30 GROUP BY RAD
"""


def union_all(spark: SparkSession, data_dir: str, site: str = "ST-0001") -> DataFrame:
    """Two overlapping slices of the measurements appended by position.

    Rows of the setosa slice that also lie in the site slice appear twice.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "site_code", "species"
    )
    return samples.where(F.col("species") == "setosa").union(
        samples.where(F.col("site_code") == site)
    )


OVERLAPPING_SLICES_SQL = """
SELECT sample_id, received_at, site_code, species FROM flower_samples WHERE species = 'setosa'
UNION ALL
SELECT sample_id, received_at, site_code, species FROM flower_samples WHERE site_code = 'ST-0001'
"""


def site_species_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows of each site by species, one column per species.

    Case and outer white space of species don't matter. Counts are formed
    before the shuffle, so a hot site costs no more than others.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "site_code", clean_label("species").alias("kind")
    )
    known = ["setosa", "versicolor", "virginica"]
    return samples.groupBy("site_code").agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in known],
        F.count_if(~F.col("kind").isin(known)).alias("other"),
        F.count_if(F.col("kind").isNull()).alias("unlabelled"),
    )


SITE_SPECIES_SQL = """
SELECT site_code, COUNT(*) FILTER (kind = 'setosa') AS setosa,
       COUNT(*) FILTER (kind = 'versicolor') AS versicolor,
       COUNT(*) FILTER (kind = 'virginica') AS virginica,
       COUNT(*) FILTER (kind NOT IN ('setosa', 'versicolor', 'virginica')) AS other,
       COUNT(*) FILTER (kind IS NULL) AS unlabelled
FROM (SELECT site_code, lower(trim(species, ' ' || chr(9))) AS kind FROM flower_samples)
GROUP BY site_code
"""
