"""Filter jobs.

A row is kept only when its predicate is true; false and null (unknown) both
drop it, as in SQL. Native predicates are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import coerced_literal
from verdant.tables import read_table


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing tracts whose share of old homes exceeds 30."""
    return (
        read_table(spark, data_dir, "housing_tracts")
        .where(F.col("AGE") > 30)
        .select("tract_id", "CRIM", "RM", "AGE", "RAD", "Price")
    )


OLD_HOUSING_SQL = """
SELECT tract_id, CRIM, RM, AGE, RAD, Price FROM housing_tracts WHERE AGE > 30
"""


def filter_sql(
    spark: SparkSession, data_dir: str, predicate: str = "Price > 40 AND rad = 24"
) -> DataFrame:
    """Housing tracts kept by a predicate given as SQL text."""
    return (
        read_table(spark, data_dir, "housing_tracts")
        .where(predicate)
        .select("tract_id", "RAD", "Price")
    )


PRICEY_HIGH_ACCESS_SQL = """
SELECT tract_id, RAD, Price FROM housing_tracts WHERE Price > 40 AND RAD = 24
"""


def filter_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees in IT or earning more than 8000, under SQL logic."""
    return read_table(spark, data_dir, "employees").where(
        (F.col("department") == "IT") | (F.col("salary") > 8000)
    )


IT_OR_HIGH_PAY_SQL = """
SELECT emp_id, name, department, salary FROM employees
WHERE department = 'IT' OR salary > 8000
"""


def filter_not(spark: SparkSession, data_dir: str, college: str = "NRC") -> DataFrame:
    """Students outside ``college``; an unknown college is dropped."""
    return read_table(spark, data_dir, "students").where(~(F.col("college") == college))


OUTSIDE_COLLEGE_SQL = """
SELECT student_id, student_name, college FROM students WHERE NOT (college = 'NRC')
"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers who boarded at port C or Q."""
    return (
        read_table(spark, data_dir, "passengers")
        .where(F.col("embarked").isin("C", "Q"))
        .select("passenger_id", "pclass", "embarked")
    )


PORT_C_OR_Q_SQL = """
SELECT passenger_id, pclass, embarked FROM passengers WHERE embarked IN ('C', 'Q')
"""


def filter_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer RAD compared with text literals; a non-number matches nothing.

    Each literal is converted to RAD's own type with ``try_cast`` so the
    comparison is numeric, and text that is not a number becomes null rather
    than an error under ANSI mode.
    """
    tracts = read_table(spark, data_dir, "housing_tracts")
    rad_type = tracts.schema["RAD"].dataType
    wanted = F.col("RAD").isin(coerced_literal("4", rad_type), coerced_literal("5", rad_type))
    return tracts.where(wanted | (F.col("RAD") == coerced_literal("x", rad_type))).select(
        "tract_id", "RAD"
    )


RAD_FOUR_OR_FIVE_SQL = """
SELECT tract_id, RAD FROM housing_tracts
WHERE RAD IN (TRY_CAST('4' AS INTEGER), TRY_CAST('5' AS INTEGER))
   OR RAD = TRY_CAST('x' AS INTEGER)
"""


def string_like(spark: SparkSession, data_dir: str, pattern: str = "Ka%") -> DataFrame:
    """Students whose name matches a SQL wildcard pattern, case-sensitively."""
    return read_table(spark, data_dir, "students").where(
        F.col("student_name").like(pattern)
    )


NAME_LIKE_SQL = """
SELECT student_id, student_name, college FROM students WHERE student_name LIKE 'Ka%'
"""


def string_startswith(spark: SparkSession, data_dir: str, prefix: str = "An") -> DataFrame:
    """Students whose name begins with ``prefix`` exactly."""
    return read_table(spark, data_dir, "students").where(
        F.col("student_name").startswith(prefix)
    )


NAME_PREFIX_SQL = """
SELECT student_id, student_name, college FROM students
WHERE starts_with(student_name, 'An')
"""


def string_endswith(spark: SparkSession, data_dir: str, suffix: str = "ott") -> DataFrame:
    """Students whose name ends with ``suffix`` exactly."""
    return read_table(spark, data_dir, "students").where(
        F.col("student_name").endswith(suffix)
    )


NAME_SUFFIX_SQL = """
SELECT student_id, student_name, college FROM students
WHERE ends_with(student_name, 'ott')
"""


def string_contains(spark: SparkSession, data_dir: str, text: str = "ith") -> DataFrame:
    """Students whose name contains ``text`` as a literal substring."""
    return read_table(spark, data_dir, "students").where(
        F.col("student_name").contains(text)
    )


NAME_CONTAINS_SQL = """
SELECT student_id, student_name, college FROM students
WHERE contains(student_name, 'ith')
"""


def student_filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight roster predicates evaluated on every student, as nullable flags.

    Comparisons with null give null, and AND, OR and NOT follow SQL's
    three-valued logic, so a flag is true, false or null.
    """
    sid, name, college = F.col("student_id"), F.col("student_name"), F.col("college")
    return read_table(spark, data_dir, "students").select(
        "student_id",
        "student_name",
        "college",
        (college == "NRC").alias("f_college"),
        ((college == "NRC") & (sid == "1")).alias("f_college_id"),
        name.like("A%").alias("f_like"),
        ((college == "NRC") & (name == "Finlo")).alias("f_college_name"),
        (sid.isin("1", "2") | college.isin("NRC", "WLT")).alias("f_in"),
        (name.startswith("A") & name.endswith("t")).alias("f_starts_ends"),
        name.contains("ith").alias("f_contains"),
        (~(college == "NRC")).alias("f_not"),
    )


ROSTER_FLAGS_SQL = """
SELECT student_id, student_name, college,
       college = 'NRC' AS f_college,
       college = 'NRC' AND student_id = '1' AS f_college_id,
       student_name LIKE 'A%' AS f_like,
       college = 'NRC' AND student_name = 'Finlo' AS f_college_name,
       student_id IN ('1', '2') OR college IN ('NRC', 'WLT') AS f_in,
       starts_with(student_name, 'A') AND ends_with(student_name, 't') AS f_starts_ends,
       contains(student_name, 'ith') AS f_contains,
       NOT (college = 'NRC') AS f_not
FROM students
"""


def filter_equals(spark: SparkSession, data_dir: str, college: str = "NRC") -> DataFrame:
    """Students of one college, compared exactly and case-sensitively."""
    return read_table(spark, data_dir, "students").where(F.col("college") == college)


COLLEGE_EQUALS_SQL = """
SELECT student_id, student_name, college FROM students WHERE college = 'NRC'
"""


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-class female passengers: both conditions must hold."""
    return (
        read_table(spark, data_dir, "passengers")
        .where((F.col("pclass") == 1) & (F.col("sex") == "female"))
        .select("passenger_id", "pclass", "sex", "fare")
    )


FIRST_CLASS_WOMEN_SQL = """
SELECT passenger_id, pclass, sex, fare FROM passengers WHERE pclass = 1 AND sex = 'female'
"""
