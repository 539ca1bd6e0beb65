"""Declared schemas of the tables the jobs work on.

Readers of text formats (CSV, JSON) take these instead of inferring types,
which costs an extra pass over the data and can pick narrower integer types
or drop the time-zone-free timestamp type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

FLOWER_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("collected_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SPECIES_INFO = T.StructType(
    [
        T.StructField("species", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("petal_size", T.StringType()),
    ]
)

HOUSING_TRACTS = T.StructType(
    [
        T.StructField("tract_id", T.LongType()),
        T.StructField("CRIM", T.DoubleType()),
        T.StructField("ZN", T.DoubleType()),
        T.StructField("INDUS", T.DoubleType()),
        T.StructField("CHAS", T.IntegerType()),
        T.StructField("NOX", T.DoubleType()),
        T.StructField("RM", T.DoubleType()),
        T.StructField("AGE", T.DoubleType()),
        T.StructField("DIS", T.DoubleType()),
        T.StructField("RAD", T.IntegerType()),
        T.StructField("TAX", T.IntegerType()),
        T.StructField("PTRATIO", T.DoubleType()),
        T.StructField("LSTAT", T.DoubleType()),
        T.StructField("Price", T.DoubleType()),
    ]
)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sib_sp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", T.StringType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("college", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.LongType()),
    ]
)

BY_NAME = {
    "flower_samples": FLOWER_SAMPLES,
    "species_info": SPECIES_INFO,
    "housing_tracts": HOUSING_TRACTS,
    "passengers": PASSENGERS,
    "students": STUDENTS,
    "employees": EMPLOYEES,
}
