"""Locate the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name``, stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table lazily.

    Nothing is scanned here: Catalyst later prunes the columns and pushes the
    filters of whatever query uses the result into the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
