"""Database tables over JDBC.

The URL, table name and credentials are arguments, never session settings.
Reads are split into ranges of a numeric column and run in parallel; Spark's
first range also takes nulls and its last range is open-ended, so no row is
missed or read twice at a range edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table``; by default the table is replaced."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``.

    The bounds come from one MIN/MAX query run inside the database; only
    those two numbers reach the driver.
    """
    props = properties or {}
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
