"""Merge many small upload files into few large ones per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources import write_format

MAX_ROWS_PER_FILE = 1_000_000


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All files below ``path``, whatever their folders are called."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _months(df: DataFrame, time_col: str, files: str) -> DataFrame:
    """Rows, files and a checksum of all values per month.

    The checksum adds up the rows' hashes, so it knows how often a row occurs
    and does not depend on order.
    """
    row_hash = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns])
    return (
        df.withColumns({"_hash": row_hash, "_file": F.input_file_name()})
        .groupBy(F.trunc(time_col, "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_file").alias(files),
            F.sum(F.col("_hash").cast("decimal(38,0)")).alias("checksum"),
        )
    )


def compact_uploads(
    spark: SparkSession,
    landing: str,
    target: str,
    schema: T.StructType,
    time_col: str = "collected_at",
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the files below ``landing`` as a table with a folder per month.

    A month of up to ``max_rows`` rows becomes one file. A larger one is dealt
    out evenly over as many files as it needs, so no task writes more than one
    file's rows. The new table replaces ``target``. It is read back, and an
    error is raised if a month's rows differ from the landing files. Those
    stay.

    Returns ``month_start``, ``n_rows``, ``n_files_before``, ``n_files_after``.
    """
    rows = read_landing(spark, landing, schema)
    before = _months(rows, time_col, "n_files_before").collect()  # one row per month
    # A tenth more room keeps an uneven deal from spilling into further files.
    files = {
        r["month_start"]: 1 if r["n_rows"] <= max_rows else -(-11 * r["n_rows"] // (10 * max_rows))
        for r in before
    }
    first, slots = {}, 0
    for month, n in sorted(files.items()):
        first[month], slots = slots, slots + n
    plan = spark.createDataFrame(
        [(m, first[m], n) for m, n in files.items()], "_month date, _first int, _files int"
    )
    dealt = (
        rows.withColumn("_month", F.trunc(time_col, "month"))
        .withColumn("_row", F.monotonically_increasing_id())
        .join(F.broadcast(plan), "_month")
        .withColumn("_slot", F.col("_first") + F.pmod("_row", "_files"))
        .repartition(max(1, slots), "_slot")
    )
    write_format(
        dealt.select(*schema.names, "_month"),
        "parquet",
        target,
        partition_by=["_month"],
        maxRecordsPerFile=str(max_rows),
    )
    after = _months(read_landing(spark, target, schema), time_col, "n_files_after")
    pairs = {r["month_start"]: r for r in after.collect()}
    for old in before:
        new = pairs.get(old["month_start"])
        if new is None or (new["n_rows"], new["checksum"]) != (old["n_rows"], old["checksum"]):
            raise RuntimeError(f"rows of {old['month_start']} changed while merging files into {target}")
    return spark.createDataFrame(
        [(r["month_start"], r["n_rows"], r["n_files_before"], pairs[r["month_start"]]["n_files_after"]) for r in before],
        "month_start date, n_rows bigint, n_files_before bigint, n_files_after bigint",
    )


ROWS_AND_DAYS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', collected_at) AS DATE) AS month_start, count(*) AS n_rows,
       count(DISTINCT CAST(collected_at AS DATE)) AS n_files_before, CAST(1 AS BIGINT) AS n_files_after
FROM flower_samples GROUP BY ALL
"""
