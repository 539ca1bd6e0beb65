"""Upkeep jobs for delivered measurements: validation and merging."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.quality import classify_measurements, merge_latest, read_latest
from verdant.schemas import MEASURES
from verdant.session import fresh_dir
from verdant.sources import write_format
from verdant.tables import read_table


@dataclass
class ValidationRun:
    """Per-row outcome, counts per status and reason, and the stored outputs."""

    rows: DataFrame
    counts: DataFrame
    clean_path: str
    quarantine_path: str


def run_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> ValidationRun:
    """Check every measurement row; store good rows and quarantine bad ones.

    The checked rows are written once, partitioned by ``status``: the
    ``status=valid`` folder is the clean table (all columns plus
    ``clean_species``), the ``status=quarantined`` folder holds failed rows
    with all their columns and the first failed rule in ``reason``. One scan
    and one write, with no cached copy of the table, produce both. The
    returned per-row outcome is read back from the stored folders, so together
    they provably hold every input row once. The counts per status and reason
    are stored beside them, in a folder of the same name ending in ``-counts``.
    """
    root = out_dir or fresh_dir(spark, "validation")
    samples = read_table(spark, data_dir, "flower_samples")
    known = read_table(spark, data_dir, "species_info")
    checked = classify_measurements(samples, known, MEASURES)
    write_format(checked, "parquet", root, partition_by=["status"])
    stored = spark.read.parquet(root)
    rows = stored.select("sample_id", "received_at", "status", "reason", "clean_species")
    counts = rows.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    write_format(counts, "parquet", f"{root}-counts")
    counts = spark.read.parquet(f"{root}-counts")
    return ValidationRun(
        rows, counts, f"{root}/status=valid", f"{root}/status=quarantined"
    )


def specimen_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row status of the validation job (see ``run_validation``)."""
    return run_validation(spark, data_dir).rows


MEASUREMENT_CHECKS_SQL = """
WITH checked AS (
  SELECT f.sample_id, f.received_at,
    CASE
      WHEN f.sepal_length IS NULL OR f.sepal_width IS NULL
        OR f.petal_length IS NULL OR f.petal_width IS NULL THEN 'missing_measure'
      WHEN f.sepal_length <= 0 OR f.sepal_width <= 0 OR f.petal_length <= 0
        OR f.petal_width <= 0 OR f.sepal_length > 30 OR f.sepal_width > 30
        OR f.petal_length > 30 OR f.petal_width > 30 THEN 'measure_out_of_range'
      WHEN f.species IS NULL THEN 'missing_species'
      WHEN s.species IS NULL THEN 'unknown_species'
    END AS reason,
    lower(trim(f.species, ' ' || chr(9))) AS clean
  FROM flower_samples f
  LEFT JOIN species_info s ON lower(trim(f.species, ' ' || chr(9))) = s.species
)
SELECT sample_id, received_at,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN clean END AS clean_species
FROM checked
"""


def upsert_batches(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    table_path: str,
    n_buckets: int = 64,
    tasks_per_bucket: int | None = None,
) -> DataFrame:
    """Merge delivery batches, in order, into the current specimen table.

    The table keeps, per ``sample_id``, the row with the greatest
    ``received_at``: new specimens are inserted, older versions replaced, and
    a batch older than the stored version changes nothing.
    """
    for batch in batches:
        merge_latest(
            spark, batch, table_path, "sample_id", "received_at", n_buckets, tasks_per_bucket
        )
    return read_latest(spark, table_path)


LATEST_DELIVERY_SQL = """
SELECT sample_id, site_code, collected_at, received_at, sepal_length, sepal_width,
       petal_length, petal_width, species, collector, notes, source_file
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY received_at DESC) AS rn
  FROM flower_samples
) WHERE rn = 1
"""
