"""Row validation with quarantine, and merging re-delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from verdant.operators.joins import broadcast_join

# Characters trimmed from both ends of a label before it is compared.
LABEL_TRIM_CHARS = " \t"


def clean_label(col: str | Column) -> Column:
    """Label with spaces and tabs trimmed from both ends, in lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(LABEL_TRIM_CHARS)))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is true, else null.

    ``rules`` lists ``(name, failed)`` pairs in priority order; a null
    condition counts as not failed.
    """
    out = None
    for name, failed in rules:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def classify_measurements(
    samples: DataFrame,
    known_species: DataFrame,
    measures: Sequence[str],
    low: float = 0.0,
    high: float = 30.0,
) -> DataFrame:
    """Add ``reason``, ``status`` and ``clean_species`` to measurement rows.

    Rules, first failure wins: a missing measure; a measure not above ``low``
    or above ``high``; a missing species; a species that, trimmed and
    lower-cased, is not in ``known_species.species``. Valid rows get the
    cleaned species, quarantined rows get null there.
    """
    known = known_species.select(F.col("species").alias("_known")).distinct()
    keyed = samples.withColumn("_clean", clean_label("species"))
    matched = broadcast_join(
        keyed, known.withColumnRenamed("_known", "_clean").withColumn("_hit", F.lit(True)),
        "_clean",
        how="left",
    )
    missing = F.lit(False)
    out_of_range = F.lit(False)
    for m in measures:
        missing = missing | F.col(m).isNull()
        out_of_range = out_of_range | (F.col(m) <= low) | (F.col(m) > high)
    reason = first_failed_rule(
        [
            ("missing_measure", missing),
            ("measure_out_of_range", out_of_range),
            ("missing_species", F.col("species").isNull()),
            ("unknown_species", F.col("_hit").isNull()),
        ]
    )
    return (
        matched.withColumn("reason", reason)
        .withColumn(
            "status",
            F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"),
        )
        .withColumn(
            "clean_species", F.when(F.col("reason").isNull(), F.col("_clean"))
        )
        .drop("_clean", "_hit")
    )


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    key: str,
    version: str,
    n_buckets: int = 64,
    tasks_per_bucket: int | None = None,
) -> None:
    """Merge ``batch`` into the table at ``table_path``, keeping per ``key``
    the row with the greatest ``version``.

    The stored table is partitioned into ``n_buckets`` hash buckets of the key.
    A merge reads only the buckets the batch touches, picks the latest row per
    key over stored and new rows, and replaces just those buckets (dynamic
    partition overwrite). Because "keep the greatest version" is associative
    and idempotent, re-running a batch changes nothing and the result does
    not depend on how rows were cut into batches. The merge reads and
    replaces buckets of the same table in one job: dynamic overwrite writes
    new files to a staging folder and swaps the touched bucket folders only
    at job commit, after every task has finished reading, so a retried task
    still finds the old files.

    Each bucket is merged by ``tasks_per_bucket`` tasks, each owning a fixed
    hash slice of the bucket's keys and writing one file. By default the
    count follows ``spark.sql.shuffle.partitions`` (shuffle partitions divided
    by buckets, at least one), so a large table's merge runs as wide as the
    cluster's other shuffles instead of one task per bucket.

    Every stored row names the bucket count. A merge with another count would
    miss the stored versions of its keys, so it is refused with a ValueError.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")
    columns = batch.columns
    incoming = batch.withColumn("_bucket", bucket)
    touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
    if not touched:
        return
    try:
        table = spark.read.parquet(table_path)
        row = table.select("_n_buckets").first()
        if row and row[0] != n_buckets:
            raise ValueError(f"the table has {row[0]} buckets, not {n_buckets}")
        stored = table.where(F.col("_bucket").isin(touched))
        candidates = incoming.unionByName(stored.select(*columns, "_bucket"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        candidates = incoming
    if tasks_per_bucket is None:
        shuffle_width = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks_per_bucket = max(1, shuffle_width // n_buckets)
    # A second, independent hash of the key picks the slice within a bucket.
    # Clustering by (bucket, slice) first lets the per-key grouping reuse that
    # layout, since the slice is a function of the key: each slice of a bucket
    # is merged, and written, by exactly one task.
    piece = F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(tasks_per_bucket))
    latest = (
        candidates.withColumn("_slice", piece.cast("int"))
        .repartition(n_buckets * tasks_per_bucket, "_bucket", "_slice")
        .groupBy("_bucket", "_slice", key)
        .agg(F.max_by(F.struct(*columns), F.col(version)).alias("_row"))
    )
    (
        latest.select("_row.*", F.lit(n_buckets).alias("_n_buckets"), "_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(table_path)
    )


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table without its bucket columns."""
    return spark.read.parquet(table_path).drop("_bucket", "_n_buckets")
