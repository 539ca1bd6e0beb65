"""Structured Streaming jobs over measurement upload files.

Every job reads a folder of upload files as a stream with a declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes to a
stored table. Run with the ``availableNow`` trigger, a job processes whatever
has arrived and stops; the next run resumes from the checkpoint, so stopping
and restarting between uploads loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.ml.models import PREDICTED, score
from verdant.schemas import MEASURES

DEFAULT_MAX_FILES_PER_TRIGGER = 100


def read_uploads(
    spark: SparkSession,
    upload_dir: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Upload files as a stream, oldest first, with a declared schema."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(upload_dir)
    )


def _run_available(writer, checkpoint: str, target: str | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(target) if target is not None else query.start()
    handle.awaitTermination()
    error = handle.exception()
    if error is not None:
        raise error


def _store_new_rows(
    rows: DataFrame, table_path: str, checkpoint: str, keys: tuple[str, ...], time_col: str
) -> None:
    """Append the rows of a stream whose ``keys`` are not stored yet.

    The table is partitioned by the month of ``time_col`` and by micro-batch.
    Equal deliveries have equal times, so a batch is compared only with the
    stored rows of its own months, however old they are. A replayed batch
    replaces its own partitions. Rows are gathered by month before writing, a
    large month in several tasks, so that a batch leaves few files.
    """
    columns = rows.columns

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(list(keys)).withColumn("_month", F.date_format(time_col, "yyyy-MM"))
        # One value per calendar month in the batch.
        months = [r[0] for r in batch.select(F.date_format(time_col, "yyyy-MM")).distinct().collect()]
        try:
            stored = spark.read.parquet(table_path)
            earlier = stored.where(
                F.col("_month").cast("string").isin(months) & (F.col("_batch") != batch_id)
            )
            new = new.join(earlier.select(*keys), list(keys), "left_anti")
        except AnalysisException as err:
            # Before the first batch there is no table.
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        (
            new.select(*columns, "_month", F.lit(batch_id).alias("_batch"))
            .hint("rebalance", "_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_month", "_batch")
            .parquet(table_path)
        )

    _run_available(rows.writeStream.foreachBatch(store), checkpoint)


def ingest_uploads(
    spark: SparkSession,
    upload_dir: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
    keys: tuple[str, ...] = ("sample_id", "received_at"),
    time_col: str = "received_at",
) -> DataFrame:
    """Append newly uploaded rows to a Parquet table, each delivery once.

    Exact re-deliveries (equal ``keys``, which include ``time_col``) are
    dropped. Rows may come in any order and any time late; none is lost.
    Returns the stored table.
    """
    _store_new_rows(read_uploads(spark, upload_dir, schema), table_path, checkpoint, keys, time_col)
    return spark.read.parquet(table_path).select(*schema.names)


def site_daily_counts(
    spark: SparkSession,
    upload_dir: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
) -> DataFrame:
    """Running counts of distinct specimens and rows per site and day.

    Each micro-batch stores its own counts per site, collection day and
    specimen in its own partition of ``table_path``, so a replayed batch
    replaces them. Counts of all batches add up, whatever the order and however
    late a row arrives, and the stream keeps no state. Returns the current
    counts per site and day.
    """
    rows = read_uploads(spark, upload_dir, schema).select(
        "site_code", F.to_date("collected_at").alias("collect_date"), "sample_id"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(*_COUNTER_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    _run_available(rows.writeStream.foreachBatch(store), checkpoint)
    return current_site_counts(spark, table_path)


_COUNTER_KEYS = ["site_code", "collect_date", "sample_id"]


def _summed_counters(counters: DataFrame) -> DataFrame:
    """Per counter, the sum over its batches and the newest of them."""
    return counters.groupBy(*_COUNTER_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("batch_id").alias("batch_id"),
    )


def _counters_since(
    spark: SparkSession, table_path: str, compacted_path: str | None
) -> DataFrame:
    """All counter rows: a compacted table plus the batches written after it.

    The filter on ``batch_id`` is a partition filter, so batches already
    folded into the compacted table are not read.
    """
    counters = spark.read.parquet(table_path).select(*_COUNTER_KEYS, "n_rows", "batch_id")
    if compacted_path is None:
        return counters
    compacted = spark.read.parquet(compacted_path).select(
        *_COUNTER_KEYS, "n_rows", "batch_id"
    )
    # The newest batch folded in; null (nothing folded in) keeps every batch.
    upto = compacted.agg(F.max("batch_id")).first()[0]
    newer = counters if upto is None else counters.where(F.col("batch_id") > F.lit(upto))
    return compacted.unionByName(newer)


def compact_site_counts(
    spark: SparkSession,
    table_path: str,
    out_path: str,
    compacted_path: str | None = None,
) -> str:
    """Fold the stored counter batches into one table at ``out_path``.

    Each counter keeps its sum and the newest batch in it, so
    ``current_site_counts(spark, table_path, out_path)`` reads this table plus
    only the batches written afterwards. ``compacted_path`` names an earlier
    compaction to build on. The changelog itself is left untouched; the new
    table replaces anything at ``out_path``, which must differ from both
    inputs. Returns ``out_path``.
    """
    if out_path in (table_path, compacted_path):
        raise ValueError("out_path must be a new location")
    summed = _summed_counters(_counters_since(spark, table_path, compacted_path))
    summed.write.mode("overwrite").parquet(out_path)
    return out_path


def current_site_counts(
    spark: SparkSession, table_path: str, compacted_path: str | None = None
) -> DataFrame:
    """Distinct specimens and rows per site and day from the stored counters.

    The batches' values of a counter add up to its current count. With
    ``compacted_path`` (see ``compact_site_counts``) only the batches written
    after that compaction are read from the changelog.
    """
    latest = _summed_counters(_counters_since(spark, table_path, compacted_path))
    return latest.groupBy("site_code", "collect_date").agg(
        F.count(F.lit(1)).alias("n_specimens"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )


def score_uploads(
    spark: SparkSession,
    upload_dir: str,
    model_path: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
) -> DataFrame:
    """Score newly uploaded rows with a saved classifier; store each once.

    The model is loaded once and applied to each micro-batch on the
    executors. Re-deliveries of a row are scored but stored only once; rows may
    arrive any time late.
    """
    model = PipelineModel.load(model_path)
    rows = read_uploads(spark, upload_dir, schema)
    scored = score(
        model,
        rows,
        MEASURES,
        ["sample_id", "received_at"],
        with_probability=False,
    )
    _store_new_rows(scored, table_path, checkpoint, ("sample_id", "received_at"), "received_at")
    return spark.read.parquet(table_path).select("sample_id", "received_at", PREDICTED)
