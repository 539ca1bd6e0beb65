"""Join jobs: lookups, skew-safe joins, bucketed joins and prediction attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import (
    broadcast_join,
    bucketed_join,
    salted_join,
    split_heavy_join,
    write_bucketed,
)
from verdant.operators.layout import cut_lineage
from verdant.session import fresh_dir
from verdant.tables import read_table


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species descriptions attached to every measurement row.

    The lookup is broadcast after a size check, so the measurement table is
    joined where it lies and never shuffled. Matching is exact; null never
    matches.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "species"
    )
    lookup = read_table(spark, data_dir, "species_info")
    return broadcast_join(samples, lookup, "species").select(
        "sample_id", "received_at", "species", "description", "petal_size"
    )


MEASUREMENTS_WITH_SPECIES_SQL = """
SELECT f.sample_id, f.received_at, f.species, s.description, s.petal_size
FROM flower_samples f JOIN species_info s ON f.species = s.species
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows enriched from the species lookup by a plain inner join.

    No strategy is forced: Catalyst broadcasts the lookup while its size
    estimate is small and plans a sort-merge join once it is not.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "species"
    )
    lookup = read_table(spark, data_dir, "species_info")
    return samples.join(lookup, "species", "inner").select(
        "sample_id", "received_at", "species", "description", "petal_size"
    )


def _site_rows(samples: DataFrame) -> DataFrame:
    return samples.groupBy("site_code").agg(F.count(F.lit(1)).alias("site_rows"))


def join_salted(spark: SparkSession, data_dir: str, n_salts: int = 10) -> DataFrame:
    """Each measurement row with its site's row count, hot sites salted.

    Measurement rows carry one of ``n_salts`` salts and the per-site table is
    repeated once per salt, so the hottest site is joined by ``n_salts``
    tasks and no match is lost.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "site_code"
    )
    return salted_join(samples, _site_rows(samples), "site_code", n_salts).select(
        "sample_id", "received_at", "site_code", "site_rows"
    )


MEASUREMENTS_WITH_SITE_ROWS_SQL = """
SELECT f.sample_id, f.received_at, f.site_code, s.site_rows
FROM flower_samples f
JOIN (SELECT site_code, COUNT(*) AS site_rows FROM flower_samples GROUP BY site_code) s
  ON f.site_code = s.site_code
"""


def join_split_heavy(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Each measurement row with its site's row count, heavy sites apart.

    Sites holding at least ``min_share`` of the rows are joined by broadcast
    of their few totals; all other sites go through a shuffled join. The
    per-site totals (one row per site) are computed once and stored; they
    serve both as the join's small side and to find the heavy sites, so the
    measurement table is read once for the totals and once per join part.
    """
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at", "site_code"
    )
    totals = cut_lineage(_site_rows(samples))
    return split_heavy_join(
        samples, totals, "site_code", min_share, key_counts=totals, count_col="site_rows"
    ).select("sample_id", "received_at", "site_code", "site_rows")


def join_bucketed(
    spark: SparkSession, data_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Raw deliveries joined to the current specimen table with no shuffle.

    Both tables are stored bucketed and sorted by ``sample_id`` with the same
    bucket count; the join then merges matching buckets directly. Storing
    costs one shuffle per table, once; every later join on ``sample_id`` is
    free of shuffles.
    """
    buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    samples = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", "received_at"
    )
    raw_table = write_bucketed(
        samples, fresh_dir(spark, "deliveries"), "sample_id", buckets
    )
    # Grouped from the stored buckets, where a specimen's rows lie together.
    current = spark.table(raw_table).groupBy("sample_id").agg(
        F.max("received_at").alias("latest_received_at")
    )
    current_table = write_bucketed(
        current, fresh_dir(spark, "current"), "sample_id", buckets
    )
    joined = bucketed_join(spark, raw_table, current_table, "sample_id")
    return joined.select(
        "sample_id",
        "received_at",
        "latest_received_at",
        (F.col("received_at") == F.col("latest_received_at")).alias("is_latest"),
    )


DELIVERIES_WITH_LATEST_SQL = """
SELECT f.sample_id, f.received_at, c.latest_received_at,
       f.received_at = c.latest_received_at AS is_latest
FROM flower_samples f
JOIN (SELECT sample_id, MAX(received_at) AS latest_received_at
      FROM flower_samples GROUP BY sample_id) c
  ON f.sample_id = c.sample_id
"""


# The job's own lookup rows: each canonical species and a word for its size.
SPECIES_SIZE_WORDS = [
    ("setosa", "small"),
    ("versicolor", "medium"),
    ("virginica", "large"),
]


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement counts for species listed in rows held by the job.

    The counts are aggregated first (one row per species value), then the
    tiny local lookup is left-joined to them, so a listed species without
    measurements gets 0.
    """
    lookup = spark.createDataFrame(SPECIES_SIZE_WORDS, "species string, size_word string")
    counts = (
        read_table(spark, data_dir, "flower_samples")
        .where(F.col("species").isin([s for s, _ in SPECIES_SIZE_WORDS]))
        .groupBy("species")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return lookup.join(counts, "species", "left").select(
        "species", "size_word", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


LISTED_SPECIES_COUNTS_SQL = """
SELECT l.species, l.size_word, COUNT(f.species) AS n_rows
FROM (VALUES ('setosa', 'small'), ('versicolor', 'medium'), ('virginica', 'large'))
       AS l(species, size_word)
LEFT JOIN flower_samples f ON f.species = l.species
GROUP BY l.species, l.size_word
"""


def attach_predictions(
    rows: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str],
    classes: Sequence[str],
    predicted_col: str = "predicted",
    output_col: str = "prediction",
) -> DataFrame:
    """Join class predictions back to their rows by key, as class indexes.

    ``predictions`` holds one row per key with the predicted class name in
    ``predicted_col``; it becomes its 0-based position in ``classes`` as a
    double. Rows without a prediction get null. Matching is by key only,
    never by row position, so no ordering assumption is needed.
    """
    class_index = F.array_position(
        F.array(*[F.lit(c) for c in classes]), F.col(predicted_col)
    )
    indexed = predictions.select(
        *keys,
        F.when(class_index > 0, (class_index - 1).cast("double")).alias(output_col),
    )
    return rows.join(indexed, list(keys), "left")
