"""Join strategies for large tables.

Spark already picks broadcast, shuffled-hash or sort-merge joins and, with
adaptive execution on, splits skewed partitions at run time. These helpers
cover what the planner cannot know on its own:

- ``broadcast_join`` broadcasts a side only after proving it is small.
- ``salted_join`` spreads every key of the large side over N salts.
- ``split_heavy_join`` joins the heaviest keys by broadcast and the rest by
  shuffle, then combines the two parts.
- ``write_bucketed`` / ``bucketed_join`` store both sides bucketed on the key
  so repeated joins read co-located buckets with no shuffle at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that the joins here will ship to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 100_000
# Largest side, in bytes of its rows written as JSON text, that they will ship.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(
    small: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> bool:
    """True when ``small`` has at most ``max_rows`` rows and those rows, as
    JSON text, take at most ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows, so it costs little even
    when the answer is no. The byte bound catches few but wide rows (long
    free text) that a row bound alone would let through; JSON text length is
    a stand-in for the rows' size in memory, within a small factor.
    """
    probe = small.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*small.columns)))), F.lit(0)).alias(
            "bytes"
        ),
    ).first()
    return probe["n"] <= max_rows and probe["bytes"] <= max_bytes


def broadcast_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join with ``small`` sent to every executor when its size allows.

    The large side is then read and joined in place, with no shuffle. When the
    small side turns out larger than ``max_rows`` rows or ``max_bytes``
    bytes (see ``fits_broadcast``), the join falls back to
    Spark's own choice (a shuffled join, re-planned at run time by adaptive
    execution), so a growing lookup never exhausts executor memory.
    """
    keys = _keys(on)
    if fits_broadcast(small, max_rows, max_bytes):
        return large.join(F.broadcast(small), keys, how)
    return large.join(small, keys, how)


def salt(n_salts: int) -> Column:
    """Salt in ``[0, n_salts)`` that deals rows round-robin within a partition.

    It is derived from the row's position in its input partition, so even a
    hot key made entirely of identical rows is spread evenly. Re-reading the
    same file split gives the same positions, so a retried task reproduces
    its salts.
    """
    return F.pmod(F.monotonically_increasing_id(), F.lit(n_salts)).cast("int")


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    n_salts: int = 10,
    how: str = "inner",
) -> DataFrame:
    """Join where each key of ``large`` is spread over ``n_salts`` partitions.

    Every row of ``large`` gets one salt; every row of ``small`` is repeated
    once per salt, so each salted large row still finds all of its partners.
    A hot key then lands on ``n_salts`` reducers instead of one. Only inner and
    left joins (``large`` on the left) keep their meaning under salting.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    keys = _keys(on)
    salted_large = large.withColumn("_salt", salt(n_salts))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_large.join(salted_small, keys + ["_salt"], how).drop("_salt")


def heavy_keys(
    large: DataFrame,
    on: str | Sequence[str],
    min_share: float,
    key_counts: DataFrame | None = None,
    count_col: str = "_n",
) -> list[tuple]:
    """Keys of ``large`` holding at least ``min_share`` of its rows.

    The large side is scanned once, into one count per key; the total comes
    from those counts. A caller that already holds the per-key row counts
    (keys plus ``count_col``) passes them as ``key_counts`` and the large side
    is not read at all. At most ``1 / min_share`` keys can qualify, so the
    list that reaches the driver has a fixed bound whatever the table size.
    Null keys are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    keys = _keys(on)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    if key_counts is None:
        counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).persist()
    else:
        counts = key_counts.select(*keys, count_col)
    try:
        total = counts.agg(F.sum(count_col)).first()[0] or 0
        heavy = counts.where(
            not_null & (F.col(count_col) >= F.lit(min_share * total))
        ).select(*keys)
        limit = int(1 / min_share) + 1
        return [tuple(r) for r in heavy.limit(limit).collect()]
    finally:
        if key_counts is None:
            counts.unpersist()


def _key_match(keys: list[str], values: list[tuple]) -> Column:
    if not values:
        return F.lit(False)
    if len(keys) == 1:
        return F.col(keys[0]).isin([v[0] for v in values])
    return F.struct(*keys).isin([F.struct(*[F.lit(x) for x in v]) for v in values])


def split_heavy_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    min_share: float = 0.05,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    key_counts: DataFrame | None = None,
    count_col: str = "_n",
) -> DataFrame:
    """Inner join that handles the heaviest keys apart from the rest.

    Keys holding at least ``min_share`` of the large side's rows are joined
    with their (few) partners broadcast, so the heavy rows never shuffle. The
    other keys go through a normal shuffled join. The two parts are disjoint
    by key, so their union is exactly the plain inner join. If the heavy keys'
    partners are too many to broadcast, that part is salted instead.
    ``key_counts`` (see ``heavy_keys``) saves the scan that finds the heavy
    keys when the caller already has per-key row counts of ``large``.
    """
    keys = _keys(on)
    heavy = heavy_keys(large, keys, min_share, key_counts, count_col)
    is_heavy = _key_match(keys, heavy)
    light_part = large.where(~is_heavy).join(small.where(~is_heavy), keys, "inner")
    if not heavy:
        return light_part
    heavy_small = small.where(is_heavy)
    heavy_large = large.where(is_heavy)
    if fits_broadcast(heavy_small, max_broadcast_rows):
        heavy_part = heavy_large.join(F.broadcast(heavy_small), keys, "inner")
    else:
        heavy_part = salted_join(heavy_large, heavy_small, keys)
    return heavy_part.unionByName(light_part)


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    n_buckets: int,
    table_name: str | None = None,
) -> str:
    """Store ``df`` at ``path`` bucketed and sorted by ``key``.

    Rows are first hash-partitioned on ``key`` into ``n_buckets`` partitions,
    which matches Spark's bucket hash, so each task writes exactly one bucket
    file instead of one file per bucket. The table is registered in the
    session catalog (external, at ``path``) because Spark keeps bucket
    metadata there. Returns the table name.
    """
    name = table_name or f"bucketed_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(n_buckets, key)
        .write.mode("overwrite")
        .bucketBy(n_buckets, key)
        .sortBy(key)
        .option("path", path)
        .format("parquet")
        .saveAsTable(name)
    )
    return name


def bucketed_join(
    spark: SparkSession,
    left_table: str,
    right_table: str,
    on: str,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join of two tables bucketed alike on ``on``.

    With equal bucket counts each bucket of one side meets the same bucket of
    the other, so neither side is shuffled. The merge hint keeps Spark from
    broadcasting a side that happens to be small today.
    """
    left = spark.table(left_table)
    right = spark.table(right_table)
    return left.join(right.hint("merge"), on, how)
