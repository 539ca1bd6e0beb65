"""Grouped aggregation that stays even when one key dominates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.joins import salt


def salted_group_stats(
    df: DataFrame,
    keys: str | Sequence[str],
    measures: Sequence[str],
    n_salts: int = 10,
) -> DataFrame:
    """Per-key row count and, per measure, non-null count, sum and mean.

    The first grouping is by key and salt, so a key holding a third of all
    rows is spread over ``n_salts`` reducers; the second merges at most
    ``n_salts`` partial rows per key. Only decomposable parts (counts and
    sums) cross the shuffle; each mean is formed at the end as sum / count,
    never as a mean of partial means.

    Output columns: ``keys``, ``n_rows``, and for each measure ``m``:
    ``n_<m>``, ``sum_<m>``, ``avg_<m>``.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    partial_aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in measures:
        partial_aggs += [F.count(m).alias(f"_n_{m}"), F.sum(m).alias(f"_s_{m}")]
    partial = df.withColumn("_salt", salt(n_salts)).groupBy(*key_cols, "_salt").agg(
        *partial_aggs
    )
    final_aggs = [F.sum("_rows").cast("bigint").alias("n_rows")]
    for m in measures:
        final_aggs += [
            F.sum(f"_n_{m}").cast("bigint").alias(f"n_{m}"),
            F.sum(f"_s_{m}").alias(f"sum_{m}"),
        ]
    merged = partial.groupBy(*key_cols).agg(*final_aggs)
    for m in measures:
        merged = merged.withColumn(
            f"avg_{m}", F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}"))
        )
    return merged
