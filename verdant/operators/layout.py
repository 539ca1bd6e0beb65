"""Partition layout, caching and lineage control."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import checkpoint_dir, fresh_dir


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each non-empty partition of ``df``.

    The count runs on the executors (one partial count per task); only one row
    per partition comes back. Empty partitions do not appear.
    """
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


@contextmanager
def persisted(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the body of a ``with`` block, then release it.

    Blocks that do not fit in memory spill to local disk; a lost executor's
    blocks are recomputed from lineage, so caching never risks results.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and forget how it was made.

    Later stages read the stored files; a long chain of steps no longer grows
    the plan, and a lost executor re-reads files instead of replaying the
    chain.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def cut_lineage_columnar(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for large tables whose values repeat.

    The rows are stored as Parquet in the shared checkpoint folder. Repeated
    values then take next to no room, where a plain checkpoint writes every row
    out in full, and later stages read only the columns they use.
    """
    path = fresh_dir(df.sparkSession, "lineage-cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
