"""Streaming jobs on upload files written here, run across a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from verdant.schemas import FLOWER_SAMPLES
from verdant.streaming import (
    compact_site_counts,
    current_site_counts,
    ingest_uploads,
    site_daily_counts,
)

T0 = dt.datetime(2024, 3, 1, 8, 0, 0, 123456)


def _row(sample_id, site, collected, received, species="setosa"):
    return (sample_id, site, collected, received, 5.1, 3.5, 1.4, 0.2, species, "C-001", None,
            f"upload_{site}.csv")


def _upload(spark, rows, folder):
    spark.createDataFrame(rows, FLOWER_SAMPLES).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_drops_redeliveries_across_restarts(spark, scratch_dir):
    uploads, table, ckpt = f"{scratch_dir}/up", f"{scratch_dir}/t", f"{scratch_dir}/c"
    first = [_row(1, "ST-0001", T0, T0), _row(2, "ST-0002", T0, T0)]
    # The same delivery arrives twice: once in each of the first two files.
    second = [_row(2, "ST-0002", T0, T0), _row(3, "ST-0001", T0, T0 + dt.timedelta(hours=1))]
    _upload(spark, first, uploads)
    _upload(spark, second, uploads)
    ingest_uploads(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    # A correction of specimen 1 with a later receipt time, after a restart.
    third = [_row(1, "ST-0001", T0, T0 + dt.timedelta(days=1), species="virginica")]
    _upload(spark, third, uploads)
    out = ingest_uploads(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    got = Counter((r["sample_id"], r["received_at"]) for r in out.collect())
    assert got == Counter(
        {(1, T0): 1, (2, T0): 1, (3, T0 + dt.timedelta(hours=1)): 1, (1, T0 + dt.timedelta(days=1)): 1}
    )
    # Running again with nothing new changes nothing.
    again = ingest_uploads(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    assert again.count() == 4


def test_a_batch_leaves_one_file_per_month(spark, scratch_dir):
    uploads, table = f"{scratch_dir}/up", f"{scratch_dir}/t"
    days = [T0 + dt.timedelta(days=d) for d in range(90)]
    _upload(spark, [_row(i, "ST-0001", t, t) for i, t in enumerate(days * 3)], uploads)
    out = ingest_uploads(spark, uploads, table, f"{scratch_dir}/c", FLOWER_SAMPLES)
    assert out.count() == 270
    assert len(out.inputFiles()) == len({(t.year, t.month) for t in days})


def test_site_counts_include_late_rows_and_survive_restart(spark, scratch_dir):
    uploads, table, ckpt = f"{scratch_dir}/up", f"{scratch_dir}/t", f"{scratch_dir}/c"
    day = T0.date()
    _upload(spark, [_row(1, "ST-0001", T0, T0), _row(1, "ST-0001", T0, T0)], uploads)
    _upload(spark, [_row(2, "ST-0001", T0, T0 + dt.timedelta(days=3))], uploads)
    site_daily_counts(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    later = T0 + dt.timedelta(days=150)
    # Specimen 3 was collected on the first day but uploaded 150 days later.
    _upload(spark, [_row(4, "ST-0002", later, later), _row(3, "ST-0001", T0, later)], uploads)
    out = site_daily_counts(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    got = {(r["site_code"], r["collect_date"]): (r["n_specimens"], r["n_rows"]) for r in out.collect()}
    assert got == {("ST-0001", day): (3, 4), ("ST-0002", later.date()): (1, 1)}


def test_compacted_counts_equal_the_full_changelog(spark, scratch_dir):
    uploads, table, ckpt = f"{scratch_dir}/up", f"{scratch_dir}/t", f"{scratch_dir}/c"
    _upload(spark, [_row(1, "ST-0001", T0, T0), _row(2, "ST-0001", T0, T0)], uploads)
    site_daily_counts(spark, uploads, table, ckpt, FLOWER_SAMPLES)
    first = compact_site_counts(spark, table, f"{scratch_dir}/k1")
    # Specimen 1 is delivered again and specimen 5 is new, after compaction.
    _upload(spark, [_row(1, "ST-0001", T0, T0 + dt.timedelta(days=2)), _row(5, "ST-0003", T0, T0)], uploads)
    site_daily_counts(spark, uploads, table, ckpt, FLOWER_SAMPLES)

    def as_dict(df):
        return {(r["site_code"], r["collect_date"]): (r["n_specimens"], r["n_rows"]) for r in df.collect()}

    full = as_dict(current_site_counts(spark, table))
    assert as_dict(current_site_counts(spark, table, first)) == full
    second = compact_site_counts(spark, table, f"{scratch_dir}/k2", compacted_path=first)
    assert as_dict(current_site_counts(spark, table, second)) == full
    assert full == {("ST-0001", T0.date()): (2, 3), ("ST-0003", T0.date()): (1, 1)}


def test_very_late_rows_are_stored_once_and_counted(spark, scratch_dir):
    uploads, table, counts = f"{scratch_dir}/up", f"{scratch_dir}/t", f"{scratch_dir}/n"
    late = T0 - dt.timedelta(days=210)
    _upload(spark, [_row(1, "ST-0001", T0, T0)], uploads)
    for _ in range(2):
        ingest_uploads(spark, uploads, table, f"{scratch_dir}/c1", FLOWER_SAMPLES)
        site_daily_counts(spark, uploads, counts, f"{scratch_dir}/c2", FLOWER_SAMPLES)
        # A specimen collected and received long before the newest row.
        _upload(spark, [_row(2, "ST-0001", late, late)], uploads)
    stored = ingest_uploads(spark, uploads, table, f"{scratch_dir}/c1", FLOWER_SAMPLES)
    assert sorted(r["sample_id"] for r in stored.collect()) == [1, 2]
    out = site_daily_counts(spark, uploads, counts, f"{scratch_dir}/c2", FLOWER_SAMPLES)
    got = {r["collect_date"]: (r["n_specimens"], r["n_rows"]) for r in out.collect()}
    assert got == {T0.date(): (1, 1), late.date(): (1, 2)}
