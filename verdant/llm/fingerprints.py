"""Fingerprint documents by their improbable byte sequences.

Every window of 64 bytes gets a rank from the entropy of its bytes: ordinary
text repeats its common letters, so the more even the bytes, the rarer the
window. A window that stays the rarest while the view slides over it becomes a
feature. Where fewer than two do, as in short texts, every window that is the
rarest of some view is a feature, and so is the whole text. Features are hashed
into a chain of Bloom filters, 160 to a filter, and two documents are compared
by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Bytes of a window, and windows in view when the rarest is picked.
WINDOW = 64
# Views a window must win to become a feature.
LEAST_WINS = 16
# Windows with less entropy, in bits a byte, are runs of few symbols.
LEAST_ENTROPY = 1.0
FEATURES_PER_FILTER = 160
FILTER_BITS = 2048
BITS_PER_FEATURE = 5

_COUNTS = np.arange(WINDOW + 1, dtype=np.float64)
# Entropy is lost as c * log2(c) over the counts c of a window's bytes.
_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1)) / WINDOW
_STEPS = np.append(np.diff(_TERMS), 0)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, at least one window long.

    Sliding by one byte changes two counts: that of the byte that leaves and
    that of the byte that comes. Both are read off the sorted positions of
    each byte value, so no window is counted anew.
    """
    n = len(data)
    order = np.argsort(data, kind="stable")
    place = data[order].astype(np.int64) * (2 * n + 2 * WINDOW) + order
    index = np.arange(n)
    ahead, behind = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    ahead[order] = np.searchsorted(place, place + WINDOW - 1, "right") - index - 1
    behind[order] = index - np.searchsorted(place, place - WINDOW + 1, "left")
    first = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    changes = _STEPS[behind[WINDOW:]] - _STEPS[ahead[: n - WINDOW]]
    return np.log2(WINDOW) - np.concatenate([[first], first + np.cumsum(changes)])


def feature_positions(data: np.ndarray) -> tuple[np.ndarray, bool]:
    """Starts of the windows that become features, in order, and whether they
    tell the text from others: one window alone says nothing about the rest."""
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int64), False
    entropy = window_entropy(data)
    # Rounding keeps equal windows equal wherever they stand.
    rank = np.where(entropy < LEAST_ENTROPY, 1 << 20, np.rint((8 - entropy) * 4096)).astype(np.int64)
    views = (rank << 40) | np.arange(len(rank))
    width = 1
    while width < WINDOW and len(views) > width:
        views = np.minimum(views[:-width], views[width:])
        width *= 2
    starts = np.flatnonzero(np.append(True, views[1:] != views[:-1]))
    wins = np.diff(np.append(starts, len(views)))
    winners = views[starts]
    ordinary = winners >> 40 < 1 << 20
    chosen = ordinary & (wins >= LEAST_WINS)
    enough = bool(chosen.sum() > 1)
    return winners[chosen if enough else ordinary] & ((1 << 40) - 1), enough


def digest(data: bytes) -> np.ndarray:
    """Chained filters of a text, one row of bytes each; none for b""."""
    if not data:
        return np.zeros((0, FILTER_BITS // 8), dtype=np.uint8)
    codes = np.frombuffer(data, dtype=np.uint8)
    at, enough = feature_positions(codes)
    words = np.zeros((0, WINDOW // 8), dtype=np.uint64)
    if len(at):
        words = codes[at[:, None] + np.arange(WINDOW)].view(np.uint64)
    mixed = np.zeros(len(at), dtype=np.uint64)
    for word in words.T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    if not enough:
        whole = hashlib.blake2b(data, digest_size=8).digest()
        mixed = np.append(mixed, np.frombuffer(whole, dtype=np.uint64))
    bits = np.zeros((-(-len(mixed) // FEATURES_PER_FILTER), FILTER_BITS), dtype=bool)
    row = np.arange(len(mixed)) // FEATURES_PER_FILTER
    for i in range(BITS_PER_FEATURE):
        bits[row, (mixed >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common bits, 0 for what chance gives and 1 for equal filters.

    Every filter of the shorter chain is held against its best match in the
    other one and counts by the number of its bits.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(a) == len(b))
    in_a, in_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for i, one in enumerate(a):
        common = np.bitwise_count(one & b).sum(axis=1, dtype=np.int64)
        chance = in_a[i] * in_b / FILTER_BITS
        score = (common - chance) / (np.minimum(in_a[i], in_b) - chance)
        best[i] = min(1.0, max(0.0, score.max()))
    return float((best * in_a).sum() / in_a.sum())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def compare_with_edits(docs: DataFrame, ranges_per_task: int = 4) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and their likeness.

    The next document is the one with the next smaller ``doc_id``; after the
    smallest comes the largest. An edited copy has the last half of its
    characters replaced by as many from the start of the next document.

    ``docs`` has ``doc_id`` and ``text``. A null text counts as empty; a null
    id comes last. Rows with equal ids follow each other by text. Two empty
    texts have likeness 1, an empty and another one 0.

    Documents are dealt to tasks by ranges of ids, and each range also gets
    the first document of the range after it, so every text crosses the
    network about once and no task needs another one's result.
    """
    spark = docs.sparkSession
    rank = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    ids = docs.select(rank.alias("rank"))
    n_ranges = ranges_per_task * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile("rank", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
    bounds = np.unique(np.array(cuts, dtype=np.float64))

    def range_of(rank: pd.Series) -> np.ndarray:
        return np.searchsorted(bounds, rank.to_numpy(dtype=np.float64), "right")

    @F.pandas_udf("long")
    def number(rank: pd.Series) -> pd.Series:
        return pd.Series(range_of(rank))

    # One row per range: its largest id, which follows the range above it.
    tops = ids.groupBy(number("rank").alias("range")).agg(F.max("rank").alias("top")).toPandas()
    tops = tops.sort_values("range")
    above = dict(zip(tops["top"], [*tops["range"][1:], *tops["range"][:1]]))

    @F.pandas_udf("array<long>")
    def places(rank: pd.Series) -> pd.Series:
        """Twice the range of a row; one more where it only follows a range."""
        own = 2 * range_of(rank)
        return pd.Series(
            [[r, 2 * above[i] + 1] if i in above else [r] for r, i in zip(own.tolist(), rank.tolist())]
        )

    dealt = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rank.alias("rank"))
        .select("doc_id", "text", F.explode(places("rank")).alias("place"))
        .withColumn("range", F.floor(F.col("place") / 2))
        .repartition(n_ranges // ranges_per_task, "range")
        .sortWithinPartitions("place", F.col("doc_id").desc_nulls_last(), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(*(c.to_pylist() for c in batch.columns)):
                own = digest(text.encode())
                if last is not None:
                    rows.append(_compared(*last, text, own))
                last = None if place % 2 else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return dealt.select("doc_id", "text", "place").mapInArrow(compare, from_arrow_schema(RESULT))


def _compared(
    doc_id: int | None, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray
) -> dict[str, object]:
    half = len(text) // 2
    edited = (text[: len(text) - half] + next_text[:half]).encode()
    changed = digest(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited).hexdigest(),
        "fingerprint": as_text(own),
        "edited_fingerprint": as_text(changed),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, next_own),
    }
