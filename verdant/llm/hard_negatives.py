"""Mine hard negatives: rows of another label that score close to a positive.

Vectors are scaled to whole numbers, so scores are exact and ties are real. With
each vector its angles to a few reference directions are stored. By the
triangle inequality they bound the angle between two vectors, and times the
norms the score. Rows are stored by their nearest direction, in runs of similar
angles. A run is scored against those anchors only whose window of wanted scores
overlaps the bounds.

Anchors are a stated share of the rows. They are sent to the tasks in blocks of
limited size, and every block is compared with all rows where these lie. Tasks
hand on a few best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.llm.words import runs

# Whole steps that a component of 1 makes.
STEPS = 256
# Reference directions, and the rows that they are picked from.
DIRECTIONS = 8
SAMPLE = 1_000
# Rows that are bounded, and scored, together.
RUN = 256
# Anchors, and bytes of their vectors, that are sent to the tasks at a time.
BLOCK_ROWS = 8_192
BLOCK_BYTES = 32 << 20
# Scores that a task gathers before it keeps the best only.
GATHERED = 1_000_000
# Larger than any error of a stored angle.
SLACK = 4e-6
# Vectors as long as this, in steps, could have scores beyond 64 bits.
LONGEST = 2.0**31

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of sampled rows that lie far apart from each other."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(DIRECTIONS, sample.shape[1])
    picked, near = [0], units @ units[0]
    for _ in range(DIRECTIONS - 1):
        picked.append(int(near.argmin()))
        near = np.maximum(near, units @ units[picked[-1]])
    return units[picked]


def _prepared(vectors: DataFrame) -> DataFrame:
    """Scaled vectors with norm and angles, near ones together."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .where((F.size("embedding") > 0) & usable)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding")
    )
    # The directions only steer the order and the bounds, never the result.
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"]
    sizes = sample.map(len)
    directions = {n: _directions(np.stack(sample[sizes == n].to_list())) for n in sizes.unique() if n}

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = pa.array(sizes == size)
                flat = lists.filter(own).flatten().cast(pa.float64()).to_numpy()
                rows = np.floor(STEPS * flat).reshape(-1, size)
                norm = np.linalg.norm(rows, axis=1)
                towards = directions.get(size, np.eye(DIRECTIONS, size))
                cosine = rows @ towards.T / np.maximum(norm, 1)[:, None]
                angle = np.arccos(np.clip(cosine, -1, 1))
                offsets = pa.array(np.arange(len(rows) + 1) * size, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").filter(own),
                        batch.column("label").filter(own),
                        pa.array(np.full(len(rows), size), pa.int32()),
                        pa.ListArray.from_arrays(offsets, rows.ravel()),
                        pa.array(norm),
                        pa.array(list(angle), pa.list_(pa.float64())),
                        pa.array(angle.argmin(axis=1), pa.int32()),
                        pa.array(angle.min(axis=1)),
                    ],
                    names=["vec_id", "label", "size", "steps", "norm", "angles", "nearest", "angle"],
                )

    schema = (
        "vec_id long, label long, size int, steps array<double>, norm double, "
        "angles array<double>, nearest int, angle double"
    )
    order = ["size", "nearest", "angle", "vec_id"]
    return (
        rows.mapInArrow(prepare, schema)
        .where(F.col("norm") < LONGEST)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


@dataclass
class _Rows:
    """Vectors of one length."""

    ids: np.ndarray
    labels: np.ndarray
    steps: np.ndarray
    norm: np.ndarray
    angles: np.ndarray

    @classmethod
    def by_size(cls, rows: pa.RecordBatch | pa.Table) -> dict[int, _Rows]:
        if isinstance(rows, pa.Table):
            rows = rows.combine_chunks()
        sizes, out = rows.column("size").to_numpy(), {}
        for size in np.unique(sizes).tolist():
            own = rows.filter(pa.array(sizes == size))
            columns = [own.column(c) for c in ("vec_id", "label", "steps", "norm", "angles")]
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            ids, labels, steps, norm, angles = columns
            out[size] = cls(ids.to_numpy(), labels.to_numpy(), _matrix(steps), norm.to_numpy(), _matrix(angles))
        return out

    def part(self, rows: slice | np.ndarray) -> _Rows:
        return _Rows(*(x[rows] for x in (self.ids, self.labels, self.steps, self.norm, self.angles)))

    def scores(self, others: _Rows) -> np.ndarray:
        """Inner products, exact."""
        if self.norm.max() * others.norm.max() < 2**53:
            return (self.steps @ others.steps.T).astype(np.int64)
        return self.steps.astype(np.int64) @ others.steps.T.astype(np.int64)

    def bounds(self, run: _Rows) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that a row of ``run`` can have with each
        of these rows."""
        low, high = run.angles.min(axis=0), run.angles.max(axis=0)
        apart = np.maximum(low - self.angles, self.angles - high).max(axis=1)
        to_low, to_high = self.angles + low, self.angles + high
        reach = np.where(to_high <= np.pi, to_high, np.where(to_low >= np.pi, 2 * np.pi - to_low, np.pi))
        most = np.cos(np.clip(apart - SLACK, 0, np.pi))
        least = np.cos(np.clip(reach.min(axis=1) + SLACK, 0, np.pi))
        short, long = run.norm.min(), run.norm.max()
        return (
            np.floor(self.norm * least * np.where(least < 0, long, short)) - 1,
            np.ceil(self.norm * most * np.where(most > 0, long, short)) + 1,
        )


class _Wanted:
    """The best rows for each anchor in each of its windows of scores."""

    def __init__(self, anchors: _Rows, floor: np.ndarray, ceiling: np.ndarray, same_label: bool, count: int):
        self.anchors, self.floor, self.ceiling = anchors, floor.copy(), ceiling
        self.same_label, self.count = same_label, count
        self.found = [np.zeros((3, 0), dtype=np.int64)]
        self.n_found = 0

    def look(self, run: _Rows) -> None:
        least, most = self.anchors.bounds(run)
        overlap = (most[:, None] >= self.floor) & (least[:, None] <= self.ceiling)
        if self.same_label:
            overlap &= np.isin(self.anchors.labels, run.labels)[:, None]
        who = np.flatnonzero(overlap.any(axis=1))
        if not len(who):
            return
        anchors = self.anchors.part(who)
        scores = anchors.scores(run)
        allowed = (anchors.labels[:, None] == run.labels) == self.same_label
        allowed &= anchors.ids[:, None] != run.ids
        for window in range(self.floor.shape[1]):
            fits = allowed & (scores >= self.floor[who, window, None]) & (scores <= self.ceiling[who, window, None])
            anchor, row = np.nonzero(fits)
            slot = who[anchor] * self.floor.shape[1] + window
            self.found.append(np.stack([slot, run.ids[row], scores[anchor, row]]))
            self.n_found += len(slot)
        if self.n_found > GATHERED:
            self.best()

    def best(self) -> np.ndarray:
        """Window, row and score of the best so far; raises the floors."""
        slot, row, score = np.concatenate(self.found, axis=1)
        order = np.lexsort((row, -score, slot))
        slot, row, score = slot[order], row[order], score[order]
        first = runs(slot)
        rank = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        full = rank == self.count - 1
        self.floor.ravel()[slot[full]] = score[full]
        keep = rank < self.count
        self.found = [np.stack([slot[keep], row[keep], score[keep]])]
        self.n_found = 0
        return self.found[0]


def _best_rows(
    rows: DataFrame, windows: dict[int, tuple[_Rows, np.ndarray, np.ndarray]], same_label: bool, count: int
) -> DataFrame:
    """The ``count`` best rows for every anchor and window of scores:
    ``anchor_id``, ``window``, ``row_id``, ``score`` and ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {size: _Wanted(*window, same_label, count) for size, window in shared.value.items()}
        for batch in batches:
            for size, own in _Rows.by_size(batch).items():
                if size in wanted:
                    for first in range(0, len(own.ids), RUN):
                        wanted[size].look(own.part(slice(first, first + RUN)))
        for one in wanted.values():
            slot, row, score = one.best()
            anchor, window = np.divmod(slot, one.floor.shape[1])
            columns = {"anchor_id": one.anchors.ids[anchor], "window": window, "row_id": row, "score": score}
            yield pa.RecordBatch.from_pydict(columns)

    best = rows.mapInArrow(search, "anchor_id long, window long, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has whole-number ``vec_id`` and ``label`` and an array
    ``embedding``; anchors are its rows where ``is_anchor``, a condition on
    ``vec_id``, holds. Components are scaled by ``STEPS`` and rounded down; the
    score of two rows is their inner product. Higher scores come first, equal
    ones by ``vec_id``. Positives are the first ``n_positives`` other rows of
    the anchor's label. Negatives are the first ``n_negatives`` rows of other
    labels whose score lies in the ``percent`` range of the positive's score;
    a positive below 0 has none.

    Result: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. An anchor without a positive, or a
    positive without a negative, has no rows.

    Rows take no part if id, label or vector is null, the vector is empty, a
    component is null or not finite, or the scaled vector is ``LONGEST`` or longer. Of rows that
    share an id the one of least label and vector counts. Vectors of different
    lengths are not compared. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = stored(_prepared(vectors), "vectors")
    anchors = rows.where(is_anchor)
    n, size = anchors.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_blocks = 1 + max(n // BLOCK_ROWS, 8 * size // BLOCK_BYTES)
    results = []
    for i in range(n_blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i)
        block = _Rows.by_size(part.toArrow())
        every = {
            size: (a, np.full((len(a.ids), 1), _LEAST), np.full((len(a.ids), 1), _MOST))
            for size, a in block.items()
        }
        positives = stored(_best_rows(rows, every, True, n_positives), "positives")
        found = positives.select("anchor_id", "rank", "score").toPandas()
        windows = {size: (a, *_score_ranges(a.ids, found, n_positives, percent)) for size, a in block.items()}
        negatives = _best_rows(rows, windows, False, n_negatives)
        of = positives.select(
            "anchor_id",
            (F.col("rank") - 1).cast("long").alias("window"),
            F.col("row_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        results.append(
            stored(
                negatives.join(of, ["anchor_id", "window"]).select(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    F.col("row_id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                ),
                "negatives",
            )
        )
    return reduce(DataFrame.unionAll, results)


def _score_ranges(
    ids: np.ndarray, positives: pd.DataFrame, count: int, percent: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest negative score for each anchor and positive."""
    floor, ceiling = np.full((len(ids), count), _MOST), np.full((len(ids), count), _LEAST)
    place = {anchor: i for i, anchor in enumerate(ids.tolist())}
    for anchor, rank, score in positives.itertuples(index=False):
        if anchor in place:
            floor[place[anchor], rank - 1] = -(-percent[0] * score // 100)
            ceiling[place[anchor], rank - 1] = percent[1] * score // 100
    return floor, ceiling
