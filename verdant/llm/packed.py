"""Hand many small values to other tasks in few rows.

A row for every 8-byte key costs far more than the key. Tasks therefore write
the keys for one receiver as one row of bytes, and numpy reads them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def deal(n: int, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Columns as one row of bytes for each of ``n`` parts that ``by`` names."""
    part = (by % np.uint64(n)).astype(np.uint16 if n < 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(n + 1))
    packed = {name: column[order] for name, column in columns.items()}
    used = np.flatnonzero(np.diff(ends)).tolist()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used, pa.int64()),
            *(
                pa.array([c[ends[i] : ends[i + 1]].tobytes() for i in used], pa.binary())
                for c in packed.values()
            ),
        ],
        names=["part", *packed],
    )


def gather(batches: Iterator[pa.RecordBatch], **types: type) -> list[np.ndarray]:
    """The columns that ``deal`` packed, of all rows of a task."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in types}
    for batch in batches:
        for name, kind in types.items():
            parts[name] += [np.frombuffer(b, dtype=kind) for b in batch.column(name).to_pylist()]
    return [np.concatenate([np.zeros(0, kind), *parts[name]]) for name, kind in types.items()]
