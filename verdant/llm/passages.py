"""Remove byte passages that an earlier document already has.

Equal windows of 50 bytes contain the same 16-byte sequences, so also the same
one of smallest hash. That anchor names the shard where all windows around it
meet. Only stretches whose anchor occurs in several texts are sent there, with
the bytes around them. A shard sorts the suffixes of its stretches by induced
sorting and takes the common prefix of each with its neighbour in the order, in
text order. Runs of suffixes with 50 common bytes are equal windows; all but
those of the earliest document go.

Equal texts are compared once: the earliest stands for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.packed import deal, gather
from verdant.llm.shingles import mix, text_chunks
from verdant.llm.storage import stored
from verdant.llm.suffixes import same_bytes, suffix_array

# Bytes of the sequences that anchors are chosen from.
GRAM = 16
# Never part of UTF-8; keeps stretches apart in a shard.
_BETWEEN = b"\xff"
# Bytes of stretches sorted at a time.
PORTION = 2 << 20
# Bytes of stretches, about, that make up a shard; more of them make more shards.
SHARD = 128 << 20
# Stretches, or anchors, that a task gathers before it hands them on.
FLUSH = 1_000_000


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position."""
    rows, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        rows = rows[:-width] * factor + rows[width:]
        width *= 2
    return mix(rows)


def _least_in_view(rows: np.ndarray, view: int) -> np.ndarray:
    width = 1
    while 2 * width <= view:
        rows = np.minimum(rows[:-width], rows[width:])
        width *= 2
    return np.minimum(rows[: len(rows) - view + width], rows[view - width :])


def stretches(codes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, none across the texts at ``offsets``:
    text number, first window, end of the run, anchor."""
    if len(codes) < window:
        return tuple(np.zeros((3, 0), dtype=np.int64)) + (np.zeros(0, dtype=np.uint64),)
    anchor = _least_in_view(_gram_hashes(codes), window - GRAM + 1)
    change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    starts = np.unique(np.concatenate([change, offsets[:-1]]))
    starts = starts[starts < len(anchor)]
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(anchor)), offsets[text + 1] - window + 1)
    keep = starts < ends
    return text[keep], starts[keep], ends[keep], anchor[starts[keep]]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def repeated_windows(
    pieces: list[bytes], first: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``pieces`` that a piece with a smaller ``first`` also has.

    Returns piece number, start and end of each run of such windows.
    """
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(piece, len(number)) for piece in pieces], dtype=np.int64)
    text = np.frombuffer(_BETWEEN.join([*number, b""]), dtype=np.uint8)
    sizes = np.fromiter(map(len, number), dtype=np.int64, count=len(number))
    begins = np.cumsum(sizes + 1) - sizes - 1

    order = suffix_array(text, window)
    neighbour = np.empty_like(order)
    neighbour[order[1:]], neighbour[order[:1]] = order[:-1], order[:1]
    at = np.arange(len(text))
    # Common prefixes in text order, as far as the window asks.
    common = same_bytes(text, at, neighbour, np.full(len(text), window))
    common[order[:1]] = False

    earliest = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, first)
    holder = np.repeat(earliest, sizes + 1)
    runs = np.flatnonzero(~common[order])
    least = np.minimum.reduceat(holder[order], runs)
    of_window = np.empty(len(text), dtype=np.int64)
    of_window[order] = np.repeat(least, np.diff(np.append(runs, len(order))))

    lengths = sizes[which] - window + 1
    owner = np.repeat(np.arange(len(pieces)), lengths)
    place = _ranges(np.zeros(len(pieces), dtype=np.int64), lengths)
    gone = of_window[_ranges(begins[which], lengths)] < first[owner]
    owner, place = owner[gone], place[gone]
    new = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))[: len(owner)]
    last = np.append(new[1:], True)[: len(owner)]
    return owner[new], place[new], place[last] + 1


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Removed is every byte covered by a string of ``window`` bytes that also
    starts in a row with a smaller ``doc_id``; strings are judged on the texts
    as given. ``n_spans`` counts the removed runs and ``kept`` holds the other
    bytes, which need not be valid UTF-8 at the seams.

    Only ``doc_id`` and ``text`` are read. A null text is empty. Rows with
    equal ids don't affect each other. Null ids come after all others. Texts
    shorter than ``window`` stay whole.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce("doc_id", F.lit(2**63 - 1))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    firsts = stored(
        texts.groupBy("node").agg(F.min(rank).alias("first")).toDF("node", "first"), "first-rows"
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, nodes, count = [], [], 0
        for batch in batches:
            ids, done = batch.column("node").to_numpy(), 0
            for codes, offsets in text_chunks(batch.column("text")):
                text, _, _, anchor = stretches(codes, offsets, window)
                rows.append(anchor)
                nodes.append(ids[done + text])
                done += len(offsets) - 1
                count += len(anchor)
            if count > FLUSH:
                anchor, node = np.concatenate(rows), np.concatenate(nodes)
                yield deal(n, anchor >> np.uint64(32), anchor=anchor, node=node)
                rows, nodes, count = [], [], 0
        if rows:
            anchor, node = np.concatenate(rows), np.concatenate(nodes)
            yield deal(n, anchor >> np.uint64(32), anchor=anchor, node=node)

    def in_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, node = gather(batches, anchor=np.uint64, node=np.int64)
        order = np.lexsort((node, anchor))
        anchor, node = anchor[order], node[order]
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
        count = np.diff(np.append(starts, len(anchor)))
        several = np.repeat(node[starts] != node[starts + count - 1], count)
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (node[1:] != node[:-1]))[: len(anchor)]
        new = np.flatnonzero(new)
        times = np.diff(np.append(new, len(anchor))).astype(np.uint32)[several[new]]
        keep = new[several[new]]
        yield deal(n, node[keep].view(np.uint64), anchor=anchor[keep], node=node[keep], times=times)

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, node, times = gather(batches, anchor=np.uint64, node=np.int64, times=np.uint32)
        order = np.argsort(node, kind="stable")
        anchor, node = anchor[order], node[order]
        before = np.append(0, np.cumsum(times[order], dtype=np.int64))
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(node)])
        parts = np.split(anchor, starts[1:]) if len(starts) else []
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(node[starts]),
                pa.array([p.tobytes() for p in parts], pa.binary()),
                pa.array(np.diff(before[np.append(starts, len(node))])),
            ],
            names=["node", "anchors", "n_stretches"],
        )

    packed = "part long, anchor binary, node binary"
    shared = (
        texts.select("node", "text")
        .mapInArrow(anchors, packed)
        .repartition(n, "part")
        .mapInArrow(in_several, f"{packed}, times binary")
        .repartition(n, "part")
        .mapInArrow(by_text, "node long, anchors binary, n_stretches long")
    )
    shared = stored(shared.join(firsts, "node"), "shared-anchors")
    # A stretch has some 20 windows, and 28 bytes say where it comes from.
    volume = (shared.agg(F.sum("n_stretches")).first()[0] or 0) * (window + 50)
    shards = max(n, -(-volume // SHARD))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, ...]] = []

        def dealt() -> pa.RecordBatch:
            anchor, node, first, start, size, body = (np.concatenate(c) for c in zip(*held))
            held.clear()
            part = (anchor >> np.uint64(32)) % np.uint64(shards)
            order = np.argsort(part, kind="stable")
            begins = np.cumsum(size) - size
            body = body[_ranges(begins[order], size[order].astype(np.int64))]
            ends = np.searchsorted(part[order], np.arange(shards + 1))
            bytes_at = np.append(0, np.cumsum(size[order], dtype=np.int64))[ends]
            used = np.flatnonzero(np.diff(ends)).tolist()
            slot = anchor.astype(np.uint32)
            columns = [c[order] for c in (slot, node, first, start, size)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int64()),
                    *(
                        pa.array([c[ends[i] : ends[i + 1]].tobytes() for i in used], pa.binary())
                        for c in columns
                    ),
                    pa.array([body[bytes_at[i] : bytes_at[i + 1]].tobytes() for i in used], pa.binary()),
                ],
                names=["part", "slot", "node", "first", "start", "size", "body"],
            )

        for batch in batches:
            nodes, firsts = (batch.column(c).to_numpy() for c in ("node", "first"))
            new = np.array([not (x in seen or seen.add(x)) for x in nodes.tolist()], dtype=bool)
            batch = batch.filter(pa.array(new))
            nodes, firsts = nodes[new], firsts[new]
            known, done = batch.column("anchors").to_pylist(), 0
            for codes, offsets in text_chunks(batch.column("text")):
                text, start, end, anchor = stretches(codes, offsets, window)
                several = np.frombuffer(b"".join(known[done : done + len(offsets) - 1]), dtype=np.uint64)
                keep = np.isin(anchor, several)
                text, start, end = text[keep], start[keep], end[keep]
                size = end - start + window - 1
                held.append(
                    (anchor[keep], nodes[done + text], firsts[done + text], start - offsets[text],
                     size.astype(np.int32), codes[_ranges(start, size)])
                )
                done += len(offsets) - 1
            if sum(len(h[0]) for h in held) > FLUSH // 4:
                yield dealt()
        if held:
            yield dealt()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, nodes, firsts, begins, size, body = gather(
            batches, slot=np.uint32, node=np.int64, first=np.int64, start=np.int64, size=np.int32, body=np.uint8
        )
        ends = np.cumsum(size, dtype=np.int64)
        # Equal windows share a slot, so a task can sort its shard in portions.
        portions = 1 + len(body) // PORTION
        for portion in range(portions):
            own = np.flatnonzero(slots % portions == portion)
            if not len(own):
                continue
            node, first, start = nodes[own], firsts[own], begins[own]
            pieces = [
                body[a:b].tobytes() for a, b in zip((ends - size)[own].tolist(), ends[own].tolist())
            ]
            piece, begin, end = repeated_windows(pieces, first, window)
            yield deal(
                n, node[piece].view(np.uint64),
                node=node[piece], begin=start[piece] + begin, end=start[piece] + end + window - 1,
            )

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, begin, end = gather(batches, node=np.int64, begin=np.int64, end=np.int64)
        order = np.lexsort((begin, node))
        node, begin, end = node[order], begin[order], end[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(node)])
        bounds = [*starts.tolist(), len(node)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(node[starts]),
                *(
                    pa.array([c[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                    for c in (begin, end)
                ),
            ],
            names=["node", "begin", "end"],
        )

    spans = (
        texts.join(shared, "node")
        .select("doc_id", "text", "node", "first", "anchors")
        .mapInArrow(cut, "part long, slot binary, node binary, first binary, start binary, size binary, body binary")
        .repartition(shards, "part")
        .mapInArrow(compare, "part long, node binary, begin binary, end binary")
        .repartition(n, "part")
        .mapInArrow(join_spans, "node long, begin binary, end binary")
    )
    marks = firsts.join(spans, "node", "left")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = [
                    _kept((text or "").encode(), whole, begin, end, window)
                    for text, whole, begin, end in zip(
                        *(part.column(c).to_pylist() for c in ("text", "later", "begin", "end"))
                    )
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return (
        texts.join(marks, "node")
        .select("doc_id", "text", (rank > F.col("first")).alias("later"), "begin", "end")
        .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _kept(
    data: bytes, later: bool, begin: bytes | None, end: bytes | None, window: int
) -> tuple[int, int, int, bytes]:
    """Sizes and rest of a text; a later copy of an equal text goes whole."""
    if later and len(data) >= window:
        return len(data), len(data), 1, b""
    if begin is None:
        return len(data), 0, 0, data
    begins, ends = (np.frombuffer(x, dtype=np.int64) for x in (begin, end))
    reach = np.maximum.accumulate(ends)
    # Overlapping and touching spans are one removed run.
    new = np.append(True, begins[1:] > reach[:-1])
    first, last = begins[new].tolist(), reach[np.append(new[1:], True)].tolist()
    rest = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)]))
    return len(data), len(data) - len(rest), len(first), rest
