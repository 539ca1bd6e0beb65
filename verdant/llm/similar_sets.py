"""Join texts whose shingle sets have a Jaccard similarity above a threshold.

Signatures follow PartEnum. Sets are grouped into bands of about equal size. In
a band, similar sets differ in at most ``k`` shingles. The domain of shingle
hashes is cut into ``k + j`` ranges, so similar sets agree on at least ``j``
whole ranges, and each range of a set, hashed, is one signature. Small sets use
every shingle as a signature, which is the same with ranges of one shingle.

Similar sets thus share a known number of signatures. A signature that no other
set has can't help, and with the signatures of a set in order of rarity, one of
the first few must be shared. This leaves unrelated texts without candidates,
even if a passage is common to very many of them. All candidates that could
connect two groups are compared exactly.

Equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.packed import deal, gather
from verdant.llm.shingles import ShingleHasher, mix
from verdant.llm.storage import stored
from verdant.operators.joins import broadcast_join

# Sets below this size use their shingles as signatures.
SMALL = 100
# 64-bit words of the bits that bound how far two sets differ.
ODD_WORDS = 8
# Signatures that a task gathers before it hands them on.
FLUSH = 100_000


def node_of(shingles: np.ndarray) -> int:
    """A number for a set that equal sets share, below 2**63."""
    total = np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)
    return int(mix(total)[0] >> np.uint64(1))


def odd_bits(shingles: np.ndarray) -> list[int]:
    """Which of 512 classes hold an odd number of shingles, as 64-bit words.

    Two sets differ in at least as many shingles as these bits do.
    """
    odd = np.bincount((mix(shingles) >> np.uint64(55)).astype(np.int64), minlength=64 * ODD_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


@dataclass
class SignatureScheme:
    """Signatures for sets with a Jaccard similarity of ``percent`` or more."""

    percent: int
    cuts: dict[int, tuple[int, np.ndarray]] = field(default_factory=dict)

    def band_end(self, band: int) -> int:
        """Size at which the next band begins."""
        return -(-SMALL * 100 ** (band + 1) // self.percent ** (band + 1))

    def _ranges(self, band: int) -> tuple[int, np.ndarray]:
        """Agreeing ranges that are certain, and where the ranges begin."""
        if band not in self.cuts:
            largest = self.band_end(band) - 1
            apart = 2 * largest * (100 - self.percent) // (100 + self.percent)
            agree = max(8, apart // 5)
            n = apart + agree
            cuts = [(i << 64) // n for i in range(1, n)]
            self.cuts[band] = agree, np.array(cuts, dtype=np.uint64)
        return self.cuts[band]

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Groups of signatures, each with how many a similar set shares."""
        size = len(shingles)
        if not size:
            return
        if size * self.percent < SMALL * 100:
            yield shingles, -(-size * self.percent // 100)
        if size < SMALL:
            return
        band = 0
        while self.band_end(band) <= size:
            band += 1
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles))])
        # A similar set lies in the same band or in one of its neighbours.
        for scheme in (band, band + 1):
            agree, cuts = self._ranges(scheme)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [size]])
            number = np.arange(1, len(at), dtype=np.uint64) + np.uint64(scheme << 32)
            rows = mix(sums[at[1:]] - sums[at[:-1]] + mix(number))
            filled = at[1:] > at[:-1]
            empty = len(rows) - int(filled.sum())
            # Ranges empty in both sets agree too. They are signatures only
            # where they alone could make up the number of agreeing ranges.
            yield (rows[filled], agree - empty) if empty < agree else (rows, 1)


def _rare_signatures(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``signature`` and ``node``: the shared signatures of every set that must
    hold one of those of any similar set. ``company`` is how often others hold
    the signatures of the node; it is largest for the original among copies."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, scheme, seen = ShingleHasher(words), SignatureScheme(percent), set()
        rows, nodes, needs, sizes, gathered = [], [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                signature = np.concatenate(rows)
                owner = [np.repeat(np.array(c, dtype=np.int64), sizes) for c in (nodes, needs)]
                yield deal(
                    n, signature >> np.uint64(32),
                    signature=signature, node=owner[0], need=owner[1].astype(np.int32),
                )
                for kept in (rows, nodes, needs, sizes):
                    kept.clear()

        for batch in batches:
            for shingles in hasher.sets(batch.column(0)):
                node = node_of(shingles)
                if node in seen:
                    continue
                seen.add(node)
                for group, (signatures, need) in enumerate(scheme.signatures(shingles)):
                    rows.append(signatures)
                    nodes.append(node)
                    # The groups of a set are told apart by the remainder.
                    needs.append(4 * need + group)
                    sizes.append(len(signatures))
                    gathered += len(signatures)
                if gathered > FLUSH:
                    yield from flush()
                    gathered = 0
        yield from flush()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, node, need = gather(batches, signature=np.uint64, node=np.int64, need=np.int32)
        order = np.argsort(signature)
        same = signature[order][1:] == signature[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        order = order[np.lexsort((need[order], node[order], signature[order]))]
        signature, node, need = signature[order], node[order], need[order]
        # Equal sets from several tasks count once.
        new = np.ones(len(order), dtype=bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]) | (need[1:] != need[:-1])
        signature, node, need = signature[new], node[new], need[new]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(signature)])
        count = np.diff(np.append(starts, len(signature)))
        holders = np.repeat(count, count)
        keep = holders > 1
        if keep.any():
            yield deal(
                n, node[keep].view(np.uint64), signature=signature[keep], node=node[keep],
                need=need[keep], holders=holders[keep].astype(np.int64),
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, node, need, holders = gather(
            batches, signature=np.uint64, node=np.int64, need=np.int32, holders=np.int64
        )
        order = np.lexsort((signature, holders, need, node))
        signature, node, need = signature[order], node[order], need[order]
        starts = np.flatnonzero(
            np.append(True, (node[1:] != node[:-1]) | (need[1:] != need[:-1]))[: len(node)]
        )
        count = np.diff(np.append(starts, len(node)))
        company = np.repeat(np.add.reduceat(holders[order], starts), count) if len(starts) else node
        place = np.arange(len(node)) - np.repeat(starts, count)
        keep = place <= np.repeat(count, count) - need // 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature[keep].view(np.int64)), pa.array(node[keep]), pa.array(company[keep])],
            names=["signature", "node", "company"],
        )

    packed = "part long, signature binary, node binary, need binary"
    return (
        docs.select("text")
        .mapInArrow(sign, packed)
        .repartition(n, "part")
        .mapInArrow(shared, packed + ", holders binary")
        .repartition(n, "part")
        .mapInArrow(cut, "signature long, node long, company long")
    )


def link_similar_texts(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``text_hash`` and ``is_first``
    of every row of ``docs``.

    Two texts link when the sets of their shingles of ``words`` words have at
    least ``percent`` hundredths of their union in common. ``component_id`` is
    the smallest id that a text reaches over links, its own included. The text
    with that id ``is_first``; of several texts with it, the one with the smallest
    ``text_hash`` (``xxhash64`` of the text).

    Null texts and texts without words have no shingle and link with nothing.
    Texts with equal sets link, repeated rows too. Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            sets = [(len(s), node_of(s) if len(s) else None) for s in hasher.sets(batch.column(2))]
            sizes, nodes = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "node"],
            )

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sets = stored(
        hashed.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, node long"),
        "shingle-sets",
    )
    # Rows without an id come last.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = (
        sets.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(order).alias("first"), F.min("text_hash").alias("text_hash"))
    )
    signatures = stored(_rare_signatures(docs, percent, words), "signatures")
    classes = _similar_nodes(hashed, nodes, signatures, percent, words)
    labelled = nodes.join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("first"))
    found = stored(labelled.drop("first").join(smallest, "component").select("node", "first"), "classes")
    return sets.join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        "text_hash",
        F.coalesce(F.col("first") == order, F.lit(True)).alias("is_first"),
    )


def _similar_nodes(
    hashed: DataFrame, nodes: DataFrame, signatures: DataFrame, percent: int, words: int
) -> DataFrame:
    """``node`` and ``component`` of every node that is similar to another."""

    def hash_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            found = [(node_of(s), s.tobytes(), len(s), odd_bits(s)) for s in hasher.sets(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), types)],
                names=["node", "shingles", "size", "odd"],
            )

    types = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())]
    held = signatures.select("node").distinct().join(nodes, "node").select("text_hash")
    sets = stored(
        broadcast_join(hashed, held, "text_hash")
        .select("text")
        .mapInArrow(hash_again, "node long, shingles binary, size long, odd array<long>")
        .dropDuplicates(["node"]),
        "candidate-sets",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(*(batch.column(c).to_pylist() for c in ("sa", "sb"))):
                both = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in (one, two)])
                union = len(np.unique(both))
                keep.append(100 * (len(both) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(pairs: DataFrame) -> DataFrame:
        shingles = sets.select("node", "shingles")
        return stored(
            pairs.join(shingles.toDF("a", "sa"), "a")
            .join(shingles.toDF("b", "sb"), "b")
            .mapInArrow(compare, "a long, b long"),
            "similar",
        )

    # Most groups hang together through the one that shares most with the rest.
    centres = signatures.groupBy("signature").agg(F.max(F.struct("company", "node"))["node"].alias("a"))
    stars = signatures.join(centres, "signature").where(F.col("a") != F.col("node"))
    links = similar(stars.select("a", F.col("node").alias("b")).distinct())
    classes = connected_components(links)

    # What is left are candidates between groups that aren't connected yet.
    placed = signatures.select("signature", "node").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    split = (
        placed.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where(F.col("low") < F.col("high"))
        .select("signature")
    )
    open_rows = stored(placed.join(split, "signature"), "open-signatures").join(
        sets.select("node", "size", *[F.col("odd")[i].alias(f"odd{i}") for i in range(ODD_WORDS)]), "node"
    )
    x, y = open_rows.alias("x"), open_rows.alias("y")
    apart = sum(
        (F.bit_count(F.col(f"x.odd{i}").bitwiseXOR(F.col(f"y.odd{i}"))) for i in range(ODD_WORDS)), F.lit(0)
    )
    rest = x.join(
        y,
        (F.col("x.signature") == F.col("y.signature"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.node") < F.col("y.node"))
        & (apart * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)),
    )
    bridges = similar(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    if bridges.isEmpty():
        return classes
    return connected_components(links.union(bridges))
