"""Link near-duplicate vectors through learned binary codes.

Iterative quantisation turns the principal axes of the vectors so that the
signs of the coordinates make balanced codes that keep close vectors close.
Codes are cut into substrings, one hash table each. A vector stands in a table
under its own substring and under each one that differs in one bit, so two
vectors meet if a substring differs in at most two bits. Pairs whose whole
codes are close enough are then compared by their original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.storage import stored

# Vectors that the rotation is learned from; all vectors are indexed.
FIT_SAMPLE = 20_000
FIT_ROUNDS = 50
# Share of pairs exactly at the threshold that the tables are to bring together.
TABLE_RECALL = 0.98
# Pairs of codes that can be compared at the cost of storing one table entry.
PAIRS_PER_ENTRY = 200
# Shortest substring for more than FEW vectors: its values spread the work.
FEW = 1_000
MIN_WIDTH = 8


@dataclass
class BinaryCodes:
    """Centre and rotated principal axes of the vectors, one code bit a column."""

    centre: np.ndarray
    axes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (unit(vectors) - self.centre) @ self.axes > 0


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares from overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codes(sample: np.ndarray, n_codes: int, seed: int = 7) -> BinaryCodes:
    """Learn ``n_codes`` rotations of the principal axes of ``sample``.

    Each starts from its own random rotation. A round assigns every vector its
    nearest corner of the cube, then turns the axes towards these corners.
    """
    sample = unit(sample)
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov((sample - centre).T).reshape(len(centre), -1))
    axes = axes[:64].T
    projected = (sample - centre) @ axes
    rng = np.random.default_rng(seed)
    turned = []
    for _ in range(n_codes):
        turn, _ = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))
        for _ in range(FIT_ROUNDS):
            corners = np.where(projected @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(corners.T @ projected)
            turn = (left @ right).T
        turned.append(axes @ turn)
    return BinaryCodes(centre, np.concatenate(turned, axis=1))


def flip_rate(sample: np.ndarray, threshold: float) -> float:
    """Share of code bits that differ between vectors right at the threshold.

    Bits are taken around the centre, where the angle between two vectors is
    wider the more direction all vectors have in common.
    """
    common = float((unit(sample).mean(axis=0) ** 2).sum())
    cosine = (threshold - common) / max(1e-9, 1 - common)
    return math.acos(min(1.0, max(-1.0, cosine))) / math.pi


def table_layout(n: int, code_bits: int, flip: float) -> tuple[int, int]:
    """Bits of a substring and number of tables, at the least expected work.

    Long substrings need more tables to bring a pair together, short ones put
    more strangers into a bucket. Few vectors get very short ones: substrings of
    two bits or less bring every pair together in a single table.
    """

    def tables(width: int) -> int:
        meet = sum(math.comb(width, k) * flip**k * (1 - flip) ** (width - k) for k in range(3))
        if meet >= TABLE_RECALL:
            return 1
        return math.ceil(math.log(1 - TABLE_RECALL) / math.log1p(-max(1e-9, meet)))

    def work(width: int) -> float:
        in_bucket = n * (width + 1) / 2**width
        return tables(width) * (width + 1) * (1 + in_bucket / PAIRS_PER_ENTRY)

    # From a right angle on, about half of all pairs are links anyway.
    shortest = 1 if n <= FEW or flip >= 0.5 else min(code_bits, MIN_WIDTH)
    width = min(range(shortest, min(code_bits, 30) + 1), key=work)
    return width, tables(width)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    vectors: DataFrame, threshold: float = 0.9, column: str = "embedding"
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Two vectors link when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other rows a vector links with and
    ``component_id`` is the smallest id it can reach over links. No link below
    the threshold is ever made; about two in a hundred of those right at it
    may be missed, fewer above it.

    Vectors that are null, empty or zero, or hold null or non-finite components
    link with nothing, not even with equal ones. Vectors of different lengths,
    as two models give them, never link; each length has codes of its own.
    Equal vectors are compared once and link with each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col(column).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", _usable(F.col("vector")))
    usable = rows.where("usable")
    distinct = stored(
        usable.groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    # One row per vector length.
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()
    pairs = spark.createDataFrame([], "a long, b long")
    for size, n in sorted(sizes):
        alike = distinct.where(F.size("vector") == size)
        pairs = pairs.union(_linked_pairs(alike, size, n, threshold))
    weight = distinct.select(F.col("node").alias("b"), "copies")
    both_ways = pairs.union(pairs.select("b", "a"))
    links = both_ways.join(weight, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("n"))
    classes = connected_components(pairs)
    smallest = (
        classes.join(distinct.select("node", "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest"))
    )
    linked = (
        distinct.join(links, "node", "left")
        .join(classes.join(smallest, "component").select("node", "smallest"), "node", "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first_id").alias("component_id"),
        )
    )
    of = F.when(F.col("usable"), F.col("vector"))
    return (
        rows.withColumn("vector", of)
        .join(linked, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def _candidates(distinct: DataFrame, size: int, n: int, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of the ``n`` nodes whose codes are close enough to
    compare them."""
    share = max(FIT_SAMPLE, 2) / n
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) / 1_000_003
    sample = distinct.where(drawn <= share).select("vector").toPandas()["vector"]
    sample = np.array(sample.tolist(), dtype=np.float64).reshape(-1, size)
    code_bits = min(size, 64)
    flip = flip_rate(sample, threshold)
    width, n_tables = table_layout(n, code_bits, flip)
    per_code = code_bits // width
    most_apart = math.ceil(code_bits * flip + 3.5 * math.sqrt(code_bits * flip * (1 - flip)))

    codes = fit_codes(sample, math.ceil(n_tables / per_code))
    places = [
        np.arange(width) + code_bits * (t // per_code) + width * (t % per_code)
        for t in range(n_tables)
    ]
    powers = 1 << np.arange(width, dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = codes.bits(_matrix(batch.column("vector")))
            code = np.zeros((len(bits), 64), dtype=np.uint8)
            code[:, :code_bits] = bits[:, :code_bits]
            parts = np.stack([bits[:, at] @ powers for at in places], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    pa.array(np.packbits(code, axis=1).view(np.int64).ravel()),
                    pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), n_tables).cast(
                        pa.list_(pa.int64())
                    ),
                ],
                names=["node", "code", "parts"],
            )

    coded = stored(
        distinct.select("node", "vector").mapInArrow(encode, "node long, code long, parts array<long>"),
        "codes",
    )
    near = F.array(F.col("part"), *[F.col("part").bitwiseXOR(F.lit(1 << i)) for i in range(width)])
    entries = coded.select("node", "code", F.posexplode("parts").alias("table", "part")).select(
        "*", F.explode(near).alias("key")
    )
    x, y = entries.alias("x"), entries.alias("y")
    differ = F.col("x.part").bitwiseXOR(F.col("y.part"))
    low = differ.bitwiseAND(-differ)
    # Of the keys two entries share in a table, the smallest one makes the pair.
    meeting = (
        F.when(differ == 0, F.col("x.part"))
        .when(differ == low, F.least("x.part", "y.part"))
        .otherwise(F.least(F.col("x.part").bitwiseXOR(low), F.col("y.part").bitwiseXOR(low)))
    )
    return (
        x.join(y, (F.col("x.table") == F.col("y.table")) & (F.col("x.key") == F.col("y.key")))
        .where(F.col("x.node") < F.col("y.node"))
        .where(F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= most_apart)
        .where(F.col("x.key") == meeting)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )


def _linked_pairs(distinct: DataFrame, size: int, n: int, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes whose vectors reach the threshold."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (unit(_matrix(batch.column(c))) for c in ("va", "vb"))
            keep = pa.array(np.einsum("ij,ij->i", one, two) >= threshold)
            yield batch.select(["a", "b"]).filter(keep)

    originals = distinct.select("node", "vector")
    return stored(
        _candidates(distinct, size, n, threshold)
        .join(originals.toDF("a", "va"), "a")
        .join(originals.toDF("b", "vb"), "b")
        .mapInArrow(rerank, "a long, b long"),
        "vector-links",
    )
