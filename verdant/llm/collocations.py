"""Mine the phrases whose words stand together more than chance would have it.

Phrases grow a word at a time from their beginnings. A phrase is no more
frequent than its beginning and its end, so counts of shorter phrases bound the
score of all longer ones. Pairs of the highest bounds are extended first. After
each wave every phrase at or above the wave's score is known, with all longer
phrases that could replace it. A language is settled when that leaves as many
phrases as are asked for; the others get a further wave.

Tasks count phrases in the texts where these lie and hand on sums. A wave tells
them what to count by a bit table of fixed size. It can let through too much,
never too little, and what it lets through is counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shingles import mix, text_chunks
from verdant.llm.storage import stored
from verdant.llm.words import WordHasher, ranges, runs

# Phrases end at these; words end at these, spaces and tabs.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _ENDS.copy()
_GAPS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bits of the table that says which words or pairs to go on with (8 MiB).
BITS = 1 << 26
PARTS = 64
# Phrases that a task gathers before it adds up equal ones.
GATHERED = 2_000_000
# Phrases extended in the first wave, for each one asked for, and how much
# further each later wave goes.
AHEAD = 2
FURTHER = 8


class _Table:
    """Bit table of 64-bit keys; finds every key in it, and few others.

    Tasks make the table in parts, so the driver gets its bits, not the keys.
    """

    def __init__(self, keys: DataFrame):
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, np.ndarray] = {}
            for batch in batches:
                part, place = (batch.column(c).to_numpy() for c in ("part", "place"))
                for i in np.unique(part).tolist():
                    parts.setdefault(i, np.zeros(BITS // PARTS, dtype=bool))[place[part == i]] = True
            bits = [np.packbits(x, bitorder="little").tobytes() for x in parts.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(parts), pa.int64()), pa.array(bits, pa.binary())], names=["part", "bits"]
            )

        place = F.col("key").bitwiseAND(F.lit(BITS - 1))
        rows = keys.select((place % PARTS).alias("part"), F.expr(f"(key & {BITS - 1}) div {PARTS}").alias("place"))
        self.bits = np.zeros((PARTS, BITS // PARTS // 8), dtype=np.uint8)
        for part, bits in rows.repartition("part").mapInArrow(mark, "part long, bits binary").collect():
            self.bits[part] = np.frombuffer(bits, dtype=np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(BITS - 1)
        part, place = place % np.uint64(PARTS), place // np.uint64(PARTS)
        return (self.bits[part, place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0


def pair_keys(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return mix(one * np.uint64(0x9FB21C651E98DF25) + two)


def _language_words(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of a batch as keys, each language's own: keys, row of each, start
    and end in the bytes that follow, and whether the next word goes on."""
    seeds, done = batch.column("seed").to_numpy().view(np.uint64), 0
    for codes, offsets in text_chunks(batch.column("text")):
        hashes, starts, ends, before = hasher.words(codes, offsets)
        row = np.repeat(np.arange(len(before) - 1), np.diff(before))
        piece = np.cumsum(_ENDS[codes], dtype=np.int64)[starts]
        goes_on = np.zeros(len(starts), dtype=bool)
        goes_on[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
        yield mix(hashes + seeds[done + row]), done + row, starts, ends, goes_on, codes
        done += len(offsets) - 1


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``key``, ``word`` and ``n``; a null word has the language's
    number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_GAPS)
        for batch in batches:
            langs = batch.column("lang")
            for keys, row, starts, ends, _, codes in _language_words(batch, hasher):
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                sizes = ends[first] - starts[first]
                text = _LOWER[codes[ranges(starts[first], sizes)]].tobytes()
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32).tobytes()
                words = pa.Array.from_buffers(
                    pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)]
                )
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(row[first])), pa.array(keys[first].view(np.int64)), words, pa.array(n)],
                    names=["lang", "key", "word", "n"],
                )
                rows, n = np.unique(row, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(rows)),
                        pa.array(np.zeros(len(rows), dtype=np.int64)),
                        pa.nulls(len(rows), pa.string()),
                        pa.array(n),
                    ],
                    names=["lang", "key", "word", "n"],
                )

    counted = docs.mapInArrow(count, "lang string, key long, word string, n long")
    return counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _count_phrases(docs: DataFrame, size: int, tables: list[_Table]) -> DataFrame:
    """``key``, ``w1``, ``w2`` (and ``w3``) with ``n``, for the phrases that ``tables``
    ask for: of two words if both are in the first; of three if both pairs are
    in the first, and the first pair in the second or the last in the third."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    names = ["key", *(f"w{i + 1}" for i in range(size))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, hasher, held = shared.value, WordHasher(_GAPS), []

        def summed() -> pa.RecordBatch:
            words = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            key = words[0]
            for word in words[1:]:
                key = pair_keys(key, word)
            order = np.argsort(key)
            columns = [c[order].view(np.int64) for c in (key, *words)]
            first = runs(*columns)
            n = np.diff(np.append(first, len(order)))
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c[first]) for c in columns), pa.array(n)], names=[*names, "n"]
            )

        for batch in batches:
            for keys, _, _, _, goes_on, _ in _language_words(batch, hasher):
                if size == 2:
                    known = tables[0].find(keys)
                    at = np.flatnonzero(goes_on[:-1] & known[:-1] & known[1:])
                else:
                    at = np.flatnonzero(goes_on[:-1])
                    pairs = np.zeros(len(keys), dtype=np.uint64)
                    pairs[at] = pair_keys(keys[at], keys[at + 1])
                    at = at[goes_on[at + 1]]
                    at = at[tables[0].find(pairs[at]) & tables[0].find(pairs[at + 1])]
                    at = at[tables[1].find(pairs[at]) | tables[2].find(pairs[at + 1])]
                held.append([keys[at + i] for i in range(size)])
            if sum(len(h[0]) for h in held) > GATHERED:
                yield summed()
        if held:
            yield summed()

    counted = docs.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    """Whole millionths of a * a / (left * right), exact."""
    a, left, right = (f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right))
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) div ({left} * {right})")


def _score_at(scored: DataFrame, rank: int) -> DataFrame:
    """``lang`` and its score at ``rank``; 0 if it has fewer rows.

    Rows are counted by score first, so a language makes a million rows at most.
    """
    above = Window.partitionBy("lang").orderBy(F.desc("score"))
    counts = scored.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("rows"))
    reached = counts.withColumn("rows", F.sum("rows").over(above)).where(F.col("rows") >= rank)
    langs = counts.select("lang").distinct()
    return langs.join(reached.groupBy("lang").agg(F.max("score").alias("least")), "lang", "left").select(
        "lang", F.coalesce("least", F.lit(0).cast("long")).alias("least")
    )


def reference_sql() -> str:
    """DuckDB SQL with the result of ``mine_collocations`` by its defaults."""
    return Path(__file__).with_suffix(".sql").read_text()


def mine_collocations(
    docs: DataFrame, top: int = 2_000, min_count: int = 10, share: int = 50
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language.

    Texts are split at ``.,;:!?`` and line ends into pieces, and these at
    spaces and tabs into words, A-Z in lower case. A phrase lies within a piece.
    ``a`` counts its occurrences, overlapping ones too, and must reach
    ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times; its
    ``score`` is the lowest of floor(1000000 * a * a / (l * r)) over the cuts,
    the earliest cut if several are lowest. A pair goes if a phrase of three
    that contains it, and reaches ``min_count``, is at least ``share`` percent
    as frequent.

    Result: ``lang``, ``rank`` from 1 by score and ``a``, both descending, then
    phrase; ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``. A null text is empty and a null ``lang`` is ``und``. Repeated
    rows count each time. Other columns are not read. Words are told apart by
    64-bit hashes.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    words = stored(_count_words(docs).where((F.col("n") >= min_count) | F.col("word").isNull()), "words")
    known = words.where(F.col("word").isNotNull())

    pairs = _count_phrases(docs, 2, [_Table(known)]).where(F.col("n") >= min_count)
    one = known.select(F.col("key").alias("w1"), "lang", F.col("n").alias("n1"))
    two = known.select(F.col("key").alias("w2"), F.col("n").alias("n2"))
    pairs = stored(
        pairs.join(one, "w1").join(two, "w2").select(
            "lang",
            "key",
            "w1",
            "w2",
            F.col("n").alias("a"),
            "n1",
            "n2",
            _score("n", "n1", "n2").alias("score"),
            # No longer phrase that begins with the pair can score more.
            F.expr("CAST(1000000 AS DECIMAL(7, 0)) * n div n1").alias("bound"),
        ),
        "pairs",
    )
    every = _Table(pairs)

    rank, triples = AHEAD * top, None
    least = stored(_score_at(pairs, rank), "least")
    reach = least.withColumn("before", F.lit(1_000_001).cast("long"))
    while True:
        wave = pairs.join(reach, "lang")
        tables = [
            every,
            *(_Table(wave.where((F.col(c) >= F.col("least")) & (F.col(c) < F.col("before")))) for c in ("bound", "score")),
        ]
        found = _count_phrases(docs, 3, tables).where(F.col("n") >= min_count)
        if triples is not None:
            found = found.union(triples).distinct()
        triples = stored(found, "triples")
        settled = stored(_survivors(pairs, triples, least, share), "survivors")
        counts = settled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
        open_langs = least.join(counts, "lang", "left").where(
            (F.col("least") > 0) & (F.coalesce("rows", F.lit(0)) < top)
        )
        if open_langs.isEmpty():
            return _ranked(settled, words, top)
        rank *= FURTHER
        open_langs = open_langs.select("lang", F.col("least").alias("before"))
        reach = stored(_score_at(pairs, rank).join(open_langs, "lang"), "reach")
        lower = reach.select("lang", F.col("least").alias("lower"))
        least = stored(
            least.join(lower, "lang", "left").select("lang", F.coalesce("lower", "least").alias("least")), "least"
        )


def _survivors(pairs: DataFrame, triples: DataFrame, least: DataFrame, share: int) -> DataFrame:
    """Phrases at or above each language's ``least`` score that no longer
    phrase replaces."""
    begin = pairs.select("lang", "w1", "w2", F.col("a").alias("begins"), "n1")
    end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("ends"), F.col("n2").alias("n3"))
    longer = (
        triples.join(begin, ["w1", "w2"])
        .join(end, ["w2", "w3"])
        .withColumns({"early": _score("n", "n1", "ends"), "late": _score("n", "begins", "n3")})
        .select(
            "lang",
            "w1",
            "w2",
            "w3",
            F.col("n").alias("a"),
            F.when(F.col("early") <= F.col("late"), F.col("n1")).otherwise(F.col("begins")).alias("l"),
            F.when(F.col("early") <= F.col("late"), F.col("ends")).otherwise(F.col("n3")).alias("r"),
            F.least("early", "late").alias("score"),
        )
    )
    within = (
        triples.select("w1", "w2", "n")
        .union(triples.select("w2", "w3", "n"))
        .groupBy("w1", "w2")
        .agg(F.max("n").alias("longer"))
    )
    shorter = (
        pairs.join(within, ["w1", "w2"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
        .select(
            "lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), "score"
        )
    )
    return longer.union(shorter).join(least, "lang").where(F.col("score") >= F.col("least")).drop("least")


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of each language, in words."""
    best = phrases.join(_score_at(phrases, top), "lang").where(F.col("score") >= F.col("least"))
    known = words.where(F.col("word").isNotNull())
    for i in (1, 2, 3):
        best = best.join(known.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    totals = words.where(F.col("word").isNull()).select("lang", "n")
    best = best.join(totals, "lang").withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ties can be many, so shares of a language are cut to length first.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
