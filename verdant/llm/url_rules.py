"""Judge page addresses by host and path rules held in a Bloom filter cascade.

The first filter of a cascade encodes the listed keys. The keys of the corpus
that pass it without being listed go into the second filter, the listed keys
that pass that one into the third, and so on until nothing passes wrongly. The
number of filters a corpus key passes in a row then says exactly whether it is
listed: the cascade covers every key the corpus holds, so a look-up needs no
join with the list.

The filters are sized for the corpus, as in revocation lists for certificates:
the first lets through about as many wrong keys as there are listed ones, so a
cascade takes a few bytes per listed key however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import ascii_lower, stored

# Longest cascade, in bits, that is sent to the executors.
MAX_BITS = 8 * 256 * 1024 * 1024


@dataclass
class Level:
    """One Bloom filter: ``words`` of 64 bits and ``n_hashes`` bits per key.

    ``salt`` makes the filters of a cascade err on different keys.
    """

    words: np.ndarray
    n_hashes: int
    salt: int

    def bits(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Bit positions of ``keys``, which are two 64-bit hashes a row."""
        mixed = (keys ^ np.uint64(self.salt)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        for i in range(self.n_hashes):
            at = mixed[:, 0] + np.uint64(i) * (mixed[:, 1] | np.uint64(1))
            yield at % np.uint64(len(self.words) * 64)

    def add(self, keys: np.ndarray) -> None:
        for bit in self.bits(keys):
            np.bitwise_or.at(self.words, bit >> np.uint64(6), np.uint64(1) << (bit & np.uint64(63)))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        inside = np.ones(len(keys), dtype=bool)
        for bit in self.bits(keys):
            word = self.words[bit >> np.uint64(6)]
            inside &= (word >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return inside


@dataclass
class Cascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[Level] = field(default_factory=list)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if it passes an odd number of filters in a row."""
        passed = np.zeros(len(keys), dtype=np.int64)
        rest = np.arange(len(keys))
        for level in self.levels:
            rest = rest[level.holds(keys[rest])]
            passed[rest] += 1
        return passed % 2 == 1


def _hash_rows(hashes: pa.RecordBatch | pa.StructArray) -> np.ndarray:
    columns = (
        hashes.columns if isinstance(hashes, pa.RecordBatch) else [hashes.field(i) for i in (0, 1)]
    )
    both = [c.to_numpy(zero_copy_only=False).view(np.uint64) for c in columns]
    return np.stack(both, axis=1)


def _bloom(keys: DataFrame, n_keys: int, false_rate: float, salt: int) -> Level:
    """A filter over ``keys``: every task sets the bits of its own keys, and
    the words of all tasks are joined by OR."""
    bits_per_key = -math.log(false_rate) / math.log(2) ** 2
    n_words = max(1, math.ceil(n_keys * bits_per_key / 64))
    if n_words * 64 > MAX_BITS:
        raise ValueError(f"a filter of {n_keys} keys takes more than {MAX_BITS} bits")
    n_hashes = max(1, round(bits_per_key * math.log(2)))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Level(np.zeros(n_words, dtype=np.uint64), n_hashes, salt)
        for batch in batches:
            own.add(_hash_rows(batch))
        at = np.flatnonzero(own.words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(own.words[at].view(np.int64))], names=["at", "word"]
        )

    rows = (
        keys.mapInArrow(set_bits, "at long, word long")
        .groupBy("at")
        .agg(F.bit_or("word").alias("word"))
        .toPandas()
    )
    level = Level(np.zeros(n_words, dtype=np.uint64), n_hashes, salt)
    level.words[rows["at"].to_numpy()] = rows["word"].to_numpy().view(np.uint64)
    return level


def _passing(keys: DataFrame, level: Level) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(_hash_rows(batch))))

    return keys.mapInArrow(keep, "h1 long, h2 long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from the rest of ``universe``.

    Both have 64-bit columns ``h1`` and ``h2``. An empty list gives a cascade
    that holds nothing.
    """
    cascade = Cascade()
    inside = stored(listed.select("h1", "h2").distinct(), "listed-keys")
    outside = stored(
        universe.select("h1", "h2").distinct().join(inside, ["h1", "h2"], "left_anti"),
        "other-keys",
    )
    n_inside, n_outside = inside.count(), outside.count()
    rate = min(0.5, n_inside / (math.sqrt(2) * max(1, n_outside)))
    while n_inside:
        level = _bloom(inside, n_inside, rate, len(cascade.levels))
        cascade.levels.append(level)
        wrong = stored(_passing(outside, level), "wrong-keys")
        inside, outside, rate = wrong, inside, 0.5
        n_inside = wrong.count()
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for null or without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; the path from there to ``?``, ``#`` or the end.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return ascii_lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def _candidates(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key that could match: the host and each parent domain, joined to
    the path cut at each length a rule's path has."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    paths = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in path_lengths]),
        lambda p: p.isNotNull(),
    )
    return F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its
    ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block"). A
    rule fits its host and every subdomain when the url's path starts with the
    rule's. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``; of two equal rules, "block" wins.

    ``pages`` has ``url``; other columns pass through, except that those named
    like a result column are replaced. Null and malformed urls fit no rule.
    """
    keys = rules.select("verdict", F.concat(ascii_lower(F.col("host")), F.col("path")).alias("key"))
    # Bounded by the longest path a rule has.
    lengths = [
        row[0]
        for row in rules.where(F.col("path").isNotNull())
        .select(F.length("path"))
        .distinct()
        .collect()
    ]
    host, path = url_parts(F.col("url"))
    judged = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    candidates = _candidates(F.col("host"), F.col("path"), sorted(lengths))
    if not lengths:
        return judged.withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
        )
    universe = judged.select(F.explode(candidates).alias("key")).select(*_hashes(F.col("key")))
    universe = stored(universe.distinct(), "url-keys")
    cascades = {
        verdict: build_cascade(
            keys.where((F.col("verdict") == verdict) & F.col("key").isNotNull()).select(
                *_hashes(F.col("key"))
            ),
            universe,
        )
        for verdict in ("allow", "block")
    }

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_keys")
            flat, page = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            hashes = _hash_rows(flat)
            blocked = cascades["block"].holds(hashes)
            hits = np.flatnonzero(blocked | cascades["allow"].holds(hashes))
            text = flat.field(2)
            length = pc.utf8_length(text).to_numpy(zero_copy_only=False)[hits]
            # The last hit of each page in this order is its longest rule.
            hits = hits[np.lexsort((length, page[hits]))]
            last = np.append(page[hits][1:] != page[hits][:-1], True)[: len(hits)]
            rule = np.full(len(batch), None, dtype=object)
            verdict = np.full(len(batch), default, dtype=object)
            chosen = hits[last]
            rule[page[chosen]] = text.take(pa.array(chosen)).to_pylist()
            verdict[page[chosen]] = np.where(blocked[chosen], "block", "allow")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=[*batch.schema.names[:-1], "rule", "verdict"],
            )

    hashed = F.transform(
        candidates, lambda k: F.struct(*_hashes(k), k.alias("key"))
    )
    schema = judged.schema.add("rule", "string").add("verdict", "string")
    return judged.withColumn("_keys", hashed).mapInArrow(judge, schema)
