"""Find and remove documents that hold passages of a benchmark.

Every batch of documents is a shard. Its suffixes, as far as they begin with a
word of the benchmark, are sorted into a suffix array over words. Every suffix
of every benchmark item is then looked up by binary search, by as many words as
make a match. Finds that continue each other are joined, which gives the longest
verbatim matches and where they are.

A document is searched where it lies, so nothing is shuffled. Benchmark items
are sent to the tasks in blocks of limited size, one pass over the documents
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from verdant.llm.shingles import text_chunks
from verdant.llm.storage import stored
from verdant.llm.words import WordHasher, ranges, runs

# Words are runs of digits, letters and all characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[48:58] = _GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False

# Bytes of benchmark text sent to the tasks at a time; one item may be larger.
BLOCK = 16 << 20

_MATCH = T.StructType(
    [
        T.StructField("item", T.StringType()),
        *(T.StructField(name, T.LongType()) for name in ("item_start", "start", "length")),
    ]
)
_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("matches", T.ArrayType(_MATCH)),
    ]
)


class _Shard:
    """Suffix array of texts given as numbers of words, for windows of words.

    Zeros stand between texts and for words that nothing looks for. Several
    words make up one number, so a window is a few numbers that sort alike.
    """

    def __init__(self, words: np.ndarray, window: int, bits: int):
        words = np.append(words, np.zeros(window, dtype=words.dtype))
        at = np.flatnonzero(words)
        columns = windows_at(words, at, window, bits)
        order = np.lexsort(columns[::-1])
        self.at, self.columns = at[order], [c[order] for c in columns]

    def first(self, wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """Where the suffixes not below (or, with ``after``, above) each of
        the ``wanted`` windows begin, by binary search."""
        low = np.zeros(len(wanted[0]), dtype=np.int64)
        high = np.full_like(low, len(self.at))
        while (active := low < high).any():
            middle = np.minimum((low + high) // 2, len(self.at) - 1)
            less, equal = np.zeros_like(active), active
            for have, want in zip(self.columns, wanted):
                less |= equal & (have[middle] < want)
                equal = equal & (have[middle] == want)
            less |= equal & after
            low = np.where(less, middle + 1, low)
            high = np.where(active & ~less, middle, high)
        return low


def windows_at(words: np.ndarray, at: np.ndarray, window: int, bits: int) -> list[np.ndarray]:
    """The ``window`` words from every position, several to a number."""
    columns = []
    for first in range(0, window, 63 // bits):
        column = np.zeros(len(at), dtype=np.int64)
        for i in range(first, min(window, first + 63 // bits)):
            column = column << bits | words[at + i]
        columns.append(column)
    return columns


class _Items:
    """Benchmark items with their suffixes, ready to be looked up.

    Items of equal words are looked up once and all named. A word's number is
    its place in the sorted vocabulary, from 1.
    """

    def __init__(self, names: list[str], texts: list[str | None], window: int):
        hasher, found = WordHasher(_GAPS), {}
        for name, text in sorted(zip(names, texts), key=lambda item: item[0]):
            codes = np.frombuffer((text or "").encode(), dtype=np.uint8)
            words = hasher.words(codes, np.array([0, len(codes)]))[0]
            if len(words):
                found.setdefault(words.tobytes(), {})[name] = True
        self.names = [list(x) for x in found.values()]
        self.window = window
        words = np.frombuffer(b"".join(found), dtype=np.uint64)
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        self.bits = max(1, len(self.vocabulary).bit_length())

        sizes = np.array([len(x) // 8 for x in found], dtype=np.int64)
        begins = np.cumsum(sizes + window) - sizes - window
        counts = np.maximum(1, sizes - window + 1)
        self.item = np.repeat(np.arange(len(sizes)), counts)
        self.start = ranges(np.zeros_like(sizes), counts)
        self.size = np.minimum(sizes, window)[self.item]
        # After an item shorter than a window, any words may follow.
        self.least, self.most = [], []
        for columns, follows in ((self.least, 0), (self.most, (1 << self.bits) - 1)):
            text = np.full(int((sizes + window).sum()), follows, dtype=np.int64)
            text[ranges(begins, sizes)] = numbers + 1
            columns += windows_at(text, begins[self.item] + self.start, window, self.bits)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of hashed words, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def matches(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches in texts that begin at ``begins``: text, item, where
        it starts in the item and in the text, and its length in words."""
        shard = _Shard(words, self.window, self.bits)
        low, high = shard.first(self.least, after=False), shard.first(self.most, after=True)
        suffix = np.repeat(np.arange(len(low)), high - low)
        at = shard.at[ranges(low, high - low)]
        text = np.searchsorted(begins, at, "right") - 1
        item, ahead = self.item[suffix], at - self.start[suffix]
        order = np.lexsort((at, ahead, item, text))
        at, item, text, ahead, suffix = (x[order] for x in (at, item, text, ahead, suffix))
        first = runs(text, item, ahead, at - np.arange(len(at)))
        last = np.append(first[1:], len(at))[: len(first)] - 1
        length = at[last] - at[first] + self.size[suffix[first]]
        return text[first], item[first], self.start[suffix[first]], at[first] - begins[text[first]], length


def _search(docs: DataFrame, items: _Items, text: str) -> DataFrame:
    """``docs`` with the matches of ``items`` in a struct ``_found``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hasher = shared.value, WordHasher(_GAPS)
        for batch in batches:
            words, sizes = [], []
            for codes, offsets in text_chunks(batch.column(text)):
                hashes, _, _, before = hasher.words(codes, offsets)
                count = np.diff(before)
                numbers = np.zeros(len(hashes) + len(count), dtype=np.int64)
                numbers[np.arange(len(hashes)) + np.repeat(np.arange(len(count)), count)] = items.numbers(hashes)
                words.append(numbers)
                sizes.append(count)
            size = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
            begins = np.cumsum(size + 1) - size - 1
            names: list[dict[str, None]] = [{} for _ in size]
            matches: list[list[dict]] = [[] for _ in size]
            if words and len(items.vocabulary):
                found = items.matches(np.concatenate(words), begins)
                for row, item, item_start, start, length in zip(*(x.tolist() for x in found)):
                    names[row].update(dict.fromkeys(items.names[item]))
                    matches[row].append(
                        {"item": items.names[item][0], "item_start": item_start, "start": start, "length": length}
                    )
            found = pa.StructArray.from_arrays(
                [
                    pa.array(size, pa.int64()),
                    pa.array(map(list, names), pa.list_(pa.string())),
                    pa.array(matches, to_arrow_type(_FOUND["matches"].dataType)),
                ],
                names=["n_words", "items", "matches"],
            )
            yield batch.append_column("_found", found)

    return docs.mapInArrow(search, T.StructType([*docs.schema, T.StructField("_found", _FOUND)]))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """``docs`` with what they share with ``benchmark``, in a struct ``leaks``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z taken as
    lower case. A match is ``window`` or more consecutive words of an item, or
    all words of a shorter item. ``leaks`` holds ``n_words`` of the document,
    ``n_hit`` of them inside a match, ``items`` (the ids of all items that
    match, as text, in order) and ``matches``: item, first word in the item,
    first word in the document, number of words. Of items with equal words,
    ``matches`` names one.

    ``benchmark`` has ``item_id`` and ``text``. A null text has no words and
    matches nothing; a null id is taken as an empty one. Items that share an
    id count as one. Repeated documents are judged alike. Columns of ``docs``
    stay, except one named ``leaks``, which is replaced. Words are compared by
    64-bit hashes.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text"
    ).distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + volume // BLOCK
    block = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    docs = docs.drop("leaks", "_found").withColumn("leaks", F.lit(None).cast(_FOUND))
    for i in range(n_blocks):
        part = items.where(block == i).toPandas()
        docs = _search(docs if i == 0 else stored(docs, "searched"), _Items(*map(list, (part["name"], part["text"])), window), text)
        both = [F.concat(F.coalesce(f"leaks.{c}", F.array()), f"_found.{c}").alias(c) for c in ("items", "matches")]
        docs = docs.withColumn("leaks", F.struct("_found.n_words", *both)).drop("_found")
    # Matches in order of their start; each adds what reaches beyond the last.
    hit = F.aggregate(
        F.array_sort(F.transform("leaks.matches", lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, m: F.struct(
            (done["n"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(m["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], m["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    return docs.withColumn(
        "leaks",
        F.struct(
            "leaks.n_words",
            hit.alias("n_hit"),
            F.array_sort(F.array_distinct("leaks.items")).alias("items"),
            "leaks.matches",
        ),
    )


def remove_leaked(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark`` (see
    ``find_leaks``), with the columns they came with."""
    return find_leaks(docs, benchmark, window).where(F.col("leaks.n_hit") == 0).select(*docs.columns)
