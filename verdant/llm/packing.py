"""Pack tokenised documents into as few sequences as possible by bin completion.

Documents are cut into pieces of at most one sequence. How well pieces fit
together depends on their lengths alone, so the packing is solved on the number
of pieces of each length, a table no longer than a sequence whatever the size
of the corpus. A branch-and-bound search completes the sequence of the longest
piece left, repeats that filling as often as the counts allow, and goes on with
the next longest. The pieces then look up their places by their rank among those
of equal length.
"""

from __future__ import annotations

import math
import re
import struct
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm.storage import stored
from verdant.operators.joins import broadcast_join

# Branches that the search for a better packing gives up before it ends.
MAX_RETREATS = 1_000
# Words whose ids a worker remembers; about 400 bytes each.
REMEMBERED_WORDS = 200_000
# White space to str.split but not to every tokenizer, and the one letter whose
# lower case depends on its place in the word.
_CONTEXT = re.compile("[\x1c-\x1fΣ]")
# Byte-level vocabularies write a byte as the character of that number, or, if
# it has no visible one, as the next free character from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers.

    Many tokenizers ignore case and white space and encode every word, and the
    punctuation behind it, by itself. For those, words are encoded once and
    remembered here, word to ids. All other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        # A text that names an added token, such as an end mark, is encoded whole.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)", re.IGNORECASE)
        probe = self._encode_whole("Three \n  wörds, ONE?! tail")
        words = ["three", "wörds", ",", "one", "?!", "tail"]
        self.by_word = probe == b"".join(map(self._encode_whole, words))
        self.letters_alone = self.by_word and all(
            self._encode_whole(w) == self._encode_letters(w) for w in words if w.isalpha()
        )

    def _encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the merge rules."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return struct.pack(f"<{len(t := self.tokenizer.model.tokenize(word))}I", *[x.id for x in t])

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        if not self.letters_alone or not core.isalpha():
            ids = self._encode_whole(word)
        elif core == word:
            ids = self._encode_letters(word)
        else:
            ids = self[core] + self[word[len(core) :]]
        # Common words come early, so a full memory keeps what it has.
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, four bytes an id."""
        if (
            not self.by_word
            or _CONTEXT.search(text)
            or self.added.search(text)
            or not is_normalized("NFC", text)
        ):
            return self._encode_whole(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"
)


def cut_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: its ids followed by ``end_id``.

    Pieces have ``capacity`` tokens, the last one of a document may have fewer.
    ``nth`` numbers the pieces of equal length that one ``task`` wrote.
    ``ids`` is null unless ``keep_ids`` is set.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(definition), Counter()
        task = TaskContext.get().partitionId()
        for whole in batches:
            # Small steps keep the ids of few texts in memory.
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = encoder.encode(text or "") + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        length = len(part) // 4
                        rows.append(
                            (doc_id, piece, start // 4, length, zlib.crc32(part),
                             part if keep_ids else None, task, seen[length])
                        )
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names
                )
        # Workers live on; later stages get the memory.
        encoder.clear()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def fillings(
    counts: Counter, largest: int, capacity: int, most_waste: int
) -> Iterator[tuple[int, Counter | None]]:
    """Every filling around a piece of length ``largest``, with its waste.

    The least waste comes first and, for equal waste, the longest pieces. A
    filling that another one dominates comes as None.
    ``reach[i]`` has a bit for each total that the first ``i`` chunks can make,
    so the search takes no step that can't end in a wanted total. A chunk is a
    number of equal pieces; powers of two keep the chunks of a length few.
    """
    space = capacity - largest
    short = sorted(k for k in counts if k <= space)
    # The longest pieces and one or two more often leave no waste, in no need of a table.
    filling, rest = Counter([largest]), space
    for length in reversed(short):
        times = min(counts[length] - filling[length], (rest - short[-1]) // length)
        if times > 0:
            filling[length] += times
            rest -= length * times
        elif rest < short[-1] + length:
            break
    for length in reversed(short):
        if length == rest or rest - length in counts:
            last = filling + Counter(k for k in (length, rest - length) if k)
            if all(counts[k] >= n for k, n in last.items()):
                yield 0, last
                break
    lengths, numbers, reach, within = [], [], [1], (2 << space) - 1
    for length in short:
        copies, n = min(counts[length] - (length == largest), space // length), 1
        while copies > 0:
            n = min(n, copies)
            lengths.append(length)
            numbers.append(n)
            known = reach[-1]
            reach.append(known if known == within else (known | known << length * n) & within)
            copies, n = copies - n, 2 * n
    for waste in range(min(most_waste, space) + 1):
        stack = [(len(lengths), space - waste, ())] if reach[-1] >> (space - waste) & 1 else []
        while stack:
            i, rest, chosen = stack.pop()
            if not rest:
                filling = Counter([largest])
                for k in chosen:
                    filling[lengths[k]] += numbers[k]
                yield waste, None if _dominated(filling, largest, counts, waste) else filling
                continue
            i = min(i, bisect_right(lengths, rest)) - 1
            size = lengths[i] * numbers[i]
            if reach[i] >> rest & 1:
                stack.append((i, rest, chosen))
            if size <= rest and reach[i] >> (rest - size) & 1:
                stack.append((i, rest - size, (*chosen, i)))


def _dominated(filling: Counter, largest: int, counts: Counter, waste: int) -> bool:
    """Whether a piece left out could replace one or two shorter ones.

    The shorter pieces fit wherever the longer one would have gone.
    """
    filling = filling - Counter([largest])
    kinds = sorted(filling)
    ones = {(k, k + 1) for k in kinds}
    twos = {(a + b, a + b) for a in kinds for b in kinds if a < b or a == b and filling[a] > 1}
    return any(
        counts[length] - (length == largest) > filling[length]
        for total, low in ones | twos
        for length in range(low, total + waste + 1)
    )


def best_fit(counts: Counter, capacity: int) -> list[tuple[Counter, int]]:
    """Fillings and their uses, always adding the longest piece that fits."""
    left, plan = Counter(counts), []
    lengths = sorted(left)
    while lengths:
        filling, space, at = Counter(), capacity, len(lengths)
        while at := bisect_right(lengths, space, 0, at):
            length = lengths[at - 1]
            filling[length] = min(left[length], space // length)
            space -= length * filling[length]
            at -= 1
        plan.append((filling, _use(left, filling)))
        lengths = [length for length in lengths if left[length]]
    return plan


def _use(left: Counter, filling: Counter, most: int | None = None) -> int:
    """Take ``filling`` from ``left`` as often as it can be had; the number of times."""
    times = min(left[length] // n for length, n in filling.items())
    times = times if most is None else min(times, most)
    for length, n in filling.items():
        left[length] -= n * times
        if not left[length]:
            del left[length]
    return times


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Fillings and how often each is used, until every piece has a place.

    Branch and bound: best fit is the first incumbent. Each branch fills the
    sequence of the longest piece left, in every undominated way, and ends when
    it has wasted so much that it can't use fewer sequences than the incumbent.
    The search is over when the incumbent wastes less than one sequence, or
    after ``MAX_RETREATS`` branches were given up; the incumbent is the answer.
    """
    total = sum(length * n for length, n in counts.items())
    best = best_fit(Counter(counts), capacity)
    fewest = sum(times for _, times in best)
    left, wasted, retreats = Counter(counts), 0, 0
    # Per open branch: its other fillings, and the filling in use.
    branches: list[list] = []
    while (fewest - 1) * capacity >= total and retreats < MAX_RETREATS:
        if left:
            largest = max(left)
            spare = (fewest - 1) * capacity - total - wasted
            branches.append([fillings(left, largest, capacity, spare), None])
        else:
            best = [use for _, use in branches]
            fewest = sum(times for _, times in best)
        while branches:
            ways, use = branches[-1]
            if use:
                filling, times = use
                wasted -= times * (capacity - sum(k * n for k, n in filling.items()))
                for length, n in filling.items():
                    left[length] += n * times
                branches[-1][1] = None
                retreats += 1
            waste, filling = next(ways, (math.inf, None))
            while filling is None and waste < math.inf and retreats < MAX_RETREATS:
                retreats += 1
                waste, filling = next(ways, (math.inf, None))
            spare = (fewest - 1) * capacity - total - wasted
            if filling is not None and waste <= spare:
                times = _use(left, filling, spare // waste if waste else None)
                wasted += waste * times
                branches[-1][1] = (filling, times)
                break
            branches.pop()
        else:
            break
    return best


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer definition that the calling process can read. Documents longer
    than ``capacity`` tokens are cut, all others stay whole. A null or empty
    text is a piece of one token, ``end_id``. Repeated rows are packed as often
    as they occur. An empty table gives no pieces.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # A slot takes ``times`` pieces of one length, each into the next sequence.
    taken: Counter = Counter()
    slots, sequence = [], 0
    for filling, times in fill_sequences(counts, capacity):
        offset = 0
        for length in filling.elements():
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots.sort()
    length_of, first_rank, first_sequence, offsets = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    starts = (length_of << 44) + first_rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(starts, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            places = [first_sequence[slot] + rank - first_rank[slot], offsets[slot]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, places)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    ranked = broadcast_join(pieces, first, ["length", "task"], max_rows=500_000).select(
        *pieces.drop("task", "nth").columns, (F.col("nth") + F.col("first")).alias("rank")
    )
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
