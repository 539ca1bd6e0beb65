"""Words of many texts, found and hashed in bulk from their bytes."""

from __future__ import annotations

import numpy as np

from verdant.llm.shingles import mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A base and its inverse modulo 2**64, for hashes of runs of bytes.
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """First positions of the runs of equal rows in sorted columns."""
    n = len(sorted_columns[0])
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


class WordHasher:
    """64-bit hashes of the words of texts, A-Z taken as lower case.

    Words are runs of bytes that ``gaps`` (256 flags) doesn't mark. No word
    crosses from one text to the next.
    """

    def __init__(self, gaps: np.ndarray):
        self.gaps = gaps
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def words(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every word, and the number of words before
        each offset."""
        if len(codes) >= len(self.up):
            self.up, self.down = (
                np.multiply.accumulate(np.array([1] + [b] * len(codes), dtype=np.uint64))
                for b in (_BASE, _INVERSE)
            )
        gap = self.gaps[codes]
        before, after = np.ones((2, len(codes)), dtype=bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        edges = offsets[(offsets > 0) & (offsets < len(codes))]
        before[edges], after[edges - 1] = True, True
        starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[codes] + np.uint64(1)) * self.up[: len(codes)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return hashes, starts, ends, np.searchsorted(starts, offsets)
