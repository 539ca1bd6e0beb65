"""Sets of word shingles, hashed in bulk from the bytes of many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time.
CHUNK = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A base and its inverse modulo 2**64, for hashes of runs of bytes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over the 64-bit numbers, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of successive texts with their offsets; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    codes = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
        yield codes[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class ShingleHasher:
    """Distinct shingles of ``size`` words of each text, as sorted hashes.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A
    text with fewer words is one shingle, one without words has none.
    """

    def __init__(self, size: int = 5):
        self.size = size
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for codes, offsets in text_chunks(texts):
            yield from self._chunk(codes, offsets)

    def _chunk(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if len(codes) >= len(self.up):
            self.up, self.down = (_powers(b, len(codes) + 1) for b in (_BASE, _INVERSE))
        space = _SPACE[codes]
        before, after = np.ones((2, len(codes)), dtype=bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        edges = offsets[(offsets > 0) & (offsets < len(codes))]
        before[edges], after[edges - 1] = True, True
        starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[codes] + np.uint64(1)) * self.up[: len(codes)], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.down[starts])
        bounds = np.searchsorted(starts, offsets)
        # Shingles over all words; those that cross texts are not looked at.
        n = max(0, len(words) - self.size + 1)
        rows = np.zeros(n, dtype=np.uint64)
        for i in range(self.size):
            rows = mix(rows + words[i : i + n])
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= self.size:
                yield np.unique(rows[first : last - self.size + 1])
            elif last > first:
                whole = np.full(1, last - first, dtype=np.uint64)
                for word in words[first:last]:
                    whole = mix(whole + word)
                yield whole
            else:
                yield rows[:0]
