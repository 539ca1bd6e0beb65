"""Suffix arrays by induced sorting, whole buckets at a time.

A suffix is smaller-type if it is smaller than the one that starts a byte
later. The leftmost smaller-type suffixes of their runs are sorted first; the
order of all others follows from theirs in two passes over the buckets of equal
first bytes. Everything in a bucket is placed at once, so the passes take a few
array operations for each byte value and each length of a run of equal bytes.
"""

from __future__ import annotations

import numpy as np

_MASKS = np.array([(1 << 8 * i) - 1 for i in range(9)], dtype=np.uint64)


def same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` bytes from ``a`` equal those from ``b``, pair by pair.

    Zeros follow the end of the text.
    """
    padded = np.concatenate([text, np.zeros(int(length.max(initial=0)) + 8, dtype=np.uint8)])
    words = np.ndarray(len(padded) - 7, dtype=np.uint64, buffer=padded, strides=(1,))
    same = np.ones(len(a), dtype=bool)
    rest, done = np.arange(len(a)), 0
    while len(rest):
        mask = _MASKS[np.minimum(length[rest] - done, 8)]
        equal = (words[a[rest] + done] ^ words[b[rest] + done]) & mask == 0
        same[rest[~equal]] = False
        done += 8
        rest = rest[equal]
        rest = rest[length[rest] > done]
    return same


def _spread(buckets: list[list[np.ndarray]], text: np.ndarray, at: np.ndarray) -> None:
    """Append positions to the buckets of their bytes, in the order given."""
    if len(at):
        first = text[at]
        at = at[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for c in np.flatnonzero(counts).tolist():
            buckets[c].append(at[ends[c] - counts[c] : ends[c]])


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the sorted leftmost smaller-type ones."""
    none = leftmost[:0]

    def place(buckets: list[list[np.ndarray]], c: int, kind: bool) -> np.ndarray:
        """Empty bucket ``c`` and place what precedes its suffixes."""
        done, current = [none], np.concatenate([none, *buckets[c]])
        while len(current):
            done.append(current)
            before = current[current > 0] - 1
            before = before[smaller[before] == kind]
            own = text[before] == c
            _spread(buckets, text, before[~own])
            current = before[own]
        return np.concatenate(done)

    larger_in, starts, smaller_in = ([[] for _ in range(256)] for _ in range(3))
    _spread(starts, text, leftmost)
    larger_in[text[-1]].append(np.array([len(text) - 1], dtype=leftmost.dtype))
    larger = []
    for c in range(256):
        larger.append(place(larger_in, c, False))
        _spread(larger_in, text, np.concatenate([none, *starts[c]]) - 1)
    order = []
    for c in range(255, -1, -1):
        order.append(place(smaller_in, c, True))
        from_end = larger[c][::-1]
        order.append(from_end)
        before = from_end[from_end > 0] - 1
        _spread(smaller_in, text, before[smaller[before]])
    return np.concatenate(order)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), sorted by at least their
    first ``depth`` bytes. The end of the text is smaller than any byte."""
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    kind = np.int32 if len(text) < 1 << 31 else np.int64
    runs = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    rising = np.append(text[runs[1:]] > text[runs[:-1]], False)
    smaller = np.repeat(rising, np.diff(np.append(runs, len(text))))
    leftmost = runs[1:][rising[1:] & ~rising[:-1]].astype(kind)
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)

    # Sort the pieces between leftmost suffixes by the same passes, name equal
    # pieces alike, then name ever longer runs of pieces until all are apart.
    number = np.full(len(text), -1, dtype=kind)
    number[leftmost] = np.arange(len(leftmost))
    pieces = number[_induce(text, smaller, leftmost)]
    pieces = pieces[pieces >= 0]
    length = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1])
    one, two = pieces[:-1], pieces[1:]
    last = len(leftmost) - 1
    same = (length[one] == length[two]) & (one != last) & (two != last)
    same[same] = same_bytes(text, leftmost[one[same]], leftmost[two[same]], length[one[same]])
    names = np.empty(len(leftmost), dtype=np.uint64)
    names[pieces] = np.append(0, np.cumsum(~same))
    width = 1
    # A piece is at least two bytes longer than what it shares with the next.
    while 2 * width < depth and int(names.max()) < last:
        following = np.zeros_like(names)
        following[:-width] = names[width:] + np.uint64(1)
        key = names << np.uint64(32) | following
        order = np.argsort(key)
        names[order] = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        width *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])
