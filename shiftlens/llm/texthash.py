"""Hash the words and word shingles of whole texts, a slice of documents at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z unless said otherwise. Operators call these helpers inside Spark tasks, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_ROWS = 1 << 19, 1 << 11
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... of some unsigned 64-bit values, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random value per byte: 0 for white space, and capitals as small letters with ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(b" \t\n\v\f\r")] = 0
    return values


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables modulo 2**64: ``base`` to the power n is ``low[n % 1024] * high[n // 1024]``, for n below ``size``."""
    tables = []
    for count, step in ((1 << 10, base), ((size >> 10) + 1, pow(base, 1 << 10, 1 << 64))):
        table = np.full(count, step, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


@dataclass
class Groups:
    """Values in order, and where each group of them starts; one more start marks the end."""

    values: np.ndarray
    first: np.ndarray

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.first[i] : self.first[i + 1]]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, bytes, offsets) of about ``max_bytes`` or less; null is empty.

    A text is never cut, so one longer than ``max_bytes`` is a slice of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + max_bytes, "right")) - 1)
        stop = min(stop, row + SLICE_ROWS)
        yield row, data[starts[row] : starts[stop]], starts[row : stop + 1] - starts[row]
        row = stop
    # Workers live on between tasks, so memory they no longer use is given back.
    pa.default_memory_pool().release_unused()


def _parts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a text at white space into parts of about ``SLICE_BYTES``; a longer word stays whole."""
    start = 0
    while start < len(data):
        stop = start + SLICE_BYTES
        while stop < len(data):
            ahead = data[stop : stop + (1 << 12)]
            space = np.flatnonzero((ahead == 32) | (ahead - np.uint8(9) <= 4))
            if len(space):
                stop += int(space[0])
                break
            stop += len(ahead)
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Groups:
    """64-bit hashes of the words between each two offsets. A very long text takes little more memory than a short one."""
    found = [_hash_part(data[a:b], np.clip(offsets - a, 0, b - a), fold_case) for a, b in _parts(data)]
    if len(found) == 1:
        return found[0]
    if not found:
        return Groups(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Groups(np.concatenate([part.values for part in found]), np.sum([part.first for part in found], 0))


def _hash_part(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Groups:
    if not len(data):
        return Groups(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = (data == 32) | (data - np.uint8(9) <= 4)
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(before & ~space)
    if not len(start):
        return Groups(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    low, high = _powers(_BASE, len(data))
    scaled = np.multiply.outer(high, low).ravel()[: len(data)]
    scaled *= (_FOLDED if fold_case else _EXACT)[data.astype(np.intp)]  # far faster than by bytes
    low, high = _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.add.reduceat(scaled, start) * low[start & 1023] * high[start >> 10]
    return Groups(mix(sums), np.searchsorted(start, offsets))


def hash_shingles(words: Groups, size: int) -> Groups:
    """Hashes of each run of ``size`` words in a group; of all its words if it has fewer."""
    count = np.diff(words.first)
    if not len(words.values):
        return words
    end = np.repeat(words.first[1:], count)
    at = np.arange(len(end))
    opens = np.zeros(len(end), bool)
    opens[words.first[:-1][count > 0]] = True
    at = at[(end - at >= size) | opens]
    end = end[at]
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        word = words.values[np.minimum(at + j, len(words.values) - 1)]
        total = total * np.uint64(_BASE) + np.where(at + j < end, word, np.uint64(0))
    return Groups(mix(total), np.searchsorted(at, words.first))


def distinct(groups: Groups, whole: bool = False) -> Groups:
    """The sorted distinct values of each group, as their upper 44 bits unless ``whole``.

    44 bits do for lines. Among the millions of shingles of a very long text, some would coincide.
    """
    count = np.diff(groups.first)
    values = groups.values if whole else groups.values >> np.uint64(20)
    owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    if not whole:
        # One sort of owner and value together is far faster than a sort by two keys.
        both = np.sort(owner << np.uint64(44) | values)
        both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
        owner, values = both >> np.uint64(44), both & np.uint64((1 << 44) - 1)
    else:
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        owner, values = owner[new], values[new]
    return Groups(values, np.searchsorted(owner, np.arange(len(count) + 1, dtype=np.uint64)))
