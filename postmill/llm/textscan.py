"""Vectorized scans over the bytes of a whole Arrow batch of texts.

Word shingles are what the fingerprints and the similarity join compare: runs
of ``size`` consecutive words of the lower-cased text, hashed to 64 bits. Only
A-Z are lower-cased, and words are separated by space, tab, newline, vertical
tab, form feed and carriage return, so the scan works on UTF-8 bytes.

Texts are hashed with a polynomial over the whole buffer: the hash of a span is
the difference of two prefix sums, scaled back by the inverse power of the
base. The buffer is taken in windows of about ``WINDOW`` bytes, so memory per
byte stays small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18
PART = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_CODES = BYTE_CODES.copy()
_WORD_CODES[65:91] = BYTE_CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False


class Powers:
    """Powers of the base and of its inverse, grown when a longer span needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_POWERS = Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PART`` bytes of text each, so that scans need little memory."""
    offsets = text_bytes(batch.column(text))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial prefix sums of one window, and the inverse powers that scale spans back."""
    up, down = _POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums, down


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words of each text."""
    n = len(raw)
    if n == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
    inside = _IS_WORD[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]  # a word ends with its text
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + WINDOW, side="right")))
        low, high = starts[at], ends[to - 1]
        sums, down = prefix_sums(_WORD_CODES[raw[low:high]])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    bounds = np.searchsorted(starts, offsets)
    return mix(out), np.diff(bounds)


def shingles(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of every text in order (repeats
    included), and the bounds of each text in them.

    A text of one to ``size - 1`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words, counts = word_hashes(*text_bytes(column))
    step = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for j in range(size):
        rolled[: max(len(words) - j, 0)] += words[j:] * step[j]
    first = np.concatenate([[0], np.cumsum(counts)])
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[first[i] : first[i + 1]]
        rolled[first[i]] = (own * step[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    source = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], made)
    return mix(rolled[source]), bounds


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    values, bounds = shingles(column, size)
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
