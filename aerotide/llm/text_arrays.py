"""Vectorised views of a batch of texts: bytes, words and window hashes.

Tasks receive texts as Arrow batches. These helpers look at the UTF-8 bytes of
a slice of such a batch as one NumPy array and derive words and rolling hashes
for all its texts at once, so no Python code runs per word.

Hashes are 64-bit and depend on content only, never on the batch or its place
in it. Words are maximal runs of bytes other than space and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken up in slices of about this many bytes, which bounds a task's
# memory; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 21

BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93
WORD_CODE = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive row slices of about ``limit`` text bytes each."""
    column = batch.column(text)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, min(stop, len(column)) - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as one array, and the bounds of each text; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A plain dictionary, since a cached function would be looked up by name on executors, which need not have this package.
POWERS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, remembered."""
    if (base, size) in POWERS:
        return POWERS[base, size]
    inverse = pow(base, -1, 1 << 64)
    both = []
    for factor in (base, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    if len(POWERS) > 3:
        POWERS.clear()
    return POWERS.setdefault((base, size), (both[0], both[1]))


class RollingHash:
    """Hashes of any stretch of a sequence of 64-bit symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray, base: int = WINDOW_BASE):
        size = 1 << max(10, int(len(symbols)).bit_length())
        powers, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:len(symbols)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A hash of each stretch [start, stop), equal for equal stretches."""
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """A hash of each window of ``length`` symbols, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count]) if count else np.zeros(0, np.uint64)


class Words:
    """The words of a slice of texts: byte bounds, 64-bit hashes, and each text's range of words."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        self.data, self.text_bounds = text_bytes(column)
        data = self.data
        blank = (data == 32) | ((data - np.uint8(9)) < 5)
        edge = np.zeros(len(data) + 1, bool)
        edge[self.text_bounds] = True
        solid = ~blank
        begins, finishes = solid.copy(), solid.copy()
        begins[1:] &= blank[:-1] | edge[1:-1]
        finishes[:-1] &= blank[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.stops = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        if fold_case:
            data = np.where((data - np.uint8(65)) < 26, data + np.uint8(32), data)
        self.hashes = RollingHash(WORD_CODE[data], BYTE_BASE).of(self.starts, self.stops)

    def joined(self, first: int, last: int, keep: np.ndarray | None = None) -> bytes:
        """Words [first, last) with one space between them, only those that ``keep`` marks."""
        starts, stops = self.starts[first:last], self.stops[first:last]
        if keep is not None:
            starts, stops = starts[keep], stops[keep]
        raw = self.data
        return b" ".join([raw[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())])


def text_of_each(bounds: np.ndarray) -> np.ndarray:
    """For every element of a slice the number of the text that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in each window of ``width``, the leftmost if tied.

    Values are compared by their upper 33 bits; their places ride in the lower 31.
    """
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 31) - 1)
    best = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[:count], best[width - span:width - span + count])
    return (best[:count] & low).astype(np.int64)
