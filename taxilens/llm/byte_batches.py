"""Text columns as flat byte arrays, for vectorised work inside Arrow tasks.

A text column of an Arrow batch is already one UTF-8 buffer with offsets.
These helpers hand that buffer to NumPy in slices of bounded size (a slice
holds whole texts, at least one), and find words in it without a Python loop.
Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, data, offsets)`` over a string column.

    ``data`` is the UTF-8 of the rows joined, ``offsets`` has one more entry
    than the slice has rows. Null texts count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z turned into a-z and every other byte as it was."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has."""
    return run_bounds((data != 32) & ((data < 9) | (data > 13)), offsets)


def run_bounds(chosen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of chosen bytes inside a text, and how many runs each text has."""
    solid = np.append(chosen, False)
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = solid[edges]
    ends = solid[:-1] & ~solid[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = solid[last]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, np.flatnonzero(ends) + 1, counts


class SpanHasher:
    """64-bit hashes of any span of a byte array in constant time each.

    Bytes map to random 64-bit values, which enter a polynomial in an odd base
    modulo 2**64; an odd base has an inverse, so a span's hash does not depend
    on where the span stands. The result is mixed before use.
    """

    def __init__(self, seed: int = 20240607) -> None:
        draw = np.random.default_rng(seed)
        self.values = draw.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(draw.integers(1 << 61, 1 << 63)) * 8 + 5 & (1 << 64) - 1
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums that ``spans`` needs."""
        self._grow(max(len(data) + 1, SLICE_BYTES + 1))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, end)``."""
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
