"""Which suffixes of a small text repeat for a given length, found on its Burrows-Wheeler transform.

The suffixes that begin with a string form an interval of the suffix array.
Extending the string by one character to the left maps the interval to the
intervals of the longer strings, using nothing but character counts of the
transform. Doing this breadth first, from the empty string on, meets the
boundaries between neighbouring suffixes by increasing common prefix. After
``length`` steps, the boundaries never met are those where neighbours share
``length`` characters or more; the search stops there.

All intervals of one step are extended together as NumPy arrays.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Start positions of all rotations, sorted by their first ``length`` symbols at least.

    A rotation is a suffix that goes on at the front. Ranks over 4 or 8 symbols, then twice as many and so on; only rotations that are not yet
    alone in their rank are sorted again.
    """
    n = len(symbols)
    known = 8 if symbols.max() < 256 else 4
    padded = np.resize(symbols, n + known).astype(np.uint64)
    keys = padded[:n].copy()
    for k in range(1, known):
        keys = keys << np.uint64(64 // known) | padded[k:n + k]
    order = np.argsort(keys).astype(np.int32)
    rank = np.empty(n, np.int32)
    slots = np.arange(n, dtype=np.int32)
    keys = keys[order]
    members = order
    while True:
        first = np.ones(len(members), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[members] = np.maximum.accumulate(np.where(first, slots, 0))
        shared = ~(first & np.append(first[1:], True))
        members, slots = members[shared], slots[shared]
        if known >= length or not len(members):
            return order
        following = (members.astype(np.int64) + known) % n
        keys = rank[members].astype(np.int64) << 32 | rank[following]
        again = np.argsort(keys)
        members, keys = members[again], keys[again]
        order[slots] = members
        known *= 2


class Extender:
    """Left extension of many intervals at once, on a wavelet matrix of the transform."""

    def __init__(self, transform: np.ndarray) -> None:
        self.bits = max(int(transform.max()).bit_length(), 1)
        self.ones, self.zeros = [], []
        left = transform
        for bit in range(self.bits - 1, -1, -1):
            one = (left >> bit & 1).astype(bool)
            count = np.zeros(len(left) + 1, np.int32)
            np.cumsum(one, out=count[1:])
            self.ones.append(count)
            self.zeros.append(len(left) - int(count[-1]))
            left = np.concatenate([left[~one], left[one]])
        totals = np.bincount(transform, minlength=1 << self.bits)
        starts = np.concatenate([[0], np.cumsum(totals)[:-1]])
        begins = np.zeros(1 << self.bits, np.int64)
        heads = np.flatnonzero(np.diff(left, prepend=left[:1] + 1))
        begins[left[heads]] = heads
        self.shift = (starts - begins).astype(np.int32)
        self.last = left

    def extend(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all strings one symbol longer, for intervals ``[low, high)``."""
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            low_ones, high_ones = ones[low], ones[high]
            low, high = np.concatenate([low - low_ones, zeros + low_ones]), np.concatenate([high - high_ones, zeros + high_ones])
            some = low < high
            low, high = low[some], high[some]
        shift = self.shift[self.last[low]]
        return low + shift, high + shift


def repeated_starts(symbols: np.ndarray, length: int, later_only: bool = False) -> np.ndarray:
    """A mask of the positions whose next ``length`` symbols also start at another position, or at an earlier one.

    ``symbols`` are whole numbers below 65,536. Symbol 0 separates texts: a
    position with a separator among its next ``length`` symbols is not marked.
    """
    symbols = np.append(symbols, 0)  # no match crosses the end
    n = len(symbols)
    used = np.zeros(int(symbols.max()) + 1, np.int64)
    used[symbols] = 1
    used[0] = 0
    dense = (np.cumsum(used) * used)[symbols].astype(np.uint16)
    order = suffix_order(dense, length)
    extender = Extender(dense[order - 1])
    met = np.zeros(n + 1, bool)
    met[[0, n]] = True
    low, high = np.zeros(1, np.int32), np.full(1, n, np.int32)
    for _ in range(length):
        low, high = extender.extend(low, high)
        new = ~met[high]
        low, high = low[new], high[new]
        met[high] = True
        if not len(high):
            break
    repeated = np.zeros(n, bool)
    if later_only:
        begins = np.flatnonzero(met[:-1])
        repeated[order] = order > np.repeat(np.minimum.reduceat(order, begins), np.diff(np.append(begins, n)))
    else:
        repeated[order] = ~met[:-1] | ~met[1:]
    nearest = np.where(symbols == 0, np.arange(n), n)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    return (repeated & (nearest - np.arange(n) >= length))[:-1]
