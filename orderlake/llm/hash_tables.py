"""Sorted tables of hashes with a logarithm each, in seven bytes an entry.

The top bits of a key are told by where it stands, through an index of starts,
and the next 40 are stored.  Logarithms are stored in 16 bits.  The tables are
made to be mapped from a file.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bits of a key that the index tells, and bits that are stored.  The rest is dropped.
INDEX_BITS, STORED_BITS = 16, 40


class HashTable(NamedTuple):
    """Keys with the logarithms of shares; ``starts`` says where the keys of each index begin."""

    starts: np.ndarray
    high: np.ndarray
    low: np.ndarray
    codes: np.ndarray
    scale: np.ndarray

    def find(self, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
        """The logarithm of each wanted key, or what stands for a missing one."""
        if not len(self.codes):
            return np.broadcast_to(np.asarray(missing, np.float64), wanted.shape)
        index = (wanted >> np.uint64(64 - INDEX_BITS)).astype(np.int64)
        stored = wanted >> np.uint64(64 - INDEX_BITS - STORED_BITS) & np.uint64((1 << STORED_BITS) - 1)
        low, high = self.starts[index].astype(np.int64), self.starts[index + 1].astype(np.int64)
        last = len(self.codes) - 1
        for _ in range(int((high - low).max(initial=0)).bit_length()):  # the first key that is not smaller lies between low and high
            middle = (low + high) >> 1
            below = (self._stored(np.minimum(middle, last)) < stored) & (low < high)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        at = np.minimum(low, last)
        found = (low < self.starts[index + 1]) & (self._stored(at) == stored)
        return np.where(found, self.codes[at] / -self.scale[0], missing)

    def _stored(self, at: np.ndarray) -> np.ndarray:
        return self.high[at].astype(np.uint64) << np.uint64(8) | self.low[at]


def parts_of(keys: np.ndarray, logs: np.ndarray, scale: float) -> list[np.ndarray]:
    """What a table stores of sorted keys and their logarithms, none above 0."""
    stored = keys >> np.uint64(64 - INDEX_BITS - STORED_BITS) & np.uint64((1 << STORED_BITS) - 1)
    return [(stored >> np.uint64(8)).astype(np.uint32), stored.astype(np.uint8), np.round(-logs * scale).astype(np.uint16)]


def index_counts(keys: np.ndarray) -> np.ndarray:
    """How many keys each index has."""
    return np.bincount((keys >> np.uint64(64 - INDEX_BITS)).astype(np.int64), minlength=1 << INDEX_BITS)
