"""Hashes of the words and n-grams of a batch of texts, computed with numpy.

A word is a run of bytes without space, tab, line feed, vertical tab, form feed
or carriage return.  The functions work on whole Arrow columns, so a task needs
no Python step per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once, to keep the working arrays in cache and each worker small.
CHUNK_BYTES = 1 << 18

_random = np.random.Generator(np.random.PCG64(20260301))
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_BYTE_VALUES[_WHITE] = 0
_BASE = 0x9E3779B97F4A7C15


class WordHashes(NamedTuple):
    """Hashes of all words of a batch; document i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and the offset at which each text starts; null texts are empty."""
    texts = texts.fill_null("") if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else texts.fill_null(b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if offsets is not None and len(texts) else np.zeros(len(texts) + 1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


_POWERS = _powers(CHUNK_BYTES + 1)


def _chunk_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; texts begin at ``starts``."""
    power, inverse = _POWERS if len(data) < len(_POWERS[0]) else _powers(len(data) + 1)
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    here = starts[starts < len(data)]
    first[here] = inside[here]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin]), begin


def word_hashes(texts: pa.Array) -> WordHashes:
    """Hash every word of every text."""
    data, offsets = text_bytes(texts)
    found, bounds = [], [np.zeros(1, np.int64)]
    i, total = 0, 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        starts = offsets[i:j + 1] - offsets[i]
        hashes, begin = _chunk_words(data[offsets[i]:offsets[j]], starts[:-1]) if starts[-1] else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        found.append(hashes)
        bounds.append(np.searchsorted(begin, starts[1:]) + total)
        total += len(hashes)
        i = j
    return WordHashes(np.concatenate(found) if found else np.zeros(0, np.uint64), np.concatenate(bounds))


def documents_at(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its document."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, documents' ends disregarded."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += hashes[k:k + size] * np.uint64((_BASE * (2 * k + 3) ^ (k << 40)) % (1 << 64) | 1)
    return mix(total)


def ngram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions at which a document has n words left."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)


def ngram_hashes(words: WordHashes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams within documents, and the positions at which they start."""
    at = ngram_starts(words.bounds, n)
    return rolling_hashes(words.hashes, n)[at], at
