"""Split a batch of texts into words with Arrow's own kernels, without a Python step per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.words import text_bytes


def byte_table(spaces: bytes, marks: bytes = b"", mark: int = 0) -> bytes:
    """A translation table: A-Z in lower case, ``spaces`` become a space, and ``marks`` become ``mark``."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for byte in spaces:
        table[byte] = 32
    for byte in marks:
        table[byte] = mark
    return bytes(table)


def words_of(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts after translation, and for each text the number of words up to its start and the last one's end."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    moved = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes().translate(table)))
    lists = pc.ascii_split_whitespace(moved)
    words = lists.values
    # White space at either end of a text leaves an empty word there.
    some = np.asarray(pc.binary_length(words)) > 0
    before = np.concatenate([[0], np.cumsum(some)])
    return words.filter(pa.array(some)), before[np.asarray(lists.offsets)]
