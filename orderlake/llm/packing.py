"""Best-fit packing of documents into training sequences.

Each document becomes token ids and a closing id.  Documents longer than a
sequence are cut; every other one stays whole.  Pieces are dealt into groups of
bounded size, and each group is packed on its own, longest piece first, into the
open sequence with the least room that still suffices.  A segment tree over the
remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import documents_of, text_or_empty

#: Pieces that one group holds on average.  Only a group's last few sequences
#: stay partly empty, so larger groups waste less and smaller ones spread better.
GROUP_PIECES = 6_000
#: Texts that are tokenised at once.
BATCH_TEXTS = 500
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: From so many white-space characters in a row on, a text is encoded by a library that bears any number of them.
LONG_SPACE = re.compile(r"\s{50000}")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def load_encoding(tokenizer_dir: str):
    """The byte-level BPE of ``byte_bpe_50k.json``, read from the same vocabulary as ranks.

    It gives the same ids as the ``tokenizers`` library, several times faster.
    """
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def load_tokenizer(tokenizer_dir: str):
    """The same byte-level BPE in the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; of a long one, the first may be shorter."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise (doc_id, text) rows and cut long ones; ``ids`` are little-endian unsigned 32-bit integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)

        def ids_of(text: str) -> list[int]:
            if LONG_SPACE.search(text):
                return load_tokenizer(tokenizer_dir).encode(text, add_special_tokens=False).ids
            return encoding.encode(text, allowed_special="all")
        for whole in batches:
            for batch in (whole.slice(i, BATCH_TEXTS) for i in range(0, len(whole), BATCH_TEXTS)):
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = np.array([*ids_of(text), end_id], "<u4")
                    rows += [(doc_id, piece, start, length, ids[start:start + length].tobytes())
                             for piece, (start, length) in enumerate(cut(len(ids), capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"])
    return docs.mapInArrow(encode, PIECES)


class OpenSequences:
    """Open sequences by remaining room, under a segment tree that tells where any are open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.capacity, self.count = capacity, 0

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least remaining room that is at least ``length``."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.tree[2 * node])
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the tightest open sequence: (sequence, offset)."""
        room = self._tightest(length)
        if room is None:
            sequence, offset, room = self.count, 0, self.capacity
            self.count += 1
        else:
            sequence, offset = self.open[room].pop()
            self._change(room, -1)
        if room > length:
            self.open[room - length].append((sequence, offset + length))
            self._change(room - length, 1)
        return sequence, offset


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each length."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins = OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequences[i], offsets[i] = bins.place(int(lengths[i]))
    return sequences, offsets


def pack_documents(frame: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    Columns: doc_id, piece, start, length, ids (little-endian unsigned 32-bit
    integers), sequence_id, offset.  Null texts count as empty: one piece that
    holds only the closing id.  Rows that repeat a doc_id, or have none, are
    packed like any other.  An empty table gives an empty result.
    """
    docs = frame.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    # A document has about one piece, so the row count gives the number of groups.
    groups = max(1, math.ceil(docs.count() / GROUP_PIECES))
    pieces = token_pieces(docs, tokenizer_dir, capacity, end_id)

    def pack(group: pa.Table) -> pa.Table:
        sequences, offsets = pack_lengths(group["length"].to_numpy(), capacity)
        number = pc.add(pc.multiply(group["group"].cast(pa.int64()), 1 << 32), pa.array(sequences))
        return group.drop_columns("group").append_column("sequence_id", number).append_column("offset", pa.array(offsets))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", F.crc32("ids")), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInArrow(pack, f"{PIECES}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and give a checksum of each piece's ids."""
    packed = pack_documents(documents_of(spark, data_dir), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
