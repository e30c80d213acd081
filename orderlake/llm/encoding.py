"""SentencePiece encoding and decoding through a table of distinct chunks.

The model's pieces never cross from a letter into a white-space marker, so a
text can be cut before each marked word and every chunk encoded alone.  Words
repeat, so each distinct chunk is segmented once per task; ids are then joined
back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import documents_of, text_or_empty

MARKER = "▁"
#: Distinct chunks that a task keeps at once; it then starts a new table.
TABLE_CHUNKS = 400_000
BATCH_TEXTS = 500
#: New chunks that are segmented in one call; the library slows down on longer texts.
ADD_CHUNKS = 200


def load_model(path: str):
    """The SentencePiece model; refuses one whose pieces cross white-space markers."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    crossing = [piece for piece in map(model.id_to_piece, range(model.vocab_size())) if MARKER in piece.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"{len(crossing)} pieces of {path} cross white space, such as {crossing[0]!r}")
    return model


class ChunkTable:
    """Ids of each distinct chunk, as little-endian unsigned 32-bit integers.

    A chunk is a word with the marker before it; the key leaves the marker out.
    """

    def __init__(self, model):
        self.model = model
        self.marked = np.array([model.id_to_piece(i).startswith(MARKER) for i in range(model.vocab_size())])
        self.ids: dict[str, bytes] = {}

    def add(self, chunks: list[str]) -> None:
        """Segment new chunks together; each begins at the one piece of it that has a marker."""
        ids = np.array(self.model.encode(" ".join(chunks)), "<u4")
        starts = [*np.flatnonzero(self.marked[ids]).tolist(), len(ids)]
        joined = ids.tobytes()
        self.ids.update(zip(chunks, (joined[4 * i:4 * j] for i, j in zip(starts, starts[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without begin and end ids."""
        if len(self.ids) > TABLE_CHUNKS:
            self.ids.clear()
        split = [text.split(" ") for text in texts]
        # Runs of markers form one chunk with the word that follows: such texts are encoded whole.
        whole = ["" in chunks or MARKER in text for chunks, text in zip(split, texts, strict=True)]
        wanted = set().union(*(chunks for chunks, alone in zip(split, whole, strict=True) if not alone))
        new = [chunk for chunk in wanted if chunk not in self.ids]
        for i in range(0, len(new), ADD_CHUNKS):
            self.add(new[i:i + ADD_CHUNKS])
        return [np.array(self.model.encode(text), "<u4").tobytes() if alone else b"".join(map(self.ids.__getitem__, chunks))
                for text, chunks, alone in zip(texts, split, whole, strict=True)]


def encode_documents(frame: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, ids and the text decoded from them.

    ``ids`` has the begin and end ids and is stored as little-endian unsigned
    32-bit integers.  Null texts count as empty: they have only the begin and
    end ids.  Rows that repeat a doc_id, or have none, are encoded like any
    other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        table = ChunkTable(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        for whole in batches:
            for batch in (whole.slice(i, BATCH_TEXTS) for i in range(0, len(whole), BATCH_TEXTS)):
                ids = [begin + value + end for value in table.encode(batch["text"].to_pylist())]
                decoded = [model.decode(np.frombuffer(value, "<u4").tolist()) for value in ids]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])
    docs = frame.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    return docs.mapInArrow(encode, "doc_id bigint, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; report token counts and digests, to compare with other encoders."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents_of(spark, data_dir), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
