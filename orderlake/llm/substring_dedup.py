"""Removal of long passages that occur earlier in the corpus.

In a De Bruijn graph of the corpus, every run of 20 words is an edge.  An edge
that occurs more than once belongs to a repeated passage.  Neighbouring edges
mostly share their anchor, the least hash among their runs of five words.  Edges
travel by anchor, as paths of neighbours, so equal edges meet in one place while
a path's coordinates are sent only once.  There each edge is resolved to its
earliest source, and edges whose sources advance in step are compacted into one
repeated path.  A join by document brings the paths of a passage together again.

Edges are compared by 80 bits of hashes besides the shard they fall into: 48 of
the edge's words and 32 of the anchor's.  Edges that recur within one batch are
resolved there, so that a passage found in very many documents is sent once for
each batch and not once for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.membership import join_few
from orderlake.llm.tables import RunTables, documents_of, keep_batches_small, shuffle_partitions, text_or_empty
from orderlake.llm.words import ngram_starts, rolling_hashes, word_hashes

#: Words in an edge: the shortest passage that counts as repeated.
WINDOW = 20
#: Words in an anchor.
ANCHOR = 5
#: Texts whose edges are found at once: each word takes over 100 bytes of a worker's memory meanwhile.
BATCH_TEXTS = 250
#: Bytes of text whose edges one shard takes.
SHARD_BYTES = 8 << 20
#: Edges of a shard that are resolved at once, about: each takes over 100 bytes of a worker's memory meanwhile.
PART_EDGES = 1 << 17
#: Stands for a null doc_id; such rows come after all others.
NO_ID = (1 << 63) - 1

SPANS = "doc_id bigint, text_key bigint, start bigint, end bigint, source_id bigint, source_start bigint"
PATHS = "shard int, doc_id binary, text_key binary, start binary, length binary, anchor binary, edge binary, spans binary"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


def first_of_equal(keys: np.ndarray) -> np.ndarray:
    """For each key, the index at which it occurs first."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(keys) else order
    return first


def repeated_paths(doc: np.ndarray, text_key: np.ndarray, start: np.ndarray, source: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Compact repeated edges, in order, into spans of words: one row of SPANS for each path."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return np.zeros((0, 6), np.int64)
    from_doc, from_start = doc[source[at]], start[source[at]]
    doc, text_key, start = doc[at], text_key[at], start[at]
    new = np.ones(len(at), bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] != start[:-1] + 1)
               | (from_doc[1:] != from_doc[:-1]) | (from_start[1:] != from_start[:-1] + 1))
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(at)) - 1
    return np.stack([doc[head], text_key[head], start[head], start[last] + WINDOW, from_doc[head], from_start[head]], 1)


def edges_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """doc_id, text_key, start, edge hash and anchor hash of every edge, by doc_id and start."""
    batch = batch.take(pa.array(np.argsort(batch["doc_id"].to_numpy(), kind="stable")))
    words = word_hashes(batch["text"])
    at = ngram_starts(words.bounds, WINDOW)
    anchors = sliding_minimum(rolling_hashes(words.hashes, ANCHOR), WINDOW - ANCHOR + 1)
    document = np.searchsorted(words.bounds, at, "right") - 1
    return (batch["doc_id"].to_numpy()[document], batch["text_key"].to_numpy()[document], at - words.bounds[document],
            rolling_hashes(words.hashes, WINDOW)[at], anchors[at])


def pack_paths(batch: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """The edges that are new in this batch, as paths for each shard, and the spans of those that recur in it."""
    doc, text_key, start, edge, anchor = edges_of(batch)
    first = first_of_equal(edge)
    elsewhere = (doc != doc[first]) | (start != start[first])
    spans = repeated_paths(doc, text_key, start, first, elsewhere)

    at = np.flatnonzero(first == np.arange(len(edge)))
    doc, text_key, start, edge, anchor = (column[at] for column in (doc, text_key, start, edge, anchor))
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    length = np.diff(np.append(head, len(at)))
    shard = (anchor[head] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    head, length, shard = head[order], length[order], shard[order]
    # Bring the edges themselves into the order of their paths.
    first_edge = np.cumsum(length) - length
    edges = edge[np.repeat(head - first_edge, length) + np.arange(len(at))]
    edge_bytes = np.ascontiguousarray(edges.astype("<u8").view("u1").reshape(-1, 8)[:, :6])

    used, begin = np.unique(shard, return_index=True)
    rows = []
    for number, i, j in zip(used.tolist(), begin.tolist(), [*begin.tolist(), len(head)][1:], strict=True):
        paths = head[i:j]
        rows.append((number, doc[paths].tobytes(), text_key[paths].astype("<u4").tobytes(), start[paths].astype("<i4").tobytes(),
                     length[i:j].astype("<i4").tobytes(), anchor[paths].astype("<u4").tobytes(),
                     edge_bytes[first_edge[i]:first_edge[i] + int(length[i:j].sum())].tobytes(), b""))
    if len(spans):
        rows.append((int(spans[0, 0]) % shards, *[b""] * 6, spans.tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 7]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
        names=["shard", "doc_id", "text_key", "start", "length", "anchor", "edge", "spans"])


def resolve_shard(shard: pa.Table) -> pa.Table:
    """Resolve each edge of a shard to its earliest source, and return the repeated paths.

    Equal edges have the same anchor, so the anchors are taken a part at a time.
    """
    def column(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(shard[name].to_pylist()), kind)
    doc, text_key, start, length, anchor = (column(name, kind) for name, kind in (
        ("doc_id", "<i8"), ("text_key", "<u4"), ("start", "<i4"), ("length", "<i4"), ("anchor", "<u4")))
    edge, first_edge = column("edge", "u1").reshape(-1, 6), np.cumsum(length) - length
    spans = [column("spans", "<i8").reshape(-1, 6)]
    parts = len(edge) // PART_EDGES + 1
    for part in range(parts):
        at = np.flatnonzero(anchor % parts == part)
        at = at[np.lexsort((start[at], text_key[at], doc[at]))]
        path = np.repeat(at, length[at])
        step = np.arange(len(path)) - np.repeat(np.cumsum(length[at]) - length[at], length[at])
        key = np.zeros((len(path), 8), "u1")
        key[:, 2:] = edge[first_edge[path] + step]
        # The key holds 16 bits of the anchor; its other bits are compared with the source's.
        first = first_of_equal(key.view("<u8").ravel() | (anchor[path] & np.uint64(0xFFFF)))
        own = doc[path], text_key[path].astype(np.int64), start[path] + step
        repeated = ((own[0] != own[0][first]) | (own[2] != own[2][first])) & (anchor[path] == anchor[path[first]])
        spans.append(repeated_paths(*own, first, repeated))
    found = np.concatenate(spans)
    return pa.table([pa.array(found[:, i]) for i in range(6)], names=["doc_id", "text_key", "start", "end", "source_id", "source_start"])


def _keyed(frame: DataFrame, doc_id: str, text: str) -> DataFrame:
    value = text_or_empty(text)
    return frame.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.crc32(value.cast("binary")).alias("text_key"), value.alias("text"))


def repeated_spans(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words that lie in a run of 20 words found earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    One row per repeated path: doc_id, text_key (CRC-32 of its text), start and
    end (word numbers), and source_id and source_start, an earlier place with the
    same words.  Paths of one document may overlap.
    """
    docs = _keyed(frame, doc_id, text)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(shuffle_partitions(frame.sparkSession), math.ceil(size / SHARD_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                yield pack_paths(batch.slice(i, BATCH_TEXTS), shards)
    return docs.mapInArrow(pack, PATHS).groupBy("shard").applyInArrow(resolve_shard, SPANS)


def keep_words(text: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """The words outside all spans, joined by one space; how many words there were, and how many went."""
    words = text.split()
    if not starts:
        return b" ".join(words), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    return b" ".join([words[i] for i in kept]), len(words), len(words) - len(kept)


def remove_repeats(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each input row with the columns kept_text, n_words and n_removed added.

    ``kept_text`` has the words that no repeated passage covers, joined by one
    space.  Null texts have no words.  Rows that share a doc_id and a text are
    the same document and do not repeat each other.  Rows without a doc_id come
    last in order.  Columns of ``frame`` that bear one of the new names are replaced.
    """
    def own(doc_id: Column, text_key: Column) -> Column:
        return F.concat_ws(":", doc_id, text_key)
    run = RunTables(frame.sparkSession, "substring-dedup")
    keep_batches_small(frame.sparkSession)
    spans = run.keep(repeated_spans(frame, doc_id, text).groupBy(own(F.col("doc_id"), F.col("text_key")).alias("own")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "spans")  # at most a document's words
    row_key = own(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)), F.crc32(text_or_empty(text).cast("binary")))

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def clean(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        done = [keep_words((value or "").encode(), first or [], last or []) for value, first, last in
                zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([kept.decode() for kept, _, _ in done], pa.string()), pa.array([n for _, n, _ in done], pa.int64()),
             pa.array([n for _, _, n in done], pa.int64())], names=["text", "n_words", "n_removed"])
    joined = join_few(frame, spans, "own", row_key).select("row", clean(F.col("row")[text], "starts", "ends").alias("clean"))
    added = {"kept_text": "text", "n_words": "n_words", "n_removed": "n_removed"}
    return joined.select(*(F.col("row")[name].alias(name) for name in frame.columns if name not in added),
                         *(F.col("clean")[field].alias(name) for name, field in added.items()))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all documents of passages that an earlier document has, and digest what is left."""
    docs = documents_of(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
