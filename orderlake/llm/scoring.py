"""Stupid-backoff scores of documents, computed relationally over the corpus.

A word pair scores its count divided by the first word's count.  Counts cover
every document, those that are scored too, so each place in a text is scored by
all other places: its own occurrence is taken off both counts.  A pair that
stands nowhere else is unseen, and backs off to the second word's share of all
words, times 0.4.

The pairs of all documents are dealt out by hash.  In each partition they form
the count table, which is joined to the pairs it was counted from; the sums of
each document are then added up.  A pair of two very common words would gather
in one partition.  Such pairs are counted first and scored where documents are
read: there are few very common words, so the table of their pairs is bounded.

Tasks hold the counts of the commonest words, up to a fixed number of words.
The corpus has more words the larger it is.  Pairs with any of the others are
joined to the counts of pairs and words, so every score rests on exact counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import RunTables, documents_of, shuffle_partitions, text_or_empty
from orderlake.llm.words import WordHashes, documents_at, mix, word_hashes

#: Bits of a word's number, which bound the list of words that each task holds.
WORD_BITS = 21
#: Words whose pairs with each other are counted where documents are read.  Any
#: other pair is less than one in so many of the corpus.
COMMON_WORDS = 1024
BACKOFF = 0.4
BATCH_TEXTS = 2000
#: Bytes of text whose pairs one partition takes.
SHARD_BYTES = 32 << 20
PAIR_BYTES = 6

SHARDS = "shard int, doc_id binary, length binary, pair binary, score binary, words binary"
SUMS = "part int, doc_id binary, score binary, words binary"
SCORES = "doc_id bigint, n_words bigint, log_score double"
RARE_PAIRS = "doc_id bigint, first bigint, second bigint, first_n bigint, second_n bigint"


class Vocabulary(NamedTuple):
    """The corpus's commonest words by number.  Number 0 stands for every word that is not listed.

    ``hashes`` are sorted, and word i + 1 has hash i.  ``common`` numbers the
    commonest words from 1; it is 0 for the others.
    """

    hashes: np.ndarray
    counts: np.ndarray
    common: np.ndarray
    total: int

    def encode(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at + 1, 0)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), BATCH_TEXTS):
            yield batch.slice(i, BATCH_TEXTS)


def count_words(docs: DataFrame) -> DataFrame:
    """How often the corpus has each word: the word's hash, and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, n = np.unique(word_hashes(batch["text"]).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])
    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def list_words(counted: DataFrame, word_bits: int = WORD_BITS) -> Vocabulary:
    """List the words that occur at least twice, or as many of the commonest as a task can hold."""
    frequencies = np.array([tuple(row) for row in counted.groupBy("n").count().collect()], np.int64).reshape(-1, 2)
    frequencies = frequencies[np.argsort(-frequencies[:, 0])]
    fits = frequencies[(np.cumsum(frequencies[:, 1]) < 1 << word_bits) & (frequencies[:, 0] > 1), 0]
    listed = counted.where(F.col("n") >= int(fits.min())).toArrow() if len(fits) else counted.limit(0).toArrow()
    hashes, counts = listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    common = np.zeros(len(counts) + 1, np.int64)
    top = np.lexsort((hashes, -counts))[:COMMON_WORDS]
    common[top + 1] = np.arange(1, len(top) + 1)
    return Vocabulary(hashes, np.concatenate([[0], counts]), common, int(frequencies.prod(axis=1).sum()))


def word_pairs(words: WordHashes, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: the number of the word before it, its own, and its document; -1 stands before a document's first word.

    Also the number of words of each document.
    """
    count = np.diff(words.bounds)
    second = vocabulary.encode(words.hashes)
    first = np.concatenate([[-1], second[:-1]])[:len(second)]
    first[words.bounds[:-1][count > 0]] = -1
    return first, second, documents_at(words.bounds), count


def common_pairs(first: np.ndarray, second: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs consist of two common words, and their cells in a table of such pairs."""
    left, right = vocabulary.common[np.maximum(first, 0)], vocabulary.common[second]
    both = (left > 0) & (right > 0)
    return both, (left[both] - 1) * COMMON_WORDS + right[both] - 1


def count_common_pairs(docs: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """How often the corpus has each pair of common words, by cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            first, second, _, _ = word_pairs(word_hashes(batch["text"]), vocabulary.value)
            cells, n = np.unique(common_pairs(first, second, vocabulary.value)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])
    counted = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COMMON_WORDS * COMMON_WORDS, np.int64)
    table[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return table


def log_scores(pair_count: np.ndarray, first: np.ndarray, second: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Log score of one occurrence of each pair, given how often the corpus has it."""
    elsewhere = pair_count - 1
    return np.log(np.where(elsewhere > 0, elsewhere / np.maximum(vocabulary.counts[first] - 1, 1), BACKOFF * vocabulary.counts[second] / vocabulary.total))


def pack_pairs(batch: pa.RecordBatch, vocabulary: Vocabulary, common_counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """The batch's pairs of listed words for each shard, and what its documents score for common pairs and first words."""
    first, second, document, count = word_pairs(word_hashes(batch["text"]), vocabulary)
    doc_id = batch["doc_id"].to_numpy()
    opening = first < 0
    known = np.zeros(len(first), np.int64)
    both, cells = common_pairs(first, second, vocabulary)
    known[both] = common_counts[cells]
    here = both | (opening & (second > 0))
    own = log_scores(known[here], np.maximum(first[here], 0), second[here], vocabulary)
    own[opening[here]] -= np.log(BACKOFF)  # a document's first word scores its share of all words
    score = np.bincount(document[here], own, len(batch))

    sent = (first > 0) & (second > 0) & ~both
    pair, document = (first[sent] << WORD_BITS | second[sent]).astype("<u8"), document[sent]
    shard = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.uint16) if shards < 1 << 16 else shard, kind="stable")
    pair, document, shard = pair[order], document[order], shard[order]
    new = np.ones(len(order), bool)
    new[1:] = (shard[1:] != shard[:-1]) | (document[1:] != document[:-1])
    head = np.flatnonzero(new)
    ends = np.append(head, len(order))
    packed = np.ascontiguousarray(pair.view("u1").reshape(-1, 8)[:, :PAIR_BYTES])
    used, begin = np.unique(shard[head], return_index=True)
    rows = [(number, doc_id[document[head[i:j]]].tobytes(), np.diff(ends[i:j + 1]).astype("<u4").tobytes(), packed[ends[i]:ends[j]].tobytes(), b"", b"")
            for number, i, j in zip(used.tolist(), begin.tolist(), [*begin.tolist(), len(head)][1:], strict=True)]
    rows.append((int(doc_id[0] % shards), doc_id.tobytes(), b"", b"", score.tobytes(), count.tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                      names=["shard", "doc_id", "length", "pair", "score", "words"])


def _column(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _sum_by(doc_id: np.ndarray, score: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, at = np.unique(doc_id, return_inverse=True)
    return distinct, np.bincount(at, score, len(distinct)), np.bincount(at, words, len(distinct)).astype(np.int64)


def score_shard(shard: pa.Table, vocabulary: Vocabulary, parts: int) -> pa.Table:
    """Count the shard's pairs, score each occurrence, and sum by document: one row for each part of the documents."""
    packed = _column(shard, "pair", "u1").reshape(-1, PAIR_BYTES)
    pairs = np.zeros((len(packed), 8), "u1")
    pairs[:, :PAIR_BYTES] = packed
    distinct, at, n = np.unique(pairs.view("<u8").ravel(), return_inverse=True, return_counts=True)
    first, second = (distinct >> np.uint64(WORD_BITS)).astype(np.int64), (distinct & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    length = _column(shard, "length", "<u4").astype(np.int64)
    sums = np.add.reduceat(log_scores(n, first, second, vocabulary)[at], np.cumsum(length) - length) if len(length) else np.zeros(0)
    # Rows with sums already have no pairs, and rows with pairs no sums.
    summed = np.array([len(pair) == 0 for pair in shard["pair"].to_pylist()])
    doc_id = np.concatenate([_column(shard.filter(pa.array(mask)), "doc_id", "<i8") for mask in (summed, ~summed)])
    doc_id, score, words = _sum_by(doc_id, np.concatenate([_column(shard, "score", "<f8"), sums]),
                                   np.concatenate([_column(shard, "words", "<i8"), np.zeros(len(length), np.int64)]))
    part = (mix(doc_id.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    used, begin = np.unique(part[order], return_index=True)
    split = [np.split(column[order], begin[1:]) for column in (doc_id, score, words)]
    return pa.table({"part": pa.array(used)} | {
        name: pa.array([values.tobytes() for values in column], pa.binary()) for name, column in zip(("doc_id", "score", "words"), split, strict=True)})


def add_sums(part: pa.Table) -> pa.Table:
    """Add up what all shards say of a part of the documents."""
    doc_id, score, words = _sum_by(*(_column(part, name, kind) for name, kind in (("doc_id", "<i8"), ("score", "<f8"), ("words", "<i8"))))
    return pa.table({"doc_id": doc_id, "n_words": words, "log_score": score})


def rare_pairs(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """The pairs with a word that is not listed, as word hashes, and the counts of their listed words.

    A document's first word has no word before it: ``first`` is null.
    """
    words = word_hashes(batch["text"])
    first, second, document, _ = word_pairs(words, vocabulary)
    at = np.flatnonzero((first == 0) | (second == 0))
    first, second, own = first[at], second[at], words.hashes.view(np.int64)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].take(pa.array(document[at])), pa.array(own[at - 1], mask=first < 0), pa.array(own[at]),
         pa.array(vocabulary.counts[np.maximum(first, 0)], mask=first <= 0), pa.array(vocabulary.counts[second], mask=second == 0)],
        names=["doc_id", "first", "second", "first_n", "second_n"])


def score_rare_pairs(run: RunTables, docs: DataFrame, counted: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, rare_score): what each document scores for its pairs with a word that is not listed.

    Each such pair is no more frequent than its rare word, so no key of these joins is hot.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield rare_pairs(batch, vocabulary.value)
    pairs = run.keep(docs.mapInArrow(find, RARE_PAIRS), "rare-pairs")
    seen = pairs.where("first IS NOT NULL").groupBy("first", "second").agg((F.count(F.lit(1)) - 1).alias("elsewhere")).where("elsewhere > 0")
    # A pair seen elsewhere is divided by its first word's count; any other score needs the second word's.
    known = F.col("elsewhere").isNotNull()
    asked = run.keep(pairs.join(seen, ["first", "second"], "left").select(
        "doc_id", "elsewhere", F.col("first").isNull().alias("opening"), F.when(known, F.col("first")).otherwise(F.col("second")).alias("word"),
        F.when(known, F.col("first_n")).otherwise(F.col("second_n")).alias("n")), "rare-pair-counts")
    answered = asked.where("n IS NOT NULL").unionByName(asked.where("n IS NULL").drop("n").join(counted, "word"))
    share = F.col("n") / F.lit(vocabulary.value.total)
    score = F.log(F.when(known, F.col("elsewhere") / (F.col("n") - 1)).when(F.col("opening"), share).otherwise(BACKOFF * share))
    return answered.groupBy("doc_id").agg(F.sum(score).alias("rare_score"))


def score_documents(frame: DataFrame, doc_id: str = "doc_id", text: str = "text", word_bits: int = WORD_BITS) -> DataFrame:
    """One row per doc_id: doc_id, n_words, log_score (summed) and mean_log_score.

    A document without words, or with a null text, scores 0 in sum and null on
    average.  Rows that share a doc_id, or have none, are scored as one document.
    """
    spark = frame.sparkSession
    run = RunTables(spark, "scoring")
    none = (1 << 63) - 1
    docs = frame.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(none)).alias("doc_id"), text_or_empty(text).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(shuffle_partitions(spark), math.ceil(size / SHARD_BYTES))
    counted = run.keep(count_words(docs), "words")
    # At most 2 ** word_bits words.
    vocabulary = spark.sparkContext.broadcast(list_words(counted, word_bits))
    common_counts = spark.sparkContext.broadcast(count_common_pairs(docs, vocabulary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pack_pairs(batch, vocabulary.value, common_counts.value, shards)

    def score(shard: pa.Table) -> pa.Table:
        return score_shard(shard, vocabulary.value, shards)
    sums = docs.mapInArrow(pack, SHARDS).groupBy("shard").applyInArrow(score, SUMS)
    scores = sums.groupBy("part").applyInArrow(add_sums, SCORES).join(score_rare_pairs(run, docs, counted, vocabulary), "doc_id", "left")
    log_score = F.col("log_score") + F.coalesce("rare_score", F.lit(0.0))
    return scores.select(F.nullif("doc_id", F.lit(none)).alias("doc_id"), "n_words", log_score.alias("log_score"),
                         F.try_divide(log_score, "n_words").alias("mean_log_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents under the corpus's own word pairs, to rank text by how usual it is."""
    return score_documents(documents_of(spark, data_dir))
