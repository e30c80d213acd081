"""Ranked lexical search: the documents that match a set of queries best.

All documents are read once and reduced to the query terms that they hold.  Each
task then searches blocks of documents for all queries.  Within a block, every
term has a bitmap of the documents that hold it.  For one query, the bitmaps of
its terms put together give each document a mask of the terms it matches.
Documents with the same mask form a group, whose best possible score is known
before any is scored.  Groups are scored from the highest such bound down, until
no other group can reach the documents found so far.  The best of each task are
then ranked together.

A term's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` for N documents of
which df hold it.  It counts ``(10^9 tf) div (1000 tf + 8 m)`` times for a document
that has it tf times, where m grows from 10 with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.split_words import byte_table, words_of
from orderlake.llm.tables import RunTables, documents_of, text_or_empty

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM_TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Queries that are searched for at once.  More are searched in further passes, which bounds what each task is sent.
QUERIES_AT_ONCE = 1_000
#: Terms whose bitmaps are made at once.
TERMS_AT_ONCE = 1_024
BATCH_TEXTS = 1_000
#: Documents in a block.
BLOCK_DOCUMENTS = 10_000
#: Documents that are scored before the bound of the next group is looked at.
SCORED_AT_ONCE = 64


class Query(NamedTuple):
    """One query: its number, the codes of its terms, and their weights."""

    number: int
    codes: np.ndarray
    weights: np.ndarray


def query_terms(queries: DataFrame) -> pa.Table:
    """(item, terms) for the (item, text) rows of one pass, without repeated terms."""
    rows = queries.toArrow().combine_chunks()
    words, bounds = words_of(pa.concat_arrays(rows["text"].chunks) if rows["text"].num_chunks else pa.array([], pa.string()), TERM_TABLE)
    terms = [sorted(set(words.slice(a, b - a).to_pylist())) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return pa.table({"item": rows["item"], "terms": pa.array(terms, pa.list_(pa.string()))})


def find_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """Of each text: the number of its terms, and the codes and counts of those in the vocabulary."""
    words, bounds = words_of(texts, TERM_TABLE)
    codes = pc.index_in(words, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    known = codes >= 0
    pairs, counts = np.unique(document[known] * len(vocabulary) + codes[known], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % max(1, len(vocabulary))).astype(np.int32))),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(counts))], names=["n", "codes", "counts"])


class Block:
    """Documents with their terms' shares of the score, and a bitmap of documents for each term."""

    def __init__(self, batch: pa.RecordBatch, terms: int, documents: int, length: int):
        self.size, self.terms = len(batch), terms
        codes, counts = (batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in ("codes", "counts"))
        held = np.diff(np.asarray(batch["codes"].offsets).astype(np.int64))
        document = np.repeat(np.arange(self.size), held)
        m = 10 + 90 * batch["n"].to_numpy() * documents // length
        share = 1_000_000_000 * counts // (1000 * counts + 8 * m[document])
        order = np.argsort(codes, kind="stable")
        self.keys, self.shares = codes[order] * self.size + document[order], share[order]
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, codes, share)
        self.bitmaps = np.zeros((terms, -(-self.size // 8)), np.uint8)
        for start in range(0, terms, TERMS_AT_ONCE):
            a, b = np.searchsorted(self.keys, np.array([start, start + TERMS_AT_ONCE]) * self.size)
            present = np.zeros((min(TERMS_AT_ONCE, terms - start), self.size), bool)
            present.ravel()[self.keys[a:b] - start * self.size] = True
            self.bitmaps[start:start + TERMS_AT_ONCE] = np.packbits(present, axis=1)

    def masks(self, codes: np.ndarray) -> np.ndarray:
        """For each document, which of the terms it holds, as bytes that stand for a set of bits."""
        return np.packbits(np.unpackbits(self.bitmaps[codes], axis=1, count=self.size), axis=0).T

    def scores(self, documents: np.ndarray, query: Query) -> np.ndarray:
        wanted = query.codes[:, None] * self.size + documents
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return query.weights @ np.where(self.keys[at] == wanted, self.shares[at], 0)


def search_block(block: Block, query: Query, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``most`` best, given that ``most`` others already score ``least``; and their scores."""
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(query.codes) or not len(block.keys):
        return found, scores
    masks = np.ascontiguousarray(block.masks(query.codes))
    width = masks.shape[1]
    groups, group = np.unique(masks.view(f"V{width}").ravel() if width > 8 else np.pad(masks, ((0, 0), (0, 8 - width))).view("<u8").ravel(),
                              return_inverse=True)
    bits = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1, count=len(query.codes))
    bounds = bits @ (query.weights * block.most[query.codes])
    by_bound = np.argsort(-bounds[group], kind="stable")
    sorted_bounds = bounds[group][by_bound]
    start = 0
    # A group whose bound equals the least score may still hold a smaller doc_id.
    while start < len(by_bound) and sorted_bounds[start] >= max(least, 1):
        some = by_bound[start:start + SCORED_AT_ONCE]
        found, scores = np.append(found, some), np.append(scores, block.scores(some, query))
        if len(scores) >= most:
            least = max(least, int(np.partition(scores, -most)[-most]))
            found, scores = found[scores >= least], scores[scores >= least]
        start += SCORED_AT_ONCE
    return found[scores > 0], scores[scores > 0]


def _search(index: DataFrame, queries: list[Query], terms: int, documents: int, length: int, most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task."""
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.number: (np.zeros(0, np.int64), pa.array([], pa.int64())) for query in sent.value}
        for whole in batches:
            for batch in (whole.slice(i, BLOCK_DOCUMENTS) for i in range(0, len(whole), BLOCK_DOCUMENTS)):
                block = Block(batch, terms, documents, length)
                for query in sent.value:
                    scores, ids = best[query.number]
                    rows, more = search_block(block, query, most, int(scores[-1]) if len(scores) == most else 0)
                    if len(rows):
                        table = pa.table({"score": np.append(scores, more), "doc_id": pa.concat_arrays([ids, batch["doc_id"].take(pa.array(rows))])})
                        table = table.take(pc.sort_indices(table, [("score", "descending"), ("doc_id", "ascending")])[:most])
                        best[query.number] = table["score"].to_numpy(), table["doc_id"].combine_chunks()
        for number, (scores, ids) in best.items():
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), number)), ids, pa.array(scores)], names=["item", "doc_id", "score"])
    return index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search_documents(frame: DataFrame, queries: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``queries``: item_id, rank (from 1), doc_id and score.

    Equal scores are ranked by doc_id.  Only scores above 0 count, so a query
    may have fewer documents, or none.  Null texts have no terms.  Rows that
    share an id are ranked one by one, documents as well as queries; documents
    without an id take part, and come last among equal scores.
    """
    spark = frame.sparkSession
    run = RunTables(spark, "lexical-search")
    numbered = run.keep(queries.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), text_or_empty(item_text).alias("text")), "queries")
    passes = max(1, math.ceil(numbered.count() / QUERIES_AT_ONCE))
    docs = frame.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    found = [_best(run, docs, numbered.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "text"), most) for number in range(passes)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = every.withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _best(run: RunTables, docs: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The best documents of each task for the queries of one pass, whose number is bounded."""
    items = query_terms(queries)
    vocabulary = pc.unique(items["terms"].combine_chunks().flatten())
    sent = run.spark.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, BATCH_TEXTS) for i in range(0, len(whole), BATCH_TEXTS)):
                terms = find_terms(batch["text"], sent.value)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *terms.columns], names=["doc_id", *terms.schema.names])
    index = run.keep(docs.mapInArrow(reduce, "doc_id bigint, n bigint, codes array<int>, counts array<bigint>"), "terms")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            held += np.bincount(batch["codes"].flatten().to_numpy(zero_copy_only=False), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["code", "held"])
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries.
    for code, held in index.select("codes").mapInArrow(count, "code bigint, held bigint").groupBy("code").agg(F.sum("held")).collect():
        holding[code] = held
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    wanted = []
    for number, terms in zip(items["item"].to_pylist(), items["terms"].to_pylist(), strict=True):
        codes = pc.index_in(pa.array(terms, vocabulary.type), vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        wanted.append(Query(number, codes, weights[codes]))
    return run.keep(_search(index.where("n > 0"), wanted, len(vocabulary), documents, max(1, length), most), "best")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, to judge whether training text gives answers away."""
    return search_documents(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
