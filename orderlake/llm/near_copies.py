"""Near copies by a chosen-path join on the Jaccard similarity of word 5-grams.

Each text is a set of 5-grams.  A run splits the sets by a shared sampled token:
the least one under a random order.  Groups that are still large are split again
by the next order, and small ones are compared set by set.  Similar sets mostly
stay together at each split, and several runs bring the chance to separate them
in all runs below the target.  A group that stays large through all splits holds
sets that are alike, so its members are linked to one of them.

Comparing by samples only finds groups of candidates.  Within each group the
similarity of all pairs is then computed from the whole texts, in blocks of
bounded size, and summed to links and classes without listing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.membership import rows_with, rows_without
from orderlake.llm.tables import RunTables, documents_of, shuffle_partitions, small_batches, text_or_empty
from orderlake.llm.words import mix, ngram_starts, rolling_hashes, word_hashes

#: Words in a 5-gram; a shorter text is one token.
SHINGLE = 5
SIMILARITY = 0.8
#: A pair of the least similarity stays together through ``SPLITS`` splits in at least one run with probability ``RECALL``.
RECALL = 0.95
SPLITS = 8
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**SPLITS))
#: Random orders of the tokens, of which each set keeps the least token.  Runs share none, so that their chances are independent.
SAMPLES = RUNS * SPLITS
#: Groups of up to so many sets are compared set by set.
SMALL_GROUP = 64
#: Sets whose samples agree in this share may be similar; more than four deviations below SIMILARITY.
AGREEMENT = 0.6
#: Texts in a block when groups are compared exactly.
BLOCK_TEXTS = 192
BATCH_TEXTS = 100

_random = np.random.Generator(np.random.PCG64(53))
_ORDERS = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each run, the order by which it splits first, second, and so on.
_PATHS = np.arange(SAMPLES).reshape(RUNS, SPLITS).tolist()


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, repeats included, and the bounds of each text's tokens."""
    words = word_hashes(texts)
    count = np.diff(words.bounds)
    at = ngram_starts(words.bounds, SHINGLE)
    document = np.searchsorted(words.bounds, at, "right") - 1
    tokens = rolling_hashes(words.hashes, SHINGLE)[at]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        tokens = np.concatenate([tokens, rolling_hashes(words.hashes, n)[words.bounds[short]]])
        document = np.concatenate([document, short])
    order = np.argsort(document, kind="stable")
    return tokens[order], np.searchsorted(document[order], np.arange(len(texts) + 1))


def sample_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Of each text with words: what identifies its set, and its least token under each order."""
    tokens, bounds = tokens_of(batch["text"])
    some = np.flatnonzero(np.diff(bounds))
    starts = bounds[some]
    samples = np.empty((len(some), SAMPLES), np.uint32)
    if len(some):
        for i, factor in enumerate(_ORDERS):
            samples[:, i] = np.minimum.reduceat((tokens * factor >> np.uint64(32)).astype(np.uint32), starts)
    sets = np.add.reduceat(mix(tokens ^ np.uint64(0x5DEECE66D)), starts) if len(some) else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].take(pa.array(some)), pa.array(sets.view(np.int64)),
         pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * SAMPLES), pa.array(samples.view(np.int32).ravel()))],
        names=["doc_id", "set_id", "samples"])


def split_groups(run: RunTables, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split all sets along every run's path: (small, large) groups as (set_id, group) rows."""
    def sample(order: int):
        return F.element_at("samples", order + 1)
    first = F.array(*(F.struct(F.lit(i).alias("run"), F.xxhash64(F.lit(i), sample(path[0])).alias("group")) for i, path in enumerate(_PATHS)))
    rows = sets.select("set_id", F.explode(first).alias("at")).select("set_id", "at.run", "at.group", F.lit(None).cast("array<int>").alias("path"))
    small = []
    for split in range(1, SPLITS + 1):
        rows = run.keep(rows, f"groups-{split}")
        sizes = run.keep(rows.groupBy("group").count().where("count > 1"), f"sizes-{split}")
        shared = run.keep(rows.join(sizes, "group"), f"shared-{split}")
        small.append(shared.where(F.col("count") <= SMALL_GROUP).select("set_id", "group"))
        large = shared.where(F.col("count") > SMALL_GROUP).drop("count")
        if split == SPLITS or large.isEmpty():
            break
        if split == 1:  # sets in large groups take the rest of their path along
            rest = F.element_at(F.array(*(F.array(*map(sample, path[1:])) for path in _PATHS)), F.col("run") + 1)
            large = large.drop("path").join(sets, "set_id").select("set_id", "run", "group", rest.alias("path"))
        rows = large.select("set_id", "run", F.xxhash64("group", F.element_at("path", split)).alias("group"), "path")
    every = small[0]
    for more in small[1:]:
        every = every.unionByName(more)
    return every, large.select("set_id", "group")


def link_small_groups(shard: pa.Table) -> pa.Table:
    """Link the sets of each group whose samples agree, through the least of them."""
    group, set_id = shard["group"].to_numpy(), shard["set_id"].to_numpy()
    samples = np.frombuffer(b"".join(shard["samples"].to_pylist()), "<u2").reshape(-1, SAMPLES)
    order = np.lexsort((set_id, group))
    group, set_id, samples = group[order], set_id[order], samples[order]
    head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(head, len(group)))
    links = [np.zeros((0, 2), np.int64)]
    for members in np.unique(size[size > 1]).tolist():
        heads = head[size == members]
        for i in range(0, len(heads), step := max(1, 40_000 // members**2)):
            at = heads[i:i + step, None] + np.arange(members)
            own = samples[at]
            alike = (own[:, :, None] == own[:, None]).mean(3, dtype=np.float32) >= AGREEMENT
            label = np.broadcast_to(np.arange(members), at.shape)
            while True:  # each set takes the least label among those it agrees with
                least = np.where(alike, label[:, None], members).min(2)
                if (least == label).all():
                    break
                label = least
            moved = label != np.arange(members)
            links.append(np.stack([set_id[at[moved]], set_id[np.take_along_axis(at, label, 1)[moved]]], 1))
    found = np.unique(np.concatenate(links), axis=0)
    return pa.table([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def candidate_groups(run: RunTables, sets: DataFrame) -> DataFrame:
    """(node, component): sets that may be similar, directly or through others."""
    small, large = split_groups(run, sets)
    small = run.keep(small, "small-groups")
    shards = max(shuffle_partitions(run.spark), math.ceil(small.count() / 50_000))
    packed = sets.select("set_id", F.unhex(F.concat_ws("", F.transform("samples", lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFF)), 4, "0")))).alias("samples"))
    linked = (small.join(packed, "set_id").withColumn("shard", F.pmod("group", F.lit(shards)))
              .groupBy("shard").applyInArrow(link_small_groups, "a bigint, b bigint"))
    least = run.keep(large.groupBy("group").agg(F.min("set_id").alias("b")), "large-least")
    through = large.join(least, "group").select(F.col("set_id").alias("a"), "b")
    return connected_components(run, linked.unionByName(through))


def shared_tokens(tokens: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many tokens each pair of texts has in common; tokens are distinct within a text."""
    order = np.argsort(tokens)
    tokens, owner = tokens[order], owner[order]
    column = np.cumsum(np.append(False, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, np.int64)
    often = np.bincount(column) > 1 if len(tokens) else np.zeros(0, bool)  # a token of one text is in no pair
    kept = often[column]
    column, owner = (np.cumsum(often) - 1)[column[kept]], owner[kept]
    common = np.zeros((count, count), np.float32)
    for start in range(0, int(often.sum()), 8192):
        i, j = np.searchsorted(column, [start, start + 8192])
        table = np.zeros((count, min(8192, int(column[j - 1]) - start + 1)), np.float32)
        table[owner[i:j], column[i:j] - start] = 1
        common += table @ table.T
    return common


def compare_cell(cell: pa.Table) -> pa.Table:
    """Compare the pairs of one cell exactly: the number of each set's links, and pairs that connect its classes."""
    set_id, copies, block, inner = (cell[name].to_numpy() for name in ("set_id", "copies", "block", "inner"))
    tokens, bounds = tokens_of(cell["text"].combine_chunks())
    owner = np.repeat(np.arange(len(set_id)), np.diff(bounds))
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))
    tokens, owner = tokens[new], owner[new]
    size = np.bincount(owner, minlength=len(set_id))
    common = shared_tokens(tokens, owner, len(set_id))
    similar = common / np.maximum(size[:, None] + size - common, 1).astype(np.float64) >= SIMILARITY
    np.fill_diagonal(similar, False)
    if not inner[0]:  # pairs within a block are compared in that block's own cell
        similar &= block[:, None] != block
    links = similar @ copies
    linked = np.flatnonzero(links)
    # To connect the cell's classes, one pair less than each class has sets is enough.
    rows, columns = np.nonzero(np.triu(similar))
    parent = np.arange(len(set_id))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    joined = []
    for i, j in zip(rows.tolist(), columns.tolist(), strict=True):
        if (a := root(i)) != (b := root(j)):
            parent[b] = a
            joined.append((i, j))
    ends = np.array(joined, np.int64).reshape(-1, 2)
    return pa.table([pa.array(np.concatenate([set_id[linked], set_id[ends[:, 0]]])),
                     pa.array(np.concatenate([links[linked], np.zeros(len(ends), np.int64)])),
                     pa.array(np.concatenate([set_id[linked], set_id[ends[:, 1]]]))], names=["set_id", "links", "other"])


def exact_links(run: RunTables, docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, links, other) rows: links add up to a set's similar documents, and (set_id, other) connects classes."""
    sizes = run.keep(groups.groupBy("component").count(), "component-sizes")
    blocks = F.ceil(F.col("count") / BLOCK_TEXTS).cast("int")
    members = run.keep(groups.join(sizes, "component").join(sets, F.col("node") == F.col("set_id")).select(
        "component", "set_id", "copies", "doc_id", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("block")), "members")
    # Every pair of blocks of a group meets in one cell.
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    concerned = rows_with(docs, members.select("doc_id"), "doc_id")
    cells = concerned.join(members, "doc_id").select("component", "set_id", "copies", "text", "block", partner.alias("partner")).select(
        F.xxhash64("component", F.least("block", "partner"), F.greatest("block", "partner")).alias("cell"),
        "set_id", "copies", "text", "block", (F.col("block") == F.col("partner")).alias("inner"))
    return cells.groupBy("cell").applyInArrow(compare_cell, "set_id bigint, links bigint, other bigint")


def near_copy_classes(frame: DataFrame, doc_id: str = "doc_id", text: str = "text", run: RunTables | None = None) -> DataFrame:
    """One row per doc_id: doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of word
    5-grams is 0.8 or more; ``n_links`` counts a document's links, exact copies
    included.  A class holds all documents that links connect, and is named by
    its smallest doc_id.  A text of one to four words is one token.  Texts
    without words, null ones included, have no links.  Rows without a doc_id are
    left out, and rows that share one are taken as one document, with one of
    their texts.  A caller that frees the tables behind the result passes the
    ``run`` that keeps them.
    """
    run = run or RunTables(frame.sparkSession, "near-copies")
    docs = frame.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                yield sample_texts(batch.slice(i, BATCH_TEXTS))
    sampled = run.keep(docs.mapInArrow(sample, "doc_id bigint, set_id bigint, samples array<int>"), "samples")
    sets = run.keep(sampled.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies"), F.first("samples").alias("samples")), "sets")
    groups = run.keep(candidate_groups(run, sets), "candidates")
    links = run.keep(exact_links(run, docs, sets, groups), "links")
    classes = connected_components(run, links.select(F.col("set_id").alias("a"), F.col("other").alias("b")))

    named = sets.join(classes, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", "copies", F.coalesce("component", "set_id").alias("component"))
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = run.keep(named.join(counted, "set_id", "left"), "named-sets")
    least = run.keep(named.groupBy("component").agg(F.min("doc_id").alias("class_id")), "classes")
    of_set = run.keep(named.join(least, "component").select(
        "set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "class-of-set")
    of_document = run.keep(sampled.select("doc_id", "set_id").join(of_set, "set_id").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")), "class-of-document")
    return docs.select("doc_id").distinct().join(of_document, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_copies(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``frame`` without the near copies of documents with a smaller doc_id.

    Rows are told apart by doc_id and text together, so a text of its own stays
    even if it shares its doc_id with a near copy.  Of near copies without a
    doc_id, one stays if no row of its class has one.  Rows that have both in
    common count as one row, and share its fate.
    """
    run = RunTables(frame.sparkSession, "near-copies")
    own = F.xxhash64(F.col(doc_id).cast("bigint"), text_or_empty(text))
    rows = frame.select(own.alias("row"), F.col(doc_id).cast("bigint").alias("doc_id")).distinct()
    with small_batches(frame.sparkSession):
        classes = near_copy_classes(frame.select(own.alias("row"), F.col(text).alias("text")), "row", "text", run).where("n_links > 0")
        named = run.keep(classes.select(F.col("doc_id").alias("row"), "class_id").join(rows, "row"), "classes")
    first = named.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = run.keep(named.join(first, "class_id").where("row <> first.row").select("row"), "dropped")
    run.drop_others("dropped")
    return rows_without(frame, dropped, "row", own)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into classes of near copies, so that one of each is trained on."""
    return near_copy_classes(documents_of(spark, data_dir))
