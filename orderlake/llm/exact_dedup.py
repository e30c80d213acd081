"""Exact deduplication by deterministic block naming.

A text is cut into blocks of a fixed size.  The distinct blocks are sorted and
numbered, so that each block has an integer name.  Adjacent names are then
paired, and the distinct pairs are sorted and numbered in turn, until one name
is left for each document.  Two documents have the same final name exactly if
their texts are equal: names come from comparing blocks, not from a digest.

A 64-bit key of each block only routes the names back to the documents, so the
text is shuffled once.  Blocks that differ but share a key are told apart by
their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.membership import rows_with, rows_without
from orderlake.llm.tables import WHITE_SPACE, RunTables, documents_of, text_or_empty

#: Characters in a block: most documents then have one or two.
BLOCK_CHARS = 2048


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def blocks_of(text: Column, size: int) -> Column:
    """The text's blocks, in order; the empty text has one empty block."""
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size))
    return F.transform(starts, lambda i: F.substring(text, (i * size + 1).cast("int"), F.lit(size)))


def _numbered(frame: DataFrame, *order: str) -> DataFrame:
    """Sort the rows of each partition and number them: a name for each row."""
    return frame.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(run: RunTables, texts: DataFrame, size: int,
                key: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """Name every distinct block.

    Returns (block_key, name) for the keys that one block has, and
    (block_key, block, name) for the keys that several blocks share.
    """
    blocks = texts.select(F.explode(blocks_of(F.col("text"), size)).alias("block"))
    by_key = blocks.groupBy(key(F.col("block")).alias("block_key")).agg(F.collect_set("block").alias("blocks"))
    named = _numbered(by_key.select("block_key", (F.size("blocks") > 1).alias("shared"),
                                    F.explode("blocks").alias("block")), "block")
    kept = run.keep(named.select("block_key", "name", F.when(F.col("shared"), F.col("block")).alias("block")),
                    "block-names")
    return (kept.where("block IS NULL").drop("block"), kept.where("block IS NOT NULL"))


def name_documents(frame: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   block_chars: int = BLOCK_CHARS,
                   key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per input row: ``row`` (a number of its own), ``doc_id``, ``text_sha256`` and its text's identity.

    The identity is the pair (``level``, ``name``): the number of pairings the
    text took, and its last name.  Null texts count as empty.  Other columns of
    ``frame`` are not used.
    """
    run = RunTables(frame.sparkSession, "exact-dedup")
    texts = frame.select(F.col(doc_id).alias("doc_id"), normalised(text_or_empty(text)).alias("text"))
    rows = run.keep(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(blocks_of(F.col("text"), block_chars), lambda block: key(block)).alias("keys")), "block-keys")
    single, shared = name_blocks(run, texts, block_chars, key)
    placed = rows.select("row", "doc_id", F.size("keys").alias("names"), F.posexplode("keys").alias("place", "block_key"))
    names = placed.join(single, "block_key").select("row", "names", "place", "name")
    if not shared.isEmpty():
        doubtful = placed.join(shared.select("block_key").distinct(), "block_key")
        whole = (doubtful.join(texts, doubtful["doc_id"].eqNullSafe(texts["doc_id"]))
                 .select("row", "names", "place", "block_key",
                         F.element_at(blocks_of(F.col("text"), block_chars), F.col("place") + 1).alias("block")))
        names = names.unionByName(whole.join(shared, ["block_key", "block"])
                                  .select("row", "names", "place", "name").distinct())
    names = run.keep(names, "names-0")

    level, done = 0, []
    while True:
        done.append(names.where("names = 1").select("row", F.lit(level).alias("level"), "name"))
        left = names.where("names > 1")
        if left.isEmpty():
            break
        level += 1
        half = F.floor(F.col("place") / 2).cast("int")
        pairs = run.keep(left.groupBy("row", half.alias("place")).agg(
            F.ceil(F.first("names") / 2).cast("int").alias("names"),
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")),
            f"pairs-{level}")
        named = run.keep(_numbered(pairs.select("left", "right").distinct(), "left", "right"), f"pair-names-{level}")
        names = run.keep(pairs.join(named, ["left", "right"]).select("row", "names", "place", "name"), f"names-{level}")
    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)
    named = run.keep(rows.select("row", "doc_id", "text_sha256").join(identity, "row"), "identities")
    run.drop_others("identities")
    return named


def duplicate_groups(frame: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per input row, telling which row of its group of equal texts stays.

    Columns: doc_id, keep_id (smallest doc_id of the group), group_size, kept,
    text_sha256.  Null texts equal empty ones.  Rows with a null doc_id belong
    to their text's group; one stays only if no row of the group has an id.
    Of rows that repeat a doc_id, each is listed.  Exactly one row of each group
    is kept.  An empty table gives an empty result.
    """
    named = name_documents(frame, doc_id, text, **options)
    run = RunTables(frame.sparkSession, "exact-dedup")
    groups = run.keep(named.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"), F.count(F.lit(1)).alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_duplicates(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``frame`` for each text, with all its columns.

    Rows are told apart by doc_id and text together.  Of rows that have both in
    common, any one stays.
    """
    run = RunTables(frame.sparkSession, "exact-dedup")
    own = F.concat_ws(":", F.col(doc_id).cast("string"), F.sha2(normalised(text_or_empty(text)), 256))
    fates = duplicate_groups(frame, doc_id, text).groupBy(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias("own")).agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    concerned = run.keep(fates.where("NOT kept OR rows > 1"), "concerned")
    rest = rows_without(frame, concerned.select("own"), "own", own)
    repeated = concerned.where("kept").select("own")
    if repeated.isEmpty():
        return rest
    copies = rows_with(frame, repeated, "own", own).select(F.struct("*").alias("row"), own.alias("own"))
    return rest.unionByName(copies.groupBy("own").agg(F.first("row").alias("row")).select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents, so that one of each text is trained on."""
    return duplicate_groups(documents_of(spark, data_dir))
