"""Even shards of a corpus by a minimax contiguous partition.

Rows are ordered by a digest of their text, and equal texts stand together.
The digest's first bits cut the order into a fixed number of atomic groups.
A binary search finds the smallest shard capacity for which a greedy pass over
the group sizes needs no more than the wanted number of shards; the order is
then cut at that capacity.  The number of groups does not grow with the corpus,
so the search reads one short array, whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import RunTables, documents_of, text_or_empty

#: Atomic groups: one for each value of the digest's first 16 bits.
GROUP_BITS = 16
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards a greedy pass fills, none of them above ``capacity``."""
    start = F.struct(F.lit(1).cast("long").alias("shards"), F.lit(0).cast("long").alias("load"))

    def place(state: Column, size: Column) -> Column:
        full = state["load"] + size > capacity
        return F.struct((state["shards"] + full.cast("long")).alias("shards"),
                        F.when(full, size).otherwise(state["load"] + size).alias("load"))
    return F.aggregate(sizes, start, place, lambda s: s["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which ``sizes``, in order, fit into ``shards`` shards.

    Binary search between the largest group (or the mean load, if that is more)
    and the two together, which is always enough.
    """
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    most = F.array_max(sizes)
    low = F.greatest(most, F.ceil(total / shards))
    bounds = F.struct(low.cast("long").alias("low"), (low + most).cast("long").alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        fits = _shards_needed(sizes, middle) <= shards
        narrower = F.struct(F.when(fits, state["low"]).otherwise(middle + 1).alias("low"),
                            F.when(fits, middle).otherwise(state["high"]).alias("high"))
        return F.when(state["low"] < state["high"], narrower).otherwise(state)
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda s: s["high"])


def _latest_starts(sizes: Column, capacity: Column) -> Column:
    """Filling shards from the end: how many groups lie before each of them, last shard first."""
    start = F.struct(F.size(sizes).cast("long").alias("before"), F.lit(0).cast("long").alias("load"),
                     F.array().cast("array<bigint>").alias("starts"))

    def place(state: Column, size: Column) -> Column:
        full = state["load"] + size > capacity
        return F.struct((state["before"] - 1).alias("before"),
                        F.when(full, size).otherwise(state["load"] + size).alias("load"),
                        F.when(full, F.array_append(state["starts"], state["before"])).otherwise(state["starts"]).alias("starts"))
    return F.aggregate(F.reverse(sizes), start, place, lambda s: s["starts"])


def cut_points(sizes: Column, capacity: Column, latest: Column, shards: int) -> Column:
    """The index of the first group of each shard.

    No shard exceeds the capacity.  Within it, a shard ends where its load is
    nearest to an even share of what is left, as long as the rest still fits.
    """
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).cast("long").alias("load"), total.alias("left"),
                     F.array(F.lit(0).cast("long")).alias("cuts"))

    def place(state: Column, size: Column) -> Column:
        open_shards = shards - F.size(state["cuts"]) + 1
        share = state["left"] / open_shards
        must_start_by = F.coalesce(F.get(latest, open_shards - 2), F.lit(0))
        enough = (state["load"] + size / 2 > share) & (open_shards > 1) & (must_start_by <= state["index"])
        cut = (state["load"] > 0) & ((state["load"] + size > capacity) | enough)
        return F.struct((state["index"] + 1).alias("index"),
                        F.when(cut, size).otherwise(state["load"] + size).alias("load"),
                        F.when(cut, state["left"] - state["load"]).otherwise(state["left"]).alias("left"),
                        F.when(cut, F.array_append(state["cuts"], state["index"])).otherwise(state["cuts"]).alias("cuts"))
    return F.aggregate(sizes, start, place, lambda s: s["cuts"])


def assign_shards(frame: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  group_bits: int = GROUP_BITS) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 16.  Shards hold nearly equal sums
    of sizes; equal texts share a shard, so a text that is repeated very often
    can make its shard larger.  ``slot`` numbers a shard's rows from 0 without
    gaps.  Null texts count as empty.  Rows that repeat a doc_id, or have none,
    each take a slot.  An empty table gives an empty result.
    """
    spark = frame.sparkSession
    run = RunTables(spark, "sharding")
    value = text_or_empty(text)
    digest = F.unhex(F.sha2(value, 256))
    sized = frame.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(value) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), digest.alias("digest"))
    group = F.shiftright(F.conv(F.hex(F.substring(F.col("digest"), 1, 4)), 16, 10).cast("long"), 32 - group_bits)
    # The place in the order is kept with each row: partition in the upper bits, row of the partition in the lower 33.
    placed = run.keep(sized.repartitionByRange("digest", F.xxhash64("doc_id")).sortWithinPartitions("digest", F.xxhash64("doc_id"))
                      .select("doc_id", "size", "text_crc32", group.cast("int").alias("group"),
                              F.monotonically_increasing_id().alias("place")), "ordered")

    groups = placed.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    listed = groups.agg(F.array_sort(F.collect_list(F.struct("group", "size", "rows"))).alias("groups"))
    sizes = run.keep(listed.select("groups", F.transform("groups", lambda g: g["size"]).alias("sizes"))
                     .where(F.size("groups") > 0), "group-sizes")
    capacity = run.keep(sizes.select("*", smallest_capacity(F.col("sizes"), shards).alias("capacity")), "capacity")
    latest = run.keep(capacity.select("*", _latest_starts(F.col("sizes"), F.col("capacity")).alias("latest")), "latest-starts")
    cuts = run.keep(latest.select(
        "groups", cut_points(F.col("sizes"), F.col("capacity"), F.col("latest"), shards).alias("cuts")), "cuts")

    number = F.size(F.filter("cuts", lambda c: c <= F.col("index"))) - 1
    in_order = Window.orderBy("group")
    by_group = (cuts.select("cuts", F.posexplode("groups").alias("index", "entry"))
                .select(F.col("entry.group").alias("group"), number.alias("shard"), F.col("entry.rows").alias("rows"))
                .withColumn("before", F.sum("rows").over(in_order) - F.col("rows"))
                .withColumn("shard_first", F.min("before").over(Window.partitionBy("shard")))
                .select("group", "shard", "shard_first"))
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    by_part = counts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("part_first"))
    position = F.col("part_first") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    # Both small sides are bounded: one row per atomic group, and one per partition of the order.
    return (placed.withColumn("part", part).join(F.broadcast(by_group), "group").join(F.broadcast(by_part), "part")
            .select("doc_id", "size", "text_crc32", "shard", (position - F.col("shard_first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents out to training shards of nearly equal bytes."""
    return assign_shards(documents_of(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
