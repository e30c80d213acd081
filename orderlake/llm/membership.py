"""Joins by key that spare rows a shuffle: picking out or dropping rows, and joins with frequent keys.

A bitmap of the keys' hashes is broadcast.  Only rows whose bit is set take part
in the exact join.  The bitmap has a fixed greatest size: with more keys, more
rows go through the join, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and the most bits in all: 262,144 rows of 64.
KEY_BITS = 16
MOST_BITS = 1 << 24
#: A key that has over one in so many of all rows is frequent, so there are at most this many such keys.
FREQUENT_KEYS = 1024


def _marked(frame: DataFrame, keys: DataFrame, key: str, value: Column | None) -> DataFrame:
    """(row, key, maybe): each row of ``frame`` as a struct, and whether its key may be in ``keys``."""
    bits = min(MOST_BITS, 64 * (keys.count() * KEY_BITS // 64 + 1))

    def place(of: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(of), F.lit(bits))
        return F.floor(at / 64).alias("word"), (at % 64).cast("int").alias("bit")
    word, bit = place(F.col(key))
    bitmap = keys.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits"))
    rows = frame.select(F.struct("*").alias("row"), (F.col(key) if value is None else value).alias("key")).select("row", "key", *place(F.col("key")))
    # At most MOST_BITS / 64 rows.
    return rows.join(F.broadcast(bitmap), "word", "left").select(
        "row", "key", F.coalesce(F.call_function("shiftright", "bits", "bit").bitwiseAND(F.lit(1)) != 0, F.lit(False)).alias("maybe"))


def rows_with(frame: DataFrame, keys: DataFrame, key: str, value: Column | None = None) -> DataFrame:
    """The rows of ``frame`` whose key is in ``keys``, which has one column of that name.

    A row's key is its column of that name, or ``value``.
    """
    found = _marked(frame, keys, key, value).where("maybe").join(keys.select(F.col(key).alias("key")), "key", "left_semi")
    return found.select("row.*")


def rows_without(frame: DataFrame, keys: DataFrame, key: str, value: Column | None = None) -> DataFrame:
    """The rows of ``frame`` whose key is not in ``keys``; rows without a key stay."""
    marked = _marked(frame, keys, key, value)
    unsure = marked.where("maybe").join(keys.select(F.col(key).alias("key")), "key", "left_anti")
    return marked.where("NOT maybe").select("row.*").unionByName(unsure.select("row.*"))


def join_few(frame: DataFrame, keyed: DataFrame, key: str, value: Column) -> DataFrame:
    """Left join of ``frame`` with ``keyed``, which has each key once, and only few of the rows' keys.

    Only rows whose key, ``value``, may be in ``keyed`` are shuffled.  Returns each
    row as the struct ``row``, beside the other columns of ``keyed``.
    """
    marked = _marked(frame, keyed, key, value)
    others = [field for field in keyed.schema if field.name != key]
    found = marked.where("maybe").join(keyed.withColumnRenamed(key, "key"), "key", "left")
    return found.select("row", *(field.name for field in others)).unionByName(
        marked.where("NOT maybe").select("row", *(F.lit(None).cast(field.dataType).alias(field.name) for field in others)))


def join_frequent(frame: DataFrame, keyed: DataFrame, key: str, rows: str) -> DataFrame:
    """Inner join with ``keyed``, which has each key once and, in the column ``rows``, how often it occurs.

    The few keys that could fill a task by themselves are broadcast, and their
    rows stay where they are.  All others are shuffled.
    """
    total = keyed.agg(F.sum(rows)).first()[0] or 0
    frequent = F.col(rows) * FREQUENT_KEYS > total
    # At most FREQUENT_KEYS rows.
    return frame.join(F.broadcast(keyed.where(frequent)), key).unionByName(frame.join(keyed.where(~frequent), key))
