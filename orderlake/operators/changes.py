"""What changed between two versions of a table, and figures kept up to date
from the changes alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C

#: Rows in a range of keys that is compared by its digest, on average.
RANGE_ROWS = 1000


def _range_digests(table: DataFrame, key: str, ranges: int, side: str) -> DataFrame:
    """Number of rows and sums of their digests for each range of hashed keys.

    A row is digested as JSON text with all nulls written, because a null and
    an empty list must differ.
    """
    text = F.to_json(F.struct(*sorted(table.columns)), {"ignoreNullFields": "false"})
    rows = table.select(_range(key, ranges).alias("range"), *[
        F.xxhash64(text, F.lit(seed)).cast("decimal(38,0)").alias(f"d{seed}") for seed in (1, 2)])
    return rows.groupBy("range").agg(F.struct(F.count(F.lit(1)), F.sum("d1"), F.sum("d2")).alias(side))


def _range(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges))


def table_changes(old: DataFrame, new: DataFrame, key: str = "_id") -> DataFrame:
    """(key, change, changed_columns) for each key that differs between two
    versions of a table, whose keys are unique.

    Ranges of keys are compared by digest first.  Only rows of ranges that
    differ are shuffled and compared value by value.
    """
    ranges = max(1, old.count() // RANGE_ROWS)
    differ = (_range_digests(old, key, ranges, "old").join(_range_digests(new, key, ranges, "new"), "range", "full_outer")
              .where(~F.col("old").eqNullSafe(F.col("new"))).select("range"))

    def concerned(table: DataFrame, side: str) -> DataFrame:
        rows = table.select(F.col(key), F.struct(*table.columns).alias(side), _range(key, ranges).alias("range"))
        return rows.join(differ, "range", "left_semi").drop("range")
    both = concerned(old, "old").join(concerned(new, "new"), key, "full_outer")
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    names = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in sorted(set(old.columns) - {key})]
    changed = F.when(change == "changed", F.filter(F.array(*names), lambda name: name.isNotNull())).otherwise(F.array().cast("array<string>"))
    return both.select(key, change.alias("change"), changed.alias("changed_columns")).where("change <> 'changed' OR size(changed_columns) > 0")


def _contributions(orders: DataFrame, sign: int) -> DataFrame:
    """What each unarchived row adds to the daily figures, or takes from them."""
    return orders.where(~F.coalesce("archived", F.lit(False))).select(
        C.date_of("order.order_time").alias("order_date"), F.col("delivery.status").alias("status"),
        F.lit(sign).cast("bigint").alias("orders"), (F.coalesce("order.total_amount", F.lit(0)) * sign).cast(schemas.TOTAL_MONEY).alias("revenue"))


def _summed(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("order_date", "status").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(schemas.TOTAL_MONEY).alias("revenue")).where("orders <> 0")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue of the unarchived rows by order date and status."""
    return _summed(_contributions(orders, 1))


def refreshed_totals(totals: DataFrame, orders: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """The daily totals after an upsert of ``changes`` into ``orders``.

    Old versions of changed rows take back what they had added; no other row of
    ``orders`` is counted.  Once ``orders`` holds the changes, the same upsert
    adds nothing.
    """
    replaced = orders.join(changes.select(key), key, "left_semi")
    return _summed(totals.unionByName(_contributions(replaced, -1)).unionByName(_contributions(changes, 1)))
