"""Running figures along time (or any number) that split long histories.

A plain window function puts all rows of a key into one task, so a best seller
or a busy courier would fill it.  Here each key's rows are cut into buckets
along the order.  Figures run within a bucket, and what all earlier buckets
come to is carried over from one small row for each bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR = 3_600_000_000  # microseconds


class Running(NamedTuple):
    """An aggregate, and how its results over two sets of rows combine."""
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MAX = Running(F.max, F.greatest)
MIN = Running(F.min, F.least)
SUM = Running(F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def with_running(rows: DataFrame, name: str, kind: Running, value: Column, keys: tuple[str, ...], order: str,
                 width: int = HOUR, inclusive: bool = False) -> DataFrame:
    """Add ``name``: ``value`` aggregated over the rows of the same keys that come before.

    ``order`` is a 64-bit integer column.  Rows at the same place come before
    one another only if ``inclusive``, which also counts the row itself.
    ``width`` is the length of a bucket.  Rows with a null key or order drop out.
    """
    cells = [*keys, "_bucket"]
    dealt = rows.where(F.col(order).isNotNull()).select("*", F.floor(F.col(order) / width).alias("_bucket"), value.alias("_value"))
    totals = dealt.groupBy(*cells).agg(kind.aggregate(F.col("_value")).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*cells, kind.aggregate(F.col("_total")).over(earlier).alias("_carried"))
    here = Window.partitionBy(*cells).orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (dealt.withColumn("_here", kind.aggregate(F.col("_value")).over(here)).join(carried, cells)
                 .select(*rows.columns, kind.combine(F.col("_carried"), F.col("_here")).alias(name)))


def exact_median(rows: DataFrame, keys: tuple[str, ...], value: str, width: int = HOUR) -> DataFrame:
    """(keys, median): the middle value, or the mean of the two middle ones.

    Equal values are counted first, and the middle is found from running
    counts, so no key's values have to fit into one task.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    reached = with_running(counts, "_reached", SUM, F.col("_rows"), keys, value, width, inclusive=True)
    sizes = counts.groupBy(*keys).agg(F.sum("_rows").alias("_size"))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_reached") >= place, F.col(value))).cast("double")
    middle = (at(F.floor((F.col("_size") + 1) / 2)) + at(F.floor(F.col("_size") / 2) + 1)) / 2
    return reached.join(sizes, list(keys)).groupBy(*keys).agg(middle.alias("median"))
