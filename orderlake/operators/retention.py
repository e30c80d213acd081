"""Archive selection, re-flagging and purge.

An archive run moves *aged* orders (order date strictly before ``as_of``
minus ``days``) out of the live table.  When nothing is aged but the
unflagged rows are larger than ``max_bytes`` (as compact JSON), every
unflagged row goes; otherwise nothing does.  Rows already flagged are never
selected again, and a true flag is never reset.

The decision needs a few numbers on the Spark driver.  They come from one
aggregate pass (:func:`decide_archive`) that also computes the summary
figures of both possible selections, so the run scans the live table once to
decide and once per write.  The JSON size, which reads every column, is
measured in that pass when the caller reports it, and otherwise only when no
row is aged.  The selection itself is a predicate over the
same rows, so re-flagging is a projection, not a join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C

#: Archive thresholds: orders move once their date is more than one whole
#: day before the run date, or, when none is that old, all of them move once
#: the unflagged rows exceed 5 MiB as compact JSON.
DEFAULT_DAYS = 1
DEFAULT_MAX_BYTES = 5 * 1024 * 1024


def with_order_date(orders: DataFrame) -> DataFrame:
    """Replace ``order_date`` with the date of the nested order time."""
    return orders.withColumn("order_date", C.date_of("order.order_time"))


def is_aged(as_of: str | dt.date, days: int = DEFAULT_DAYS) -> Column:
    """Order date strictly before the cutoff; null dates never match."""
    return F.col("order_date") < C.cutoff_date(str(as_of), days)


def unflagged_rows(orders: DataFrame) -> DataFrame:
    """Rows whose archived flag is not true, with their derived date."""
    return with_order_date(orders.filter(C.unflagged()))


def aged_orders(orders: DataFrame, as_of: str | dt.date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Unflagged rows older than the cutoff."""
    return unflagged_rows(orders).filter(is_aged(as_of, days))


def candidate_counts(orders: DataFrame, as_of: str | dt.date, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row: aged unflagged rows and all unflagged rows (corrupt included)."""
    return unflagged_rows(orders).agg(
        F.count_if(is_aged(as_of, days)).alias("aged_orders"),
        F.count(F.lit(1)).alias("unflagged_orders"))


def size_of_rows() -> Column:
    """Compact-JSON byte length of a live row with its derived date."""
    return C.row_bytes(*schemas.LIVE_ORDERS.fieldNames())


def size_estimate(orders: DataFrame) -> DataFrame:
    """One row: JSON size of the unflagged rows in bytes and MiB (0 without
    rows)."""
    return unflagged_rows(orders).agg(
        F.coalesce(F.sum(size_of_rows()), F.lit(0)).cast("long").alias("size_bytes")
    ).select("size_bytes", (F.col("size_bytes") / F.lit(1024.0 * 1024.0)).alias("size_mb"))


@dataclass(frozen=True)
class SelectionStats:
    """Summary figures of one candidate selection."""
    orders: int
    total_value: Decimal | None
    valued: int
    min_value: Decimal | None
    max_value: Decimal | None
    dates: tuple[dt.date, ...]
    has_null_date: bool

    @property
    def avg_value(self) -> float | None:
        return float(self.total_value) / self.valued if self.valued else None


@dataclass(frozen=True)
class ArchiveDecision:
    """What one archive run selects, and the figures it reports."""
    as_of: dt.date
    days: int
    max_bytes: int
    aged_orders: int
    unflagged_orders: int
    #: None when it was not needed (aged rows exist) and not asked for.
    size_bytes: int | None
    branch: str
    stats: SelectionStats | None

    @property
    def selected_orders(self) -> int:
        return self.stats.orders if self.stats else 0

    @property
    def partitions(self) -> tuple[tuple[dt.date, ...], bool] | None:
        """The archive partitions the selection writes: its distinct dates,
        and whether undated rows are among them."""
        if not self.stats:
            return None
        return (self.stats.dates, self.stats.has_null_date)

    def condition(self) -> Column:
        """Predicate of the selected rows, over rows with a derived date."""
        if self.branch == "aged":
            return C.unflagged() & F.coalesce(is_aged(self.as_of, self.days), F.lit(False))
        if self.branch == "size":
            return C.unflagged()
        return F.lit(False)


def _stats_columns(prefix: str, chosen: Column) -> list[Column]:
    amount = F.when(chosen, F.col("order.total_amount"))
    date = F.when(chosen, F.col("order_date"))
    return [
        F.count_if(chosen).alias(f"{prefix}_orders"),
        F.sum(amount).alias(f"{prefix}_total"),
        F.count(amount).alias(f"{prefix}_valued"),
        F.min(amount).alias(f"{prefix}_min"),
        F.max(amount).alias(f"{prefix}_max"),
        # One entry per calendar date, so the set is small whatever the rows.
        F.array_sort(F.collect_set(date)).alias(f"{prefix}_dates"),
        F.count_if(chosen & F.col("order_date").isNull()).alias(f"{prefix}_nulldates"),
    ]


def _stats(row, prefix: str) -> SelectionStats:
    return SelectionStats(
        orders=row[f"{prefix}_orders"], total_value=row[f"{prefix}_total"],
        valued=row[f"{prefix}_valued"], min_value=row[f"{prefix}_min"],
        max_value=row[f"{prefix}_max"], dates=tuple(row[f"{prefix}_dates"]),
        has_null_date=row[f"{prefix}_nulldates"] > 0)


def decide_archive(orders: DataFrame, as_of: str | dt.date, days: int = DEFAULT_DAYS,
                   max_bytes: int = DEFAULT_MAX_BYTES, measure: bool = True) -> ArchiveDecision:
    """Run the aggregate pass that decides an archive run.

    With ``measure`` the same pass also sums the rows' JSON size, which
    reads every column.  Without it the pass reads only the flag, the order
    time and the amount, and the size is measured in a second pass only
    when no row is aged (the one case where it decides).  Only a handful of
    numbers reach the Spark driver.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    aged = F.coalesce(is_aged(as_of, days), F.lit(False))
    rows = unflagged_rows(orders)
    sized = [F.coalesce(F.sum(size_of_rows()), F.lit(0)).cast("long").alias("size_bytes")]
    row = rows.agg(*(sized if measure else []),
                   *_stats_columns("aged", aged),
                   *_stats_columns("all", F.lit(True))).first()
    aged_n, all_n = row["aged_orders"], row["all_orders"]
    size = row["size_bytes"] if measure else None
    if size is None and aged_n == 0:
        size = rows.agg(*sized).first()["size_bytes"]
    if aged_n > 0:
        branch, stats = "aged", _stats(row, "aged")
    elif size > max_bytes:
        branch, stats = "size", _stats(row, "all")
    else:
        branch, stats = "none", None
    return ArchiveDecision(as_of, days, max_bytes, aged_n, all_n, size, branch, stats)


def select_for_archive(orders: DataFrame, decision: ArchiveDecision) -> DataFrame:
    """The selected rows, with their columns as they were before flagging
    plus the derived date."""
    return with_order_date(orders).filter(decision.condition())


def summary_row(spark: SparkSession, decision: ArchiveDecision, run_id: str) -> DataFrame:
    """The summary row a run appends (no row when nothing is selected).

    ``total_value`` skips null amounts and is null when all are null; the
    mean is over non-null amounts.
    """
    if not decision.stats:
        return spark.createDataFrame([], schemas.ARCHIVE_SUMMARY)
    s = decision.stats
    return spark.createDataFrame(
        [(run_id, s.orders, s.total_value, s.avg_value, s.min_value, s.max_value,
          decision.as_of)], schemas.ARCHIVE_SUMMARY)


def already_archived(selected: DataFrame, archive: DataFrame) -> DataFrame:
    """Ids of the selected rows that the archive holds under the same date;
    undated rows match undated ones."""
    held = archive.select("_id", "order_date")
    same = (selected["_id"] == held["_id"]) & selected["order_date"].eqNullSafe(held["order_date"])
    return selected.join(held, same, "left_semi").select("_id")


def reflag_orders(orders: DataFrame, decision: ArchiveDecision) -> DataFrame:
    """Every row once, with its derived date; archived is true for selected
    and already-true rows, false for the rest."""
    dated = with_order_date(orders)
    flag = F.coalesce(F.col("archived"), F.lit(False)) | decision.condition()
    return dated.withColumn("archived", flag)


def reflag_by_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Like :func:`reflag_orders`, for a selection given as ``_id`` values
    (used when a run is resumed after its summary was written)."""
    marks = ids.select("_id").distinct().withColumn("_selected", F.lit(True))
    dated = with_order_date(orders).join(marks, "_id", "left")
    flag = F.coalesce(F.col("archived"), F.lit(False)) | F.coalesce(F.col("_selected"), F.lit(False))
    return dated.withColumn("archived", flag).drop("_selected")


def retained_orders(orders: DataFrame, decision: ArchiveDecision) -> DataFrame:
    """Rows the run leaves in place: everything not selected."""
    return with_order_date(orders).filter(~decision.condition())


def partition_totals(archive: DataFrame) -> DataFrame:
    """Orders and value per archive partition (``order_date``, null for the
    folder of undated rows), ordered by date.  Grouping on the partition
    column lets Spark read only the two columns it needs."""
    return (archive.groupBy("order_date")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.coalesce(F.sum("order.total_amount"), F.lit(0))
                         .cast(schemas.TOTAL_MONEY).alias("value"))
                   .orderBy(F.col("order_date").asc_nulls_first()))


def purge_archived(orders: DataFrame) -> DataFrame:
    """The live table without flagged rows; false and null flags stay."""
    return orders.filter(C.unflagged())


def flagged_count(orders: DataFrame) -> int:
    """How many rows a purge removes."""
    return orders.filter(F.col("archived") == F.lit(True)).count()
