"""The archive run: select, archive, summarize, flag, publish.

One run moves the selected live rows (see ``orderlake.operators.retention``)
into the date-partitioned archive, appends one summary row, and publishes a
re-flagged copy of the live table at a new location; the input table is
never overwritten.  Writes happen in this order:

1. archive append (skips ``_id`` values the archive already holds),
2. summary append (skipped when the ``run_id`` is already present),
3. the new live table (written last, to a location of its own: the layout's
   ``new_live_path``, or the first free ``new_live_path-N`` next to it when an
   earlier attempt left a folder there; the report names it).

A retry with the same ``run_id`` and ``as_of`` after a failure at any step
therefore equals a clean run.  When the summary already holds the run, the
run counts as done: no new rows are archived, and only rows the archive
holds are flagged, so repeating a finished run on its own output changes
nothing.  Until the new table is adopted, reports count the moved orders
twice (live and in the summary); adopt it before resuming ingest.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators import retention as R
from orderlake.session import pin_utc
from orderlake.sources import sinks
from orderlake.sources.tables import read_table


@dataclass(frozen=True)
class ArchiveLayout:
    """Where one archive run reads and writes."""
    live_path: str
    archive_path: str
    summary_path: str
    new_live_path: str
    #: Format and options of the live table and the summary, for a store that
    #: is reached through a connector.
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ArchiveReport:
    """What a run did; counts only, no rows."""
    run_id: str
    as_of: dt.date
    selected_orders: int
    aged_orders: int
    unflagged_orders: int
    size_bytes: int
    wrote: bool
    #: Where the re-flagged live table was published (None when nothing was
    #: written); adopt this location.
    live_path: str | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = {k: v for k, v in asdict(self).items() if k not in ("wrote", "live_path")}
        return spark.createDataFrame(
            [row], "run_id string, as_of date, selected_orders bigint, aged_orders bigint, "
                   "unflagged_orders bigint, size_bytes bigint")


def archive_orders(spark: SparkSession, layout: ArchiveLayout, as_of: str | dt.date,
                   run_id: str, days: int = R.DEFAULT_DAYS,
                   max_bytes: int = R.DEFAULT_MAX_BYTES) -> ArchiveReport:
    """Run one archive cycle over the live table at ``layout.live_path``."""
    pin_utc(spark)
    store = (layout.fmt, layout.options)
    orders = sinks.read_live_table(spark, layout.live_path, *store)
    summary = read_table(spark, layout.summary_path, schemas.ARCHIVE_SUMMARY, *store)
    decision = R.decide_archive(orders, as_of, days, max_bytes)

    def report(selected: int, published: str | None) -> ArchiveReport:
        return ArchiveReport(run_id, decision.as_of, selected, decision.aged_orders,
                             decision.unflagged_orders, decision.size_bytes,
                             published is not None, published)

    if decision.selected_orders == 0:
        return report(0, None)

    if sinks.summary_has_run(summary, run_id):
        # The run finished its summary earlier: flag only rows it archived.
        chosen = R.already_archived(R.select_for_archive(orders, decision),
                                    sinks.read_archive(spark, layout.archive_path))
        count = chosen.count()
        if count == 0:  # every row it archived is flagged already
            return report(0, None)
        target = sinks.free_location(spark, layout.new_live_path, layout.fmt)
        sinks.write_live_table(R.reflag_by_ids(orders, chosen), target, layout.live_path, *store)
        return report(count, target)

    selected = R.select_for_archive(orders, decision)
    sinks.write_archive(selected, layout.archive_path, decision.partitions)
    sinks.append_summary(spark, R.summary_row(spark, decision, run_id), layout.summary_path, run_id, *store)
    target = sinks.free_location(spark, layout.new_live_path, layout.fmt)
    sinks.write_live_table(R.reflag_orders(orders, decision), target, layout.live_path, *store)
    return report(decision.selected_orders, target)


def purge_orders(spark: SparkSession, live_path: str, new_live_path: str) -> tuple[DataFrame, int]:
    """Delete flagged rows: write the rest to a new location and return the
    new table with the number of rows removed."""
    orders = sinks.read_live_table(spark, live_path)
    removed = R.flagged_count(orders)
    sinks.write_live_table(R.purge_archived(orders), new_live_path, source_path=live_path)
    return sinks.read_live_table(spark, new_live_path), removed
