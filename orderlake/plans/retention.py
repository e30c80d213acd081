"""Retention jobs over a table folder: archive selection, the archive run,
summary append, re-flagging, purge and upsert.

Jobs that write do so under a fresh folder of the session's shared working
root (``orderlake.session.work_dir``) and return what they wrote, read back.
The input tables are only read.  ``as_of`` defaults to the date the jobs
are run for; pass it explicitly in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators import metrics as M
from orderlake.operators import retention as R
from orderlake.plans.archive import ArchiveLayout, archive_orders, purge_orders
from orderlake.plans.reports import iso_ts_sql
from orderlake.session import pin_utc, table_path, work_dir
from orderlake.sources import sinks
from orderlake.sources.sinks import report_removed
from orderlake.sources.tables import read_named, read_table

DEFAULT_AS_OF = "2026-06-28"
DEFAULT_RUN_ID = "archive-2026-06-28"
DAYS = R.DEFAULT_DAYS
MAX_BYTES = R.DEFAULT_MAX_BYTES


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_named(spark, data_dir, "live_orders")


_UNFLAGGED_SQL = f"""
  SELECT *, CAST({iso_ts_sql('"order".order_time')} AS DATE) AS d
  FROM live_orders WHERE archived IS NOT TRUE
"""


def orders_with_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live order's partition date, derived from its order time."""
    return R.with_order_date(_orders(spark, data_dir)).select("_id", "order_date")


ORDERS_WITH_ORDER_DATE_SQL = f"""
SELECT _id, CAST({iso_ts_sql('"order".order_time')} AS DATE) AS order_date FROM live_orders
"""


def aged_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                days: int = DAYS) -> DataFrame:
    """Unflagged live orders older than the archive cutoff."""
    return R.aged_orders(_orders(spark, data_dir), as_of, days).select("_id", "order_date")


AGED_ORDERS_SQL = f"""
SELECT _id, d AS order_date FROM ({_UNFLAGGED_SQL}) u
WHERE d < DATE '{DEFAULT_AS_OF}' - {DAYS}
"""


def archive_candidate_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             days: int = DAYS) -> DataFrame:
    """Aged unflagged rows and all unflagged rows."""
    return R.candidate_counts(_orders(spark, data_dir), as_of, days)


ARCHIVE_CANDIDATE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE d < DATE '{DEFAULT_AS_OF}' - {DAYS})::BIGINT AS aged_orders,
       count(*)::BIGINT AS unflagged_orders
FROM ({_UNFLAGGED_SQL}) u
"""


def live_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact-JSON size of the unflagged live rows."""
    return R.size_estimate(_orders(spark, data_dir))


def archive_candidates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       days: int = DAYS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The rows an archive run would move, with their dates."""
    orders = _orders(spark, data_dir)
    decision = R.decide_archive(orders, as_of, days, max_bytes, measure=False)
    return R.select_for_archive(orders, decision).select("_id", "order_date")


#: Holds when aged rows exist (the size branch is not stated here).
ARCHIVE_CANDIDATES_SQL = AGED_ORDERS_SQL


def archive_run_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        days: int = DAYS, max_bytes: int = MAX_BYTES,
                        run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The summary row an archive run appends (none if nothing is selected)."""
    decision = R.decide_archive(_orders(spark, data_dir), as_of, days, max_bytes, measure=False)
    return R.summary_row(spark, decision, run_id).select(
        "total_orders", "total_value", "avg_value", "min_value", "max_value",
        "archive_date", "run_id")


ARCHIVE_RUN_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_orders, sum("order".total_amount)::DECIMAL(28,2) AS total_value,
       avg("order".total_amount)::DOUBLE AS avg_value,
       min("order".total_amount) AS min_value, max("order".total_amount) AS max_value,
       DATE '{DEFAULT_AS_OF}' AS archive_date, '{DEFAULT_RUN_ID}' AS run_id
FROM ({_UNFLAGGED_SQL}) u WHERE d < DATE '{DEFAULT_AS_OF}' - {DAYS}
HAVING count(*) > 0
"""


def retained_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    days: int = DAYS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Ids of the live rows an archive run leaves in place."""
    orders = _orders(spark, data_dir)
    decision = R.decide_archive(orders, as_of, days, max_bytes, measure=False)
    return R.retained_orders(orders, decision).select("_id")


RETAINED_ORDERS_SQL = f"""
SELECT _id FROM live_orders
WHERE NOT (archived IS NOT TRUE
           AND coalesce(CAST({iso_ts_sql('"order".order_time')} AS DATE) < DATE '{DEFAULT_AS_OF}' - {DAYS}, false))
"""


def reflag_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                  days: int = DAYS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Every live row with its derived date and new archived flag."""
    orders = _orders(spark, data_dir)
    decision = R.decide_archive(orders, as_of, days, max_bytes, measure=False)
    return R.reflag_orders(orders, decision).select("_id", "order_date", "archived")


REFLAG_ORDERS_SQL = f"""
SELECT _id, CAST({iso_ts_sql('"order".order_time')} AS DATE) AS order_date,
       coalesce(archived, false)
       OR coalesce(CAST({iso_ts_sql('"order".order_time')} AS DATE) < DATE '{DEFAULT_AS_OF}' - {DAYS}, false)
       AS archived
FROM live_orders
"""


def replace_live_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        days: int = DAYS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Publish the re-flagged live table at a new location and read it back;
    the input table is left as it is."""
    source = table_path(data_dir, "live_orders")
    orders = _orders(spark, data_dir)
    decision = R.decide_archive(orders, as_of, days, max_bytes, measure=False)
    target = f"{work_dir(spark, 'live')}/live_orders"
    sinks.write_live_table(R.reflag_orders(orders, decision), target, source_path=source)
    return sinks.read_live_table(spark, target)


REPLACE_LIVE_ORDERS_SQL = f"""
SELECT _id, "order", order_items, delivery,
       CAST({iso_ts_sql('"order".order_time')} AS DATE) AS order_date,
       coalesce(archived, false)
       OR coalesce(CAST({iso_ts_sql('"order".order_time')} AS DATE) < DATE '{DEFAULT_AS_OF}' - {DAYS}, false)
       AS archived,
       _corrupt_record, batch_id
FROM live_orders
"""


def purge_archived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table without flagged rows, written to a new location with the
    number of removed rows beside it."""
    folder = work_dir(spark, "purge")
    table, removed = purge_orders(spark, table_path(data_dir, "live_orders"), f"{folder}/live_orders")
    report_removed(spark, folder, removed)
    return table


PURGE_ARCHIVED_ORDERS_SQL = "SELECT * FROM live_orders WHERE archived IS NOT TRUE"


def write_order_archive(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        days: int = DAYS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Append the selected rows to a date-partitioned archive; the archive
    read back."""
    orders = _orders(spark, data_dir)
    decision = R.decide_archive(orders, as_of, days, max_bytes, measure=False)
    archive = f"{work_dir(spark, 'archive')}/orders_archive"
    if decision.selected_orders:
        sinks.write_archive(R.select_for_archive(orders, decision), archive, decision.partitions)
    return sinks.read_archive(spark, archive)


WRITE_ORDER_ARCHIVE_SQL = f"""
SELECT _id, "order", order_items, delivery, d AS order_date, archived, _corrupt_record, batch_id
FROM ({_UNFLAGGED_SQL}) u WHERE d < DATE '{DEFAULT_AS_OF}' - {DAYS}
"""


def _seed_summary(spark: SparkSession, data_dir: str, folder: str) -> str:
    """The job's own summary table, starting from the given rows."""
    path = f"{folder}/archive_summary"
    read_named(spark, data_dir, "archive_summary").write.mode("append").parquet(path)
    return path


def append_archive_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           days: int = DAYS, max_bytes: int = MAX_BYTES,
                           run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The summary table after appending this run's row once."""
    decision = R.decide_archive(_orders(spark, data_dir), as_of, days, max_bytes, measure=False)
    path = _seed_summary(spark, data_dir, work_dir(spark, "summary"))
    if decision.selected_orders:
        sinks.append_summary(spark, R.summary_row(spark, decision, run_id), path, run_id)
    return read_table(spark, path, schemas.ARCHIVE_SUMMARY)


APPEND_ARCHIVE_SUMMARY_SQL = f"""
SELECT run_id, total_orders, total_value, avg_value, min_value, max_value, archive_date
FROM archive_summary
UNION ALL
SELECT run_id, total_orders, total_value, avg_value, min_value, max_value, archive_date
FROM ({ARCHIVE_RUN_SUMMARY_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM archive_summary WHERE run_id = '{DEFAULT_RUN_ID}')
"""


def run_layout(spark: SparkSession, data_dir: str) -> ArchiveLayout:
    """A fresh archive layout whose live input is the given live table and
    whose summary starts from the given summary rows."""
    folder = work_dir(spark, "archive-run")
    return ArchiveLayout(
        live_path=table_path(data_dir, "live_orders"),
        archive_path=f"{folder}/orders_archive",
        summary_path=_seed_summary(spark, data_dir, folder),
        new_live_path=f"{folder}/live_orders",
    )


def archive_aged_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        days: int = DAYS, max_bytes: int = MAX_BYTES,
                        run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Run one archive cycle; one row of counts."""
    report = archive_orders(spark, run_layout(spark, data_dir), as_of, run_id, days, max_bytes)
    return report.to_frame(spark)


def archive_partition_totals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             days: int = DAYS, max_bytes: int = MAX_BYTES,
                             run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Run one archive cycle, then read the archive back and total it per
    date partition; the totals reconcile with the run's summary row."""
    layout = run_layout(spark, data_dir)
    archive_orders(spark, layout, as_of, run_id, days, max_bytes)
    return R.partition_totals(sinks.read_archive(spark, layout.archive_path))


ARCHIVE_PARTITION_TOTALS_SQL = f"""
SELECT d AS order_date, count(*)::BIGINT AS orders,
       coalesce(sum("order".total_amount), 0)::DECIMAL(38,2) AS value
FROM ({_UNFLAGGED_SQL}) u WHERE d < DATE '{DEFAULT_AS_OF}' - {DAYS}
GROUP BY d ORDER BY d
"""


def kpis_after_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         days: int = DAYS, max_bytes: int = MAX_BYTES,
                         run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Headline figures after an archive run and a purge; total orders and
    revenue equal those before the run."""
    layout = run_layout(spark, data_dir)
    report = archive_orders(spark, layout, as_of, run_id, days, max_bytes)
    live = report.live_path or layout.live_path
    purged = f"{work_dir(spark, 'purge')}/live_orders"
    table, _removed = purge_orders(spark, live, purged)
    summary = read_table(spark, layout.summary_path, schemas.ARCHIVE_SUMMARY)
    return M.kpis(M.live_rows(table), summary)


KPIS_AFTER_RETENTION_SQL = f"""
WITH u AS ({_UNFLAGGED_SQL}),
l AS (SELECT count(*) AS n, coalesce(sum("order".total_amount), 0) AS v FROM u),
kept AS (SELECT count(*) FILTER (WHERE delivery.status = 'Delivered') AS d,
                count(*) FILTER (WHERE delivery.status = 'Pending') AS p
         FROM u WHERE NOT coalesce(d < DATE '{DEFAULT_AS_OF}' - {DAYS}, false)),
a AS (SELECT coalesce(sum(total_orders), 0) AS n, coalesce(sum(total_value), 0) AS v FROM archive_summary)
SELECT (l.n + a.n)::BIGINT AS total_orders, (l.v + a.v)::DECIMAL(38,2) AS total_revenue,
       CASE WHEN l.n + a.n = 0 THEN 0.0 ELSE (l.v + a.v)::DOUBLE / (l.n + a.n) END AS avg_order_value,
       kept.d::BIGINT AS delivered, kept.p::BIGINT AS pending
FROM l, kept, a
"""


def upsert_orders(spark: SparkSession, live: DataFrame, changes: DataFrame,
                  source_path: str | None = None) -> DataFrame:
    """Replace live rows by ``_id`` with ``changes`` and add new ids; the
    result is written to a new location and read back."""
    target = f"{work_dir(spark, 'upsert')}/live_orders"
    merged = sinks.upsert_orders(live, changes.select(*schemas.LIVE_ORDERS.fieldNames()))
    sinks.write_live_table(merged, target, source_path=source_path)
    return sinks.read_live_table(spark, target)

