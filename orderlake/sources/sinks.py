"""Writers for the live table, the archive and the summary.

Parquet files are never updated in place.  Rewrites (re-flagging, purge,
upsert) write a new table to a new location, which the caller then adopts;
the table being read is never the table being written.  Appends (archive,
summary) are made safe to retry: the archive skips ``_id`` values already
present in the affected partitions and the summary skips a ``run_id`` that is
already present.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.tables import FILE_FORMATS, path_exists, read_live_table, read_table

log = logging.getLogger(__name__)

#: Files per archive partition are capped by rows so a hot date is split
#: into several files rather than one huge one.
MAX_RECORDS_PER_FILE = 1_000_000


def _normalize(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def write_new_table(df: DataFrame, path: str, source_path: str | None = None,
                    fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write a table to a new location; an existing path is an error.

    Refuses in particular to write over ``source_path``, the table the rows
    were read from: a lazy plan that overwrites its own input loses the data.
    """
    if source_path is not None and _normalize(path) == _normalize(source_path):
        raise ValueError(f"refusing to overwrite the table being read: {path}")
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)


def free_location(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """``path`` if nothing is there yet, else the first of ``path-2``,
    ``path-3``, ... that is free.  An attempt that failed part-way leaves its
    folder alone; the retry publishes next to it.  A connector's store refuses
    a taken location itself."""
    if fmt not in FILE_FORMATS:
        return path
    candidate, n = path, 1
    while path_exists(spark, candidate):
        n += 1
        candidate = f"{path.rstrip('/')}-{n}"
    return candidate


def write_live_table(df: DataFrame, path: str, source_path: str | None = None,
                     fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write a whole live order table to a new location as flat files, or with
    a connector's ``fmt`` and ``options`` to a new table of its store.

    ``batch_id`` is nearly unique per row in a long-running store, so it is
    kept as a column rather than a folder per value.
    """
    write_new_table(df.select(*schemas.LIVE_ORDERS.fieldNames()), path, source_path, fmt, options)


def report_removed(spark: SparkSession, folder: str, removed: int) -> None:
    """Log how many rows a rewrite removed, and leave the number in
    ``folder/removed_rows``."""
    log.info("removed %d rows; the new table is in %s", removed, folder)
    spark.createDataFrame([(removed,)], "removed_rows bigint").write.json(f"{folder}/removed_rows")


def new_archive_rows(selected: DataFrame, archive_path: str,
                     partitions: tuple | None = None) -> DataFrame:
    """The selected rows the archive does not hold yet.

    Rows whose ``_id`` the archive already holds for the same ``order_date``
    are left out, so a retried run adds no second copy.  ``partitions`` is
    ``(dates, has_null_date)`` of the selection; when given, only those
    partitions of the archive are read for the check (the filter is on the
    partition column, so it prunes folders).
    """
    spark = selected.sparkSession
    rows = selected.select(*schemas.LIVE_ORDERS.fieldNames())
    if not path_exists(spark, archive_path):
        return rows
    existing = read_table(spark, archive_path, schemas.LIVE_ORDERS).select("_id", "order_date")
    if partitions is not None:
        dates, has_null = partitions
        wanted = F.col("order_date").isin(list(dates)) if dates else F.lit(False)
        if has_null:
            wanted = wanted | F.col("order_date").isNull()
        existing = existing.filter(wanted)
    return rows.join(existing,
                     (rows["_id"] == existing["_id"])
                     & rows["order_date"].eqNullSafe(existing["order_date"]),
                     "left_anti")


def write_archive(selected: DataFrame, archive_path: str,
                  partitions: tuple | None = None) -> DataFrame:
    """Append selected rows to the date-partitioned archive, skipping rows it
    already holds (see :func:`new_archive_rows`); returns the appended rows.

    The rebalance spreads each date over tasks of similar size, so a date
    holding a large share of the rows does not end up in one task, and the
    row cap per file splits it into several files.
    """
    rows = new_archive_rows(selected, archive_path, partitions)
    (rows.hint("rebalance", "order_date")
         .write.mode("append")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("order_date")
         .parquet(archive_path))
    return rows


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with the live table's columns; ``order_date`` comes from
    the partition folders (the null date reads back as null)."""
    return read_table(spark, archive_path, schemas.LIVE_ORDERS)


def summary_has_run(summary: DataFrame, run_id: str) -> bool:
    """Whether the summary already holds a row for ``run_id``."""
    return not summary.filter(F.col("run_id") == F.lit(run_id)).isEmpty()


def append_summary(spark: SparkSession, row: DataFrame, summary_path: str | None, run_id: str,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> bool:
    """Append one run's summary row unless ``run_id`` is already present.

    Returns True when the row was written.  The summary is small (one row per
    run), so the presence check is a cheap filtered read.
    """
    if summary_has_run(read_table(spark, summary_path, schemas.ARCHIVE_SUMMARY, fmt, options), run_id):
        return False
    row.select(*schemas.ARCHIVE_SUMMARY.fieldNames()).coalesce(1) \
        .write.mode("append").format(fmt).options(**(options or {})).save(summary_path)
    return True


def upsert_orders(target: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Replace target rows by key with their changed versions and add new
    keys.  Columns missing on either side become null.

    One anti-join on the key: at scale both sides shuffle on ``key`` (or the
    smaller side is broadcast when adaptive execution measures it small).
    """
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes, allowMissingColumns=True)
