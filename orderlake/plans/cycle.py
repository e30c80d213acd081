"""The scheduled archive cycle: drain ingest, archive, adopt, resume.

One cycle:

1. drains ingest into the current live table and stops (``availableNow``),
2. runs the archive job on it, publishing the re-flagged table at a new
   location,
3. adopts the new table as the current one,
4. resumes ingest into it on the same checkpoint (drained again here; in
   production left running), with no record lost or repeated.

A single writer is assumed: nothing else ingests while the cycle runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.operators.retention import DEFAULT_DAYS, DEFAULT_MAX_BYTES
from orderlake.plans.archive import ArchiveLayout, ArchiveReport, archive_orders
from orderlake.streaming.ingest import drain_ingest


@dataclass(frozen=True)
class CycleLayout:
    """Locations one cycle works with."""
    source: str
    live_path: str
    archive_path: str
    summary_path: str
    checkpoint: str
    fmt: str = "parquet"


@dataclass(frozen=True)
class CycleResult:
    live_path: str
    report: ArchiveReport


def archive_cycle(spark: SparkSession, layout: CycleLayout, next_live_path: str, as_of: str | dt.date,
                  run_id: str, days: int = DEFAULT_DAYS, max_bytes: int = DEFAULT_MAX_BYTES,
                  options: dict[str, str] | None = None) -> CycleResult:
    """Drain, archive and adopt; returns the live table to resume into."""
    drain_ingest(spark, layout.live_path, layout.checkpoint, source=layout.source,
                 fmt=layout.fmt, options=options)
    report = archive_orders(spark, ArchiveLayout(layout.live_path, layout.archive_path,
                                                 layout.summary_path, next_live_path),
                            as_of, run_id, days, max_bytes)
    return CycleResult(report.live_path or layout.live_path, report)


def resume_ingest(spark: SparkSession, layout: CycleLayout, live_path: str,
                  options: dict[str, str] | None = None) -> None:
    """Resume ingest into the adopted live table from the saved offsets."""
    drain_ingest(spark, live_path, layout.checkpoint, source=layout.source,
                 fmt=layout.fmt, options=options)
