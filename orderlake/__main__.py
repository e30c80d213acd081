"""Command line for the scheduled and long-running jobs.

Run with ``spark-submit`` (or ``python -m orderlake``)::

    python -m orderlake ingest   --source LANDING --live LIVE --checkpoint CK [--drain]
    python -m orderlake archive  --live LIVE --archive ARCHIVE --summary SUMMARY \\
                                 --new-live NEW --as-of 2026-06-28 --run-id RUN
    python -m orderlake purge    --live LIVE --new-live NEW
    python -m orderlake report   --tables DIR [--live LIVE] [--summary SUMMARY] --out OUT
    python -m orderlake dashboard --source LANDING --tables DIR --out OUT --checkpoint CK

``--format kafka`` with ``--option key=value`` pairs reads the topic from
Kafka instead of a landing folder.  Each command prints one JSON line with
what it did.
"""

from __future__ import annotations

import argparse
import json
import sys

from orderlake.operators.retention import DEFAULT_DAYS, DEFAULT_MAX_BYTES
from orderlake.session import build_session


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description="Order pipeline jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    def topic_args(p):
        p.add_argument("--source", help="landing folder of record files (file format)")
        p.add_argument("--format", default="parquet", help="parquet (files) or kafka")
        p.add_argument("--option", action="append", default=[], help="source option key=value")

    p = sub.add_parser("ingest", help="decode the topic into the live table")
    topic_args(p)
    p.add_argument("--live", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--drain", action="store_true", help="process what is available, then stop")

    p = sub.add_parser("archive", help="one archive run")
    p.add_argument("--live", required=True)
    p.add_argument("--archive", required=True)
    p.add_argument("--summary", required=True)
    p.add_argument("--new-live", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--run-id", required=True)
    p.add_argument("--days", type=int, default=DEFAULT_DAYS)
    p.add_argument("--max-bytes", type=int, default=DEFAULT_MAX_BYTES)

    p = sub.add_parser("purge", help="drop flagged rows into a new live table")
    p.add_argument("--live", required=True)
    p.add_argument("--new-live", required=True)

    p = sub.add_parser("report", help="write the dashboard report from one snapshot")
    p.add_argument("--tables", required=True, help="folder of <table>.parquet")
    p.add_argument("--live", help="live table, if it lies elsewhere")
    p.add_argument("--summary", help="archive summary, if it lies elsewhere")
    p.add_argument("--out", required=True)

    p = sub.add_parser("dashboard", help="keep the whole dashboard current on the topic")
    topic_args(p)
    p.add_argument("--tables", required=True, help="folder holding the dimensions and summary")
    p.add_argument("--summary", help="archive summary, if it lies elsewhere")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every", default="5 seconds")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"orderlake-{args.command}")
    result: dict
    if args.command == "ingest":
        from orderlake.streaming import ingest
        if args.drain:
            ingest.drain_ingest(spark, args.live, args.checkpoint, source=args.source,
                                fmt=args.format, options=_options(args.option))
            result = {"drained": True, "live": args.live}
        else:
            ingest.start_ingest(spark, args.live, args.checkpoint, source=args.source,
                                fmt=args.format, options=_options(args.option)).awaitTermination()
            result = {"stopped": True}
    elif args.command == "archive":
        from orderlake.plans.archive import ArchiveLayout, archive_orders
        layout = ArchiveLayout(args.live, args.archive, args.summary, args.new_live)
        report = archive_orders(spark, layout, args.as_of, args.run_id, args.days, args.max_bytes)
        result = {"run_id": report.run_id, "as_of": report.as_of.isoformat(),
                  "selected_orders": report.selected_orders, "aged_orders": report.aged_orders,
                  "unflagged_orders": report.unflagged_orders, "size_bytes": report.size_bytes,
                  "live_path": report.live_path}
    elif args.command == "purge":
        from orderlake.plans.archive import purge_orders
        _table, removed = purge_orders(spark, args.live, args.new_live)
        result = {"removed": removed, "live_path": args.new_live}
    elif args.command == "report":
        from orderlake.plans.dashboard import order_dashboard_report
        order_dashboard_report(spark, args.tables, args.live, args.summary).write.mode("errorifexists").parquet(args.out)
        result = {"report": args.out}
    else:
        from orderlake.sources.tables import load_tables, table_paths
        from orderlake.streaming import live
        paths = table_paths(args.tables, archive_summary=args.summary)
        queries = live.start_live_dashboard(spark, args.out, args.checkpoint, lambda: load_tables(spark, paths),
                                            source=args.source, fmt=args.format,
                                            options=_options(args.option), every=args.every)
        try:
            spark.streams.awaitAnyTermination()  # a failed stream raises here, whichever it is
        finally:
            for query in queries:
                query.stop()
        result = {"stopped": True}
    print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main())
