"""The command line: drain ingest, archive, purge and report in turn."""

from __future__ import annotations

import json

from orderlake import schemas
from orderlake.__main__ import main
from orderlake.session import table_path
from orderlake.sources.tables import read_table


def _last_json(capsys) -> dict:
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_commands_run_the_cycle(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    read_table(spark, table_path(folder, "order_messages"), schemas.STREAM_RECORD).write.parquet(landing)
    live, ck = f"{scratch}/live", f"{scratch}/ck"
    assert main(["ingest", "--source", landing, "--live", live, "--checkpoint", ck, "--drain"]) == 0
    assert _last_json(capsys)["drained"] is True
    main(["archive", "--live", live, "--archive", f"{scratch}/archive", "--summary", f"{scratch}/summary",
          "--new-live", f"{scratch}/live-1", "--as-of", "2026-06-28", "--run-id", "r1"])
    run = _last_json(capsys)
    assert run["selected_orders"] > 0 and run["live_path"] == f"{scratch}/live-1"
    main(["purge", "--live", run["live_path"], "--new-live", f"{scratch}/live-2"])
    assert _last_json(capsys)["removed"] == run["selected_orders"]
    main(["report", "--tables", folder, "--out", f"{scratch}/report"])
    assert spark.read.parquet(f"{scratch}/report").filter("section = 'kpis'").count() == 5
