"""Archive runs on the edge-case set: selection branches, summary figures,
flags, purge, retries, and the totals law."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import metrics as M
from orderlake.operators import retention as R
from orderlake.plans.archive import ArchiveLayout, archive_orders, purge_orders
from orderlake.sources import sinks
from orderlake.sources.tables import read_table


@pytest.fixture()
def layout(live, scratch):
    path = f"{scratch}/live-0"
    sinks.write_live_table(live, path)
    return ArchiveLayout(path, f"{scratch}/archive", f"{scratch}/summary", f"{scratch}/live-1")


def _summary(spark, layout):
    return read_table(spark, layout.summary_path, schemas.ARCHIVE_SUMMARY)


def test_aged_branch(spark, layout):
    report = archive_orders(spark, layout, "2024-03-10", "r1")
    assert (report.selected_orders, report.aged_orders, report.unflagged_orders) == (2, 2, 6)
    row = _summary(spark, layout).first()
    assert (row["total_orders"], row["total_value"], row["avg_value"]) == (2, Decimal("120.00"), 60.0)
    assert (row["min_value"], row["max_value"], row["archive_date"]) == (
        Decimal("30.00"), Decimal("90.00"), dt.date(2024, 3, 10))
    archived = sinks.read_archive(spark, layout.archive_path)
    assert sorted(r["_id"] for r in archived.collect()) == ["orders:0:1", "orders:0:2"]
    assert {r["order_date"] for r in archived.collect()} == {dt.date(2024, 3, 7), dt.date(2024, 3, 8)}
    assert archived.filter(F.col("archived").isNotNull()).count() == 0


def test_reports_skip_flagged_rows(spark, layout):
    archive_orders(spark, layout, "2024-03-10", "r1")
    new_live = sinks.read_live_table(spark, layout.new_live_path)
    summary = _summary(spark, layout)
    row = M.kpis(M.live_rows(new_live), summary).first()
    assert (row["total_orders"], row["total_revenue"], row["delivered"], row["pending"]) == (
        6, Decimal("190.00"), 2, 0)
    flagged = M.kpis(M.live_rows(new_live, include_flagged=True), summary).first()
    assert (flagged["total_orders"], flagged["total_revenue"]) == (8, Decimal("310.00"))


def test_rerun_is_a_no_op_then_purge(spark, layout, scratch):
    archive_orders(spark, layout, "2024-03-10", "r1")
    again = ArchiveLayout(layout.new_live_path, layout.archive_path, layout.summary_path,
                          f"{scratch}/live-2")
    report = archive_orders(spark, again, "2024-03-10", "r2")
    assert report.selected_orders == 0 and not report.wrote
    same_id = archive_orders(spark, again, "2024-03-10", "r1")
    assert same_id.selected_orders == 0
    assert _summary(spark, layout).count() == 1
    table, removed = purge_orders(spark, layout.new_live_path, f"{scratch}/purged")
    assert (removed, table.count()) == (2, 4)


def test_size_branch_takes_every_unflagged_row(spark, layout, scratch):
    report = archive_orders(spark, layout, "2024-03-01", "r1", max_bytes=0)
    assert report.selected_orders == 6 and report.aged_orders == 0 and report.size_bytes > 0
    row = _summary(spark, layout).first()
    assert (row["total_orders"], row["total_value"], row["avg_value"]) == (6, Decimal("190.00"), 47.5)
    assert (row["min_value"], row["max_value"]) == (Decimal("20.00"), Decimal("90.00"))
    archived = sinks.read_archive(spark, layout.archive_path)
    assert archived.filter(F.col("order_date").isNull()).count() == 1
    table, removed = purge_orders(spark, layout.new_live_path, f"{scratch}/purged")
    assert removed == 6 and table.count() == 0
    after = M.kpis(M.live_rows(table), _summary(spark, layout)).first()
    assert tuple(after)[:2] == (6, Decimal("190.00")) and (after["delivered"], after["pending"]) == (0, 0)


def test_no_op_branch_writes_nothing(spark, layout):
    report = archive_orders(spark, layout, "2024-03-01", "r1")
    assert report.selected_orders == 0 and not report.wrote
    assert not sinks.path_exists(spark, layout.archive_path)
    assert not sinks.path_exists(spark, layout.summary_path)
    assert not sinks.path_exists(spark, layout.new_live_path)


def test_retry_after_partial_failure_equals_clean_run(spark, layout, live, scratch):
    orders = sinks.read_live_table(spark, layout.live_path)
    decision = R.decide_archive(orders, "2024-03-10")
    # The first attempt wrote the archive and stopped.
    sinks.write_archive(R.select_for_archive(orders, decision), layout.archive_path, decision.partitions)
    archive_orders(spark, layout, "2024-03-10", "r1")
    archived = sinks.read_archive(spark, layout.archive_path)
    assert archived.count() == 2 and archived.select("_id").distinct().count() == 2
    assert _summary(spark, layout).count() == 1
    # A later attempt that also had written the summary only re-publishes flags.
    retry = ArchiveLayout(layout.live_path, layout.archive_path, layout.summary_path, f"{scratch}/live-r")
    archive_orders(spark, retry, "2024-03-10", "r1")
    first = sinks.read_live_table(spark, layout.new_live_path)
    second = sinks.read_live_table(spark, retry.new_live_path)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert sinks.read_archive(spark, layout.archive_path).count() == 2


def test_new_table_never_overwrites_its_input(spark, layout):
    orders = sinks.read_live_table(spark, layout.live_path)
    with pytest.raises(ValueError):
        sinks.write_live_table(orders, layout.live_path + "/", source_path=layout.live_path)


def test_reflag_never_resets_a_true_flag(spark, live):
    flagged = live.withColumn("archived", F.when(F.col("_id") == "orders:0:5", True))
    decision = R.decide_archive(flagged, "2024-03-10")
    flags = {r["_id"]: r["archived"] for r in R.reflag_orders(flagged, decision).collect()}
    assert flags["orders:0:5"] is True and flags["orders:0:1"] is True and flags["orders:0:3"] is False
    assert decision.unflagged_orders == 5


def test_size_estimate_counts_unflagged_rows(spark, live):
    size = R.size_estimate(live).first()
    expected = sum(len(r[0].encode("utf-8")) for r in
                   R.with_order_date(live).select(F.to_json(F.struct(*schemas.LIVE_ORDERS.fieldNames()))).collect())
    assert size["size_bytes"] == expected
    assert R.size_estimate(live.limit(0)).first()["size_bytes"] == 0


def test_upsert_replaces_and_adds(spark, live):
    changes = live.filter(F.col("_id") == "orders:0:1").withColumn("archived", F.lit(True))
    added = live.filter(F.col("_id") == "orders:0:2").withColumn("_id", F.lit("new"))
    merged = sinks.upsert_orders(live, changes.unionByName(added))
    assert merged.count() == 7
    assert merged.filter(F.col("_id") == "orders:0:1").first()["archived"] is True


def test_partition_totals_reconcile_with_summary(spark, layout):
    archive_orders(spark, layout, "2024-03-01", "r1", max_bytes=0)
    totals = R.partition_totals(sinks.read_archive(spark, layout.archive_path)).collect()
    summary = _summary(spark, layout).first()
    assert sum(r["orders"] for r in totals) == summary["total_orders"]
    assert sum(r["value"] for r in totals) == summary["total_value"]
    assert totals[0]["order_date"] is None


def test_decision_measures_size_only_when_it_decides(spark, live):
    aged = R.decide_archive(live, "2024-03-10", measure=False)
    assert aged.branch == "aged" and aged.size_bytes is None
    sized = R.decide_archive(live, "2024-03-01", max_bytes=0, measure=False)
    assert sized.branch == "size" and sized.size_bytes == R.decide_archive(live, "2024-03-01").size_bytes


def test_summary_append_skips_a_present_run(spark, live, scratch):
    path = f"{scratch}/summary"
    row = R.summary_row(spark, R.decide_archive(live, "2024-03-10"), "r1")
    assert sinks.append_summary(spark, row, path, "r1") is True
    assert sinks.append_summary(spark, row, path, "r1") is False
    assert read_table(spark, path, schemas.ARCHIVE_SUMMARY).count() == 1


def test_a_retry_publishes_next_to_a_leftover_folder(spark, layout):
    # A made-up leftover of an attempt that failed while publishing.
    spark.createDataFrame([(1,)], "x int").write.parquet(layout.new_live_path)
    report = archive_orders(spark, layout, "2024-03-10", "r1")
    assert report.live_path == layout.new_live_path + "-2"
    assert sinks.read_live_table(spark, report.live_path).count() == 6
    assert spark.read.parquet(layout.new_live_path).count() == 1
