"""The live table through archive runs: every reader sees all rows, retries
equal a clean run, and other storage formats work alike."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import documents as D
from orderlake.plans import dashboard, insights, reports, retention
from orderlake.plans.archive import ArchiveLayout, archive_orders
from orderlake.session import table_path
from orderlake.sources import sinks, topic
from orderlake.sources.tables import read_table
from orderlake.streaming import ingest


@pytest.fixture()
def mixed(spark, live, records, scratch):
    """A table folder whose live table has rewritten files and an ingest folder."""
    path = table_path(scratch, "live_orders")
    sinks.write_live_table(live, path)
    ingest.batch_writer(path)(records.withColumn("offset", F.col("offset") + 10), 7)
    return scratch


def test_reports_and_retention_jobs_count_every_row(spark, mixed):
    assert reports.live_order_totals(spark, mixed).first()["orders"] == 12
    assert reports.report_kpis(spark, mixed).first()["total_orders"] == 12
    assert retention.archive_candidate_counts(spark, mixed).first()["unflagged_orders"] == 12
    assert retention.reflag_orders(spark, mixed).count() == 12
    report = dashboard.order_dashboard_report(spark, mixed)
    assert report.where("section = 'kpis' AND key = 'total_orders'").first()["count"] == 12
    elsewhere = dashboard.order_dashboard_report(spark, f"{mixed}/none", live_path=table_path(mixed, "live_orders"))
    assert elsewhere.where("section = 'kpis' AND key = 'total_orders'").first()["count"] == 12


def _run(spark, live, folder, fail_at=None, monkeypatch=None, **layout):
    """Archive by size, so that undated rows go too; fail after one of the writes, then retry."""
    paths = ArchiveLayout(f"{folder}/live", f"{folder}/archive", f"{folder}/summary", f"{folder}/next", **layout)
    sinks.write_live_table(live, paths.live_path, None, paths.fmt, paths.options)
    if fail_at:
        done = getattr(sinks, fail_at)

        def write_then_fail(*args, **kwargs):
            done(*args, **kwargs)
            raise RuntimeError("made up for the test")
        with monkeypatch.context() as patch:
            patch.setattr(sinks, fail_at, write_then_fail)
            with pytest.raises(RuntimeError):
                archive_orders(spark, paths, "2024-03-07", "run", max_bytes=1)
    report = archive_orders(spark, paths, "2024-03-07", "run", max_bytes=1)
    rows = sinks.read_live_table(spark, report.live_path, paths.fmt, paths.options).select("_id", "archived").collect()
    archived = sorted(row["_id"] for row in sinks.read_archive(spark, paths.archive_path).select("_id").collect())
    total = read_table(spark, paths.summary_path, schemas.ARCHIVE_SUMMARY, paths.fmt, paths.options).select("total_orders").collect()
    return paths, report, (sorted(map(tuple, rows)), archived, [row[0] for row in total])


@pytest.mark.parametrize("fail_at", ["write_archive", "append_summary", "write_live_table"])
def test_retry_after_each_write_equals_a_clean_run(spark, live, scratch, monkeypatch, fail_at):
    _, _, clean = _run(spark, live, f"{scratch}/clean")
    assert all(archived for _, archived in clean[0]) and clean[2] == [6]  # one row has no date
    _, _, retried = _run(spark, live, f"{scratch}/retried", fail_at, monkeypatch)
    assert retried == clean


def test_a_finished_run_writes_nothing_again(spark, live, scratch):
    paths, report, _ = _run(spark, live, scratch)
    new = live.withColumn("_id", F.concat("_id", F.lit("-new")))  # arrived since, and above the size limit
    sinks.write_live_table(sinks.read_live_table(spark, report.live_path).unionByName(new), f"{scratch}/later")
    again = archive_orders(spark, ArchiveLayout(f"{scratch}/later", paths.archive_path, paths.summary_path, f"{scratch}/unused"),
                           "2024-03-07", "run", max_bytes=1)
    assert (again.selected_orders, again.live_path) == (0, None)


def test_live_table_and_summary_in_another_format(spark, live, scratch):
    _, _, plain = _run(spark, live, f"{scratch}/parquet")
    _, _, other = _run(spark, live, f"{scratch}/orc", fmt="orc", options={"compression": "zlib"})
    assert other == plain


def test_publishing_twice_gives_every_record_its_own_id(spark, live, scratch):
    for _ in range(2):
        topic.publish_orders(live, path=f"{scratch}/topic")
    ingest.drain_ingest(spark, f"{scratch}/live", f"{scratch}/ck", source=f"{scratch}/topic")
    stored = sinks.read_live_table(spark, f"{scratch}/live")
    assert stored.count() == stored.select("_id").distinct().count() == 10


def test_rewrites_leave_the_number_of_removed_rows(spark, live, mixed, caplog):
    caplog.set_level("INFO", "orderlake")
    assert insights.deduplicate_live_orders(spark, mixed).count() == 7  # both rows without a document stay
    assert "removed 5 rows" in caplog.text
    flagged = live.withColumn("archived", F.col("_id").endswith("1"))
    sinks.write_live_table(flagged, table_path(f"{mixed}/purge", "live_orders"))
    assert retention.purge_archived_orders(spark, f"{mixed}/purge").count() == 5
    assert "removed 1 rows" in caplog.text


def test_stock_lines_get_the_catalog_warehouse(spark, dims):
    inventory = spark.createDataFrame([(1, 5, 10, None), (1, 5, 10, None), (99, 5, 3, None), (4, 2, None, None)], schemas.INVENTORY)
    got = D.inventory_with_warehouse(inventory, dims["products"]).select("product_id", "warehouse_id", "stock_quantity", "product_warehouse_id")
    assert sorted(tuple(row) for row in got.collect()) == [(1, 5, 10, 1), (1, 5, 10, 1), (4, 2, None, 9)]  # product 99 is unknown


def test_status_is_matched_exactly(spark, live):
    assert {row["_id"] for row in D.filter_status(live, "Delivered").select("_id").collect()} == {"orders:0:1", "orders:0:4", "orders:0:5"}
    assert D.filter_status(live, "delivered").isEmpty()


def test_retained_orders_are_the_recent_undated_and_flagged_ones(spark, live, scratch):
    flagged = live.withColumn("archived", F.col("_id") == "orders:0:1")
    sinks.write_live_table(flagged, table_path(scratch, "live_orders"))
    kept = retention.retained_orders(spark, scratch, as_of="2024-03-10")
    assert {row["_id"] for row in kept.collect()} == {"orders:0:1", "orders:0:3", "orders:0:4", "orders:0:5", "orders:0:6"}


def test_dimension_keys_from_text(spark):
    frame = spark.createDataFrame([(" 12 ", "a"), ("9000000000\n", "b")], "key string, name string")
    assert [tuple(row) for row in D.normalize_keys(frame, ("key",)).collect()] == [(12, "a"), (9000000000, "b")]
    for bad in ("", "7.9", "x", None, "99999999999999999999"):
        with pytest.raises(Exception, match="is not an integer"):
            D.normalize_keys(spark.createDataFrame([(bad,)], "key string"), ("key",)).collect()


def test_late_records_by_hour(spark, records, scratch):
    records.write.parquet(table_path(scratch, "order_messages"))
    got = {row["hour"]: tuple(row)[1:] for row in insights.late_order_records(spark, scratch, dt.timedelta(hours=20)).collect()}
    assert got[dt.datetime(2024, 3, 10, 8)] == (2, 0, 56_700 + 3)
    assert got[dt.datetime(2024, 3, 9)] == (1, 1, 2 * 86_400 + 2)
