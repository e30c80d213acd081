"""Streams equal their batch counterparts across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import metrics as M
from orderlake.operators.documents import decode_orders
from orderlake.session import table_path
from orderlake.sources.sinks import read_live_table
from orderlake.sources.tables import read_named, read_table
from orderlake.streaming import ingest, live
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _records(spark, folder):
    return read_table(spark, table_path(folder, "order_messages"), schemas.STREAM_RECORD)


def _arrive(records, landing, part, condition):
    records.filter(condition).write.mode("overwrite").parquet(f"{landing}/{part}")


def test_ingest_resumes_without_loss_or_repeats(spark, folder, scratch):
    records = _records(spark, folder)
    split = F.col("offset") % 2 == 0
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/live", f"{scratch}/ck"
    _arrive(records, landing, "part-1", split)
    ingest.drain_ingest(spark, table, checkpoint, source=landing)
    first = read_live_table(spark, table)
    first_max = first.agg(F.max("batch_id")).first()[0]
    _arrive(records, landing, "part-2", ~split)
    ingest.drain_ingest(spark, table, checkpoint, source=landing)
    after = read_live_table(spark, table)
    assert after.count() == records.count()
    assert after.select("_id").distinct().count() == records.count()
    later = after.join(first.select("_id"), "_id", "left_anti")
    assert later.agg(F.min("batch_id")).first()[0] > first_max
    expected = decode_orders(records)
    assert same_rows(after.select("_id", *schemas.DOCUMENT_COLUMNS, "_corrupt_record"), expected)
    assert after.filter(F.col("order_date").isNotNull() | F.col("archived").isNotNull()).isEmpty()


def test_replayed_batch_overwrites_its_folder(spark, records, scratch):
    write = ingest.batch_writer(f"{scratch}/live")
    write(records, 3)
    write(records, 3)
    assert read_live_table(spark, f"{scratch}/live").count() == records.count()


@pytest.mark.parametrize("metric", ["units", "couriers", "totals"])
def test_metric_state_survives_restart(spark, folder, scratch, metric):
    records = _records(spark, folder)
    split = F.col("partition") < 4
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    dims = {"products": read_named(spark, folder, "products"),
            "couriers": read_named(spark, folder, "couriers")}
    for part, condition in (("part-1", split), ("part-2", ~split)):
        _arrive(records, landing, part, condition)
        query = live.start_live_metric(spark, metric, sink, checkpoint, dims=dims, source=landing,
                                       every="1 second")
        query.processAllAvailable()
        query.stop()
    docs = decode_orders(records)
    expected = {"units": M.units_by_product(docs, dims["products"]),
                "couriers": M.orders_by_courier(docs, dims["couriers"]),
                "totals": M.live_totals(docs)}[metric]
    got = live.read_latest(spark, sink)
    assert same_rows(got.select(*expected.columns), expected)


def _record_rows(times: list[str], start: int) -> list[tuple]:
    # Made-up documents: only an order time and a delivery status.
    import datetime as dt
    import json
    return [("orders", 0, start + i, dt.datetime(2024, 3, 1, 23, 0),
             json.dumps({"order": {"order_id": start + i, "order_time": t},
                         "delivery": {"status": "Delivered"}}).encode())
            for i, t in enumerate(times)]


def test_bounded_timeline_drops_late_records_and_emits_closed_hours(spark, scratch):
    import datetime as dt
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    arrivals = [["2024-03-01T10:05:00", "2024-03-01T11:10:00", "2024-03-01T12:20:00"],
                ["2024-03-01T08:00:00", "2024-03-01T14:30:00"]]
    for n, times in enumerate(arrivals):
        rows = _record_rows(times, start=10 * n)
        spark.createDataFrame(rows, schemas.STREAM_RECORD).write.parquet(f"{landing}/part-{n}")
        query = live.start_bounded_timeline(spark, sink, checkpoint, lateness="1 hour",
                                            source=landing, trigger={"availableNow": True})
        query.awaitTermination()
    got = spark.read.option("recursiveFileLookup", "true").parquet(sink).collect()
    hours = sorted((r["hour"], r["orders"]) for r in got)
    assert hours == [(dt.datetime(2024, 3, 1, h), 1) for h in (10, 11, 12)]


def test_metric_over_many_micro_batches_equals_batch(spark, folder, scratch):
    records = _records(spark, folder)
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    records.repartition(6).write.parquet(landing)
    products = read_named(spark, folder, "products")
    query = live.start_live_metric(spark, live.top_products_metric(10), sink, checkpoint,
                                   dims={"products": products}, source=landing,
                                   options={"maxFilesPerTrigger": "1"}, every="1 second")
    query.processAllAvailable()
    batches = len(query.recentProgress)
    query.stop()
    assert batches >= 6
    expected = M.top_products(decode_orders(records), products)
    assert live.read_latest(spark, sink).orderBy("rank").collect() == expected.collect()


def test_live_dashboard_equals_batch_report(spark, folder, scratch):
    from orderlake.plans.dashboard import order_report, stack_report
    from orderlake.plans.streams import live_dashboard_stream
    got = live_dashboard_stream(spark, folder)
    docs = decode_orders(_records(spark, folder))
    tables = {name: read_named(spark, folder, name)
              for name in ("products", "warehouses", "couriers", "archive_summary")}
    expected = stack_report(order_report({"live_orders": docs, **tables}, include_flagged=True))
    assert same_rows(got, expected)


def test_stream_jobs_leave_the_session_settings_alone(spark, folder):
    from orderlake.plans.streams import live_totals_stream
    before = spark.conf.get("spark.sql.shuffle.partitions")
    live_totals_stream(spark, folder).collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _totals(spark, sink):
    row = live.read_latest(spark, sink).first()
    return row["total_orders"]


def test_kpis_count_archived_orders_once_across_restarts(spark, records, scratch):
    landing, sink, checkpoint, summary = (f"{scratch}/{name}" for name in ("landing", "out", "ck", "summary"))

    def archive(run_id, orders):  # made-up archive runs
        spark.createDataFrame([(run_id, orders, None, None, None, None, None)], schemas.ARCHIVE_SUMMARY) \
            .write.mode("append").parquet(summary)

    def dims():
        return {"archive_summary": read_table(spark, summary, schemas.ARCHIVE_SUMMARY)}

    def refresh(part):
        records.withColumn("offset", F.col("offset") + 100 * part).write.parquet(f"{landing}/part-{part}")
        query = live.start_live_metric(spark, "kpis", sink, checkpoint, dims=dims, source=landing, every="1 second")
        query.processAllAvailable()
        query.stop()
        return _totals(spark, sink)
    archive("before the stream", 1000)
    first = refresh(1)
    assert first == 1000 + records.count()
    archive("of orders that the stream has counted", 4)
    assert refresh(2) == first + records.count()


def test_refresh_reads_dimensions_anew_and_keeps_few_folders(spark, records, scratch):
    import os
    names = {"now": "Ann"}

    def dims():
        return {"couriers": spark.createDataFrame([(1, names["now"], None, None)], schemas.COURIERS)}
    write = live.refresh_writer(live.METRICS["couriers"], dims, f"{scratch}/out")
    state = M.courier_counts(decode_orders(records))
    for batch in range(live.KEPT_REFRESHES + 2):
        names["now"] = f"Ann {batch}"
        write(state, batch)
    assert live.read_latest(spark, f"{scratch}/out").first()["name"] == names["now"]
    assert len(os.listdir(f"{scratch}/out")) == live.KEPT_REFRESHES
