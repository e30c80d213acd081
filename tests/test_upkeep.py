"""Upkeep jobs on the order tables, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.documents import decode_orders
from orderlake.plans import insights, upkeep
from orderlake.session import table_path
from orderlake.sources import sinks
from orderlake.sources.tables import read_live_table, read_named, read_table
from tests.conftest import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def is_time(text):
    for pattern in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f"):
        try:
            return len(text or "") >= 19 and bool(dt.datetime.strptime(text, pattern))
        except ValueError:
            pass
    return False


def breaches(row):
    """The rules that a row breaks, one after the other."""
    order, lines, delivery = row.order, row.order_items or [], row.delivery
    if order is None:
        return ["unreadable"]
    out = [] if is_time(order.order_time) else ["order_time"]
    if order.payment_type not in ("Credit Card", "Wallet", "Cash"):
        out.append("payment_type")
    if delivery is None or delivery.status not in ("Pending", "Shipped", "Delivered"):
        out.append("status")
    if order.quantity != len(lines):
        out.append("line_count")
    cited = [line and line.order_id for line in lines] + ([delivery.order_id] if delivery else [])
    if order.order_id is None or any(key != order.order_id for key in cited):
        out.append("order_id")
    known = order.discount is not None and all(line and line.price is not None and line.quantity is not None for line in lines)
    if order.total_amount is None or known and abs(
            order.total_amount - sum((line.price * line.quantity for line in lines), Decimal(0)) * (1 - order.discount)) > Decimal("0.01"):
        out.append("total_amount")
    return out


def test_broken_rules_are_those_of_a_plain_check(spark, folder, scratch):
    orders = read_named(spark, folder, "live_orders")
    rows = orders.collect()
    found = upkeep.quarantine_orders(orders, f"{scratch}/out")
    assert Counter((r._id, r.rule) for r in found.collect()) == Counter((r._id, rule) for r in rows for rule in breaches(r))
    bad = {r._id for r in rows if breaches(r)}
    sound, quarantined = read_live_table(spark, f"{scratch}/out/live_orders"), spark.read.parquet(f"{scratch}/out/quarantine")
    assert {r._id for r in quarantined.select("_id").collect()} == bad
    assert same_rows(sound.unionByName(quarantined.drop("broken_rules")), orders)


def test_each_rule_alone(spark, scratch):
    """Made-up orders that each break one rule."""
    def row(name, items=((1, 7, 5, 2, Decimal("5.00")),), delivery=(1, 7, "Pending", None, None, None), **order):
        fields = {"order_id": 7, "user_id": 1, "order_time": "2026-01-02T03:04:05", "total_amount": Decimal("9.00"), "discount": Decimal("0.10"),
                  "quantity": 1, "payment_type": "Cash"} | order
        return (name, tuple(fields.values()), items and list(items), delivery, None, None, None, 1)
    rows = [
        row("sound"), row("near", total_amount=Decimal("9.01")), row("no discount", discount=None, total_amount=Decimal("1.00")),
        row("order_time", order_time="2026-02-30T00:00:00"), row("payment_type", payment_type="cash"), row("line_count", quantity=None),
        row("status", delivery=None), row("order_id", delivery=(1, None, "Pending", None, None, None)), row("total_amount", total_amount=Decimal("9.02")),
        row("no lines", items=None, quantity=0, total_amount=Decimal("0.00")), ("unreadable", None, None, None, None, None, "{", 1)]
    found = upkeep.quarantine_orders(spark.createDataFrame(rows, schemas.LIVE_ORDERS), f"{scratch}/out")
    rules = ("order_time", "payment_type", "line_count", "status", "order_id", "total_amount", "unreadable")
    assert sorted((r._id, r.rule) for r in found.collect()) == sorted((rule, rule) for rule in rules)


def test_lost_orders_come_back_once(spark, folder, scratch):
    records = read_table(spark, table_path(folder, "order_messages"), schemas.STREAM_RECORD)
    stored = (decode_orders(records, keep=("offset",)).dropDuplicates(["_id"]).withColumn("order_date", F.lit(dt.date(2026, 6, 1)))
              .withColumn("archived", F.lit(False)).withColumn("batch_id", F.lit(4).cast("bigint")))
    stored.write.parquet(f"{scratch}/stored")
    stored, third = spark.read.parquet(f"{scratch}/stored"), F.col("offset") % 3
    sinks.write_archive(stored.where(third == 0), f"{scratch}/archive")
    sinks.write_live_table(stored.where(third == 1), f"{scratch}/live")
    added = upkeep.recover_orders(records, f"{scratch}/live", f"{scratch}/archive", f"{scratch}/new")
    new = read_live_table(spark, f"{scratch}/new")
    assert added == stored.where(third == 2).count()
    assert same_rows(new.where("batch_id = 4"), read_live_table(spark, f"{scratch}/live"))
    document = ["_id", *schemas.DOCUMENT_COLUMNS, "_corrupt_record"]
    assert same_rows(new.where("batch_id = 5").select(document), stored.where(third == 2).select(document))
    assert new.where("batch_id = 5 AND (order_date IS NOT NULL OR archived IS NOT NULL)").isEmpty()
    assert upkeep.recover_orders(records, f"{scratch}/new", f"{scratch}/archive", f"{scratch}/again") == 0


def test_erased_customers_leave_their_orders(spark, folder, scratch):
    orders, users = read_named(spark, folder, "live_orders"), read_named(spark, folder, "users")
    sinks.write_live_table(orders.where("archived IS NOT TRUE"), f"{scratch}/live")
    sinks.write_archive(orders.where("archived"), f"{scratch}/archive")
    erased = users.where("user_id % 3 = 0").select("user_id")
    gone = {r.user_id for r in erased.collect()}
    old = upkeep.CustomerTables(table_path(folder, "users"), f"{scratch}/live", f"{scratch}/archive")
    spark.range(1).write.parquet(f"{scratch}/erased/users")  # what a failed attempt leaves
    new = upkeep.erase_from_tables(spark, erased.unionByName(erased), old, f"{scratch}/erased")
    assert new.users == f"{scratch}/erased-2/users"
    assert same_rows(spark.read.parquet(new.users), users.where("user_id % 3 <> 0"))
    for before, after in ((read_live_table(spark, old.live), read_live_table(spark, new.live)),
                          (sinks.read_archive(spark, old.archive), sinks.read_archive(spark, new.archive))):
        was, now = ({r._id: r.asDict(True) for r in table.collect()} for table in (before, after))
        assert len(now) == after.count()
        for row in was.values():
            if row["order"] and row["order"]["user_id"] in gone:
                row["order"]["user_id"] = None
        assert now == was


def test_archive_files_are_merged(spark, folder, scratch):
    orders = read_named(spark, folder, "live_orders")
    orders = orders.unionByName(orders.limit(5))  # repeated rows stay repeated
    orders.repartition(6).write.partitionBy("order_date").parquet(f"{scratch}/archive")
    merged = upkeep.compact_archive(spark, f"{scratch}/archive", f"{scratch}/merged")
    assert merged == f"{scratch}/merged"
    assert same_rows(sinks.read_archive(spark, merged), sinks.read_archive(spark, f"{scratch}/archive"))
    contents = upkeep.archive_contents(spark, merged).collect()
    assert {r.files for r in contents} == {1}
    assert {r.order_date: r.orders for r in contents} == Counter(r.order_date for r in orders.select("order_date").collect())
    assert upkeep.compact_archive(spark, merged, f"{scratch}/again") == merged
    assert upkeep.compact_archive(spark, f"{scratch}/none", f"{scratch}/again") == f"{scratch}/none"


def test_large_dates_keep_several_files(spark, data_root, scratch):
    orders = read_named(spark, f"{data_root}/sf0.01", "live_orders").withColumn("order_date", F.lit(None).cast("date"))
    orders.repartition(30).write.partitionBy("order_date").parquet(f"{scratch}/archive")
    limit = 60_000
    merged = upkeep.compact_archive(spark, f"{scratch}/archive", f"{scratch}/merged", limit)
    sizes = [r.length for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(merged).select("length").collect()]
    assert 1 < len(sizes) < 30 and max(sizes) <= limit
    assert same_rows(sinks.read_archive(spark, merged), orders)


def units_by_day(orders):
    """Units of each product and day."""
    units = Counter()
    for row in orders:
        if row.order and is_time(row.order.order_time):
            for line in row.order_items or []:
                units[line.product_id, dt.date.fromisoformat(row.order.order_time[:10])] += line.quantity or 0
    return units


def test_forecast_beats_last_weeks_mean(spark, data_root):
    """On days that the forecast has not seen."""
    folder = f"{data_root}/sf0.01"
    rows = insights.forecast_product_demand(spark, folder).collect()
    units = units_by_day(read_named(spark, folder, "live_orders").collect())
    start = dt.date(2026, 6, 28)
    week = [start - dt.timedelta(back) for back in range(1, 8)]
    error = sum((r.units - units[r.product_id, r.day]) ** 2 for r in rows)
    flat = sum((sum(units[r.product_id, day] for day in week) / 7 - units[r.product_id, r.day]) ** 2 for r in rows)
    assert error < 0.95 * flat
    assert len(rows) == 3 * read_named(spark, folder, "products").count()


def test_forecast_without_sales_is_zero(spark, folder):
    rows = insights.forecast_product_demand(spark, folder, as_of="2000-01-01", days=2).collect()
    assert {r.units for r in rows} == {0.0}
    assert len(rows) == 2 * read_named(spark, folder, "products").count()
    assert all(r.units >= 0 for r in insights.forecast_product_demand(spark, folder).collect())
