"""Jobs that follow the data through time, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import changes, running
from orderlake.operators.documents import decode_orders
from orderlake.plans import insights, movements, streams
from orderlake.session import table_path
from orderlake.sources.tables import read_named, read_table
from orderlake.streaming import live, resends
from tests.conftest import bag

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def time_of(text):
    """The time of an ISO text, or None as for every text that is not a date-time."""
    try:
        return dt.datetime.fromisoformat(text) if text and "T" in text else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def arrived(spark, folder):
    """Decoded records with their payload and arrival."""
    records = read_table(spark, table_path(folder, "order_messages"), schemas.STREAM_RECORD)
    return decode_orders(records, keep=("topic", "partition", "offset", "timestamp", "value")).collect()


@pytest.fixture(scope="module")
def orders(spark, folder):
    return read_named(spark, folder, "live_orders").collect()


# -- running figures ------------------------------------------------------------------------

@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_running_figures_do_not_depend_on_the_buckets(spark, width):
    draw = random.Random(3)
    rows = [(draw.choice("aab"), draw.randrange(-60, 60), draw.choice([None, 1, 2, 3])) for _ in range(300)]
    frame = spark.createDataFrame([*rows, (None, 1, 1), ("a", None, 1)], "key string, place bigint, value int")
    got = {}
    for name, kind, inclusive in (("sum", running.SUM, True), ("max", running.MAX, False), ("min", running.MIN, True)):
        got[name] = bag(running.with_running(frame, "out", kind, F.col("value"), ("key",), "place", width, inclusive).collect())

    def by_hand(aggregate, inclusive, empty):
        out = []
        for key, place, value in rows:
            before = [v for k, p, v in rows if k == key and v is not None and (p < place or inclusive and p == place)]
            out.append((key, place, value, aggregate(before) if before else empty))
        return bag(out)
    assert got == {"sum": by_hand(sum, True, 0), "max": by_hand(max, False, None), "min": by_hand(min, True, None)}


def test_median_of_a_key_with_most_rows(spark):
    draw = random.Random(4)
    rows = [("busy", draw.randrange(-10**10, 10**10)) for _ in range(5_001)] + [("even", 1), ("even", 4), ("same", 7), ("same", 7), ("one", -3), ("none", None)]
    got = dict(map(tuple, running.exact_median(spark.createDataFrame(rows, "key string, value bigint"), ("key",), "value").collect()))
    assert got == {key: median(v for k, v in rows if k == key) for key in ("busy", "even", "same", "one")}


def test_a_basket_of_very_many_products(spark, scratch):
    """One order holds 1,500 products; it is made up, as are two small ones."""
    baskets = [list(range(1500)), [3, 2, 2, None], [2, 3], None]
    rows = [(str(i), None if ids is None else [(None, None, p, 1, None) for p in ids]) for i, ids in enumerate(baskets)]
    line = "array<struct<order_item_id: bigint, order_id: bigint, product_id: bigint, quantity: int, price: decimal(18,2)>>"
    spark.createDataFrame(rows, f"_id string, order_items {line}").write.parquet(f"{scratch}/live_orders.parquet")
    pairs = insights.products_bought_together(spark, scratch, min_orders=1)
    assert pairs.count() == 1500 * 1499 // 2
    assert [tuple(row) for row in pairs.where("orders = 3").collect()] == [(2, 3, 3, 3 * 3 / 9)]


# -- batch jobs -----------------------------------------------------------------------------

def test_lag_of_each_partition(spark, folder, arrived):
    lags = defaultdict(list)
    for row in arrived:
        if row.order and (ordered := time_of(row.order.order_time)):
            lags[row.topic, row.partition].append((row.timestamp - ordered) / dt.timedelta(microseconds=1) / 1e6)
    assert bag(movements.ingest_lag_by_partition(spark, folder).collect()) == bag((*key, len(v), max(v), median(v)) for key, v in lags.items())


def test_estimated_customers_are_near_the_true_ones(spark, folder, orders):
    on = defaultdict(set)
    for row in orders:
        if row.order and row.order.user_id not in (None, schemas.GUEST_USER) and (ordered := time_of(row.order.order_time)):
            on[ordered.date()].add(row.order.user_id)
    got = {row.day: row for row in movements.active_customers(spark, folder).collect()}
    first, last = min(on), max(on)
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day, row in got.items():
        for length in (1, 7, 28):
            true = len(set().union(*(on[day - dt.timedelta(days=i)] for i in range(length))))
            assert abs(row[f"customers_{length}"] - true) <= 0.05 * true


def test_customer_estimates_of_large_days(spark):
    days = spark.range(200_000).select(F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 3).cast("int")).alias("day"), F.floor(F.col("id") / 2).alias("user_id"))
    sketches = days.groupBy("day").agg(F.hll_sketch_agg("user_id", movements.SKETCH_BITS).alias("customers"))
    rows = movements.customers_until(sketches, (1, 3)).orderBy("day").collect()
    assert len(rows) == 3 and abs(rows[2].customers_3 - 100_000) < 5_000 and all(abs(row.customers_1 - 66_667) < 3_334 for row in rows)
    assert movements.customers_until(sketches.limit(0), (1,)).collect() == []


def test_delay_quantiles_keep_their_error(spark, folder, orders):
    delays = defaultdict(list)
    for row in orders:
        d = row.delivery
        if d and d.courier_id is not None and d.status == "Delivered" and (expected := time_of(d.expected_time)) and (actual := time_of(d.actual_time)):
            delays[d.courier_id, actual.date().replace(day=1)].append((actual - expected) / dt.timedelta(minutes=1))
    got = {(row.courier_id, row.month): row for row in movements.delivery_delay_quantiles(spark, folder).collect()}
    assert {key: row.deliveries for key, row in got.items()} == {key: len(v) for key, v in delays.items()}
    for key, row in got.items():
        own = delays[key]
        assert min(own) <= row.p50 <= row.p90 <= row.p99 <= max(own)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(x < value for x in own) / len(own) <= q + 0.01 and sum(x <= value for x in own) / len(own) >= q - 0.01


def test_a_table_differs_from_itself_nowhere_and_swapping_swaps(spark, folder):
    old = read_named(spark, folder, "live_orders")
    assert changes.table_changes(old, old).isEmpty()
    empty = F.col("_id").substr(-1, 1).isin("0", "5")
    new = old.where("_id NOT LIKE '%1'").withColumn("order_items", F.when(empty, F.array().cast(schemas.ORDER_ITEMS)).otherwise(F.col("order_items")))
    forth, back = ({tuple(map(str, row)) for row in changes.table_changes(*pair).collect()} for pair in ((old, new), (new, old)))
    gone = {row._id for row in old.collect() if row._id.endswith("1")}
    emptied = {row._id for row in old.collect() if row._id[-1] in "05" and row.order_items != []}
    assert forth == {(i, "removed", "[]") for i in gone} | {(i, "changed", "['order_items']") for i in emptied}
    assert back == {(i, "added" if change == "removed" else change, names) for i, change, names in forth}


def test_totals_from_changes_equal_totals_counted_anew(spark, folder):
    old = read_named(spark, folder, "live_orders")
    some = old.where("batch_id % 3 = 0").withColumn("archived", F.col("batch_id") % 2 == 0)
    upsert = some.unionByName(some.limit(5).withColumn("_id", F.concat("_id", F.lit("-new"))))
    after = old.join(upsert.select("_id"), "_id", "left_anti").unionByName(upsert)
    refreshed = changes.refreshed_totals(changes.daily_totals(old), old, upsert)
    assert bag(refreshed.collect()) == bag(changes.daily_totals(after).collect())
    assert bag(changes.refreshed_totals(refreshed, after, upsert).collect()) == bag(refreshed.collect())


# -- streams --------------------------------------------------------------------------------

def test_resent_records(spark, folder, arrived):
    sent = defaultdict(list)
    for row in arrived:
        if row.value is not None and row._corrupt_record is None:
            sent[bytes(row.value)].append((row.timestamp, row.topic, row.partition, row.offset))
    expected = []
    for same in sent.values():
        for record in same:
            first = min(other for other in same if record[0] - other[0] <= dt.timedelta(hours=24))
            if first < record:
                expected.append((":".join(map(str, record[1:])), ":".join(map(str, first[1:])), (record[0] - first[0]) // dt.timedelta(seconds=1)))
    assert bag(streams.resent_order_records(spark, folder).collect()) == bag(expected) and expected


def sessions_by_hand(arrived, gap):
    orders = defaultdict(list)
    for row in arrived:
        if row.order and row.order.user_id not in (None, schemas.GUEST_USER) and (ordered := time_of(row.order.order_time)):
            orders[row.order.user_id].append((ordered, row.order.total_amount or Decimal(0)))
    out = []
    for user, own in orders.items():
        own.sort()
        session = []
        for order in own:
            if session and order[0] - session[-1][0] > gap:
                out.append((user, session[0][0], session[-1][0], len(session), sum(x for _, x in session)))
                session = []
            session.append(order)
        out.append((user, session[0][0], session[-1][0], len(session), sum(x for _, x in session)))
    return out


@pytest.mark.parametrize("hours", [1, 200])
def test_customer_sessions(spark, folder, arrived, hours):
    got = streams.customer_sessions_stream(spark, folder, f"{hours} hours").select("user_id", "session_start", "session_end", "orders", "revenue")
    assert bag(got.collect()) == bag(sessions_by_hand(arrived, dt.timedelta(hours=hours)))


def test_a_pause_as_long_as_the_gap_keeps_a_session_open(spark):
    """Orders made up for the test: exactly one hour, and one hour and a microsecond apart."""
    rows = [(5, "2026-03-01T10:00:00"), (5, "2026-03-01T11:00:00"), (5, "2026-03-01T12:00:00.000001")]
    docs = spark.createDataFrame(rows, "user_id bigint, order_time string").select(F.struct("user_id", "order_time", F.lit(1).cast("decimal(18,2)").alias("total_amount")).alias("order"))
    assert sorted(row.orders for row in live.sessions_metric().state(docs).collect()) == [1, 2]


def revenue_by_hand(arrived):
    days = defaultdict(lambda: [0, Decimal(0)])
    for row in {bytes(row.value): row for row in arrived if row.value is not None and row._corrupt_record is None}.values():
        ordered = time_of(row.order and row.order.order_time)
        day = days[ordered and ordered.date()]
        day[0] += 1
        day[1] += (row.order and row.order.total_amount) or 0
    return [(day, *figures) for day, figures in days.items()]


def overdue_by_hand(arrived):
    now = max(row.timestamp for row in arrived)
    pending = {bytes(row.value): row for row in arrived if row.delivery and row.delivery.status == "Pending" and time_of(row.delivery.expected_time)}
    return [(row.order and row.order.order_id, row.order and row.order.user_id, row.delivery.courier_id, time_of(row.delivery.expected_time))
            for row in pending.values() if time_of(row.delivery.expected_time) < now]


def test_daily_revenue_and_overdue_orders(spark, folder, arrived):
    assert bag(streams.daily_revenue_stream(spark, folder).collect()) == bag(revenue_by_hand(arrived))
    assert bag(streams.overdue_orders_stream(spark, folder).collect()) == bag(overdue_by_hand(arrived))


def test_state_survives_a_restart_and_late_records_count(spark, data_root, scratch):
    """The later half of the records arrives first."""
    records = read_table(spark, table_path(f"{data_root}/sf0.001", "order_messages"), schemas.STREAM_RECORD)
    half = records.approxQuantile("offset", [0.5], 0)[0]
    source = f"{scratch}/landing"

    def drain():
        for name in ("sessions", "daily_revenue", "overdue"):
            query = live.start_live_metric(spark, name, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", source=source, trigger={"availableNow": True})
            query.awaitTermination()
        resends.start_payload_log(spark, f"{scratch}/payloads", f"{scratch}/payloads-checkpoint", source=source, trigger={"availableNow": True}).awaitTermination()
    for part, here in (("later", F.col("offset") > half), ("earlier", F.col("offset") <= half)):
        records.where(here).write.parquet(f"{source}/{part}")
        drain()
    arrived = decode_orders(records, keep=("timestamp", "value")).collect()
    sessions = live.read_latest(spark, f"{scratch}/sessions").select("user_id", "session_start", "session_end", "orders", "revenue")
    assert bag(sessions.collect()) == bag(sessions_by_hand(arrived, dt.timedelta(hours=1)))
    assert bag(live.read_latest(spark, f"{scratch}/daily_revenue").collect()) == bag(revenue_by_hand(arrived))
    assert bag(live.read_latest(spark, f"{scratch}/overdue").collect()) == bag(overdue_by_hand(arrived))
    found = resends.resent_records(resends.read_payload_log(spark, f"{scratch}/payloads"), dt.timedelta(hours=24))
    assert bag(found.collect()) == bag(streams.resent_order_records(spark, f"{data_root}/sf0.001").collect())
    assert Counter(row.payload for row in resends.read_payload_log(spark, f"{scratch}/payloads").collect()).most_common(1)[0][1] > 1
