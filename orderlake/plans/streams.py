"""Streaming jobs over a table folder.

Each job reads the folder's ``order_messages`` table as a stream from the
earliest record, runs until everything available is processed, stops, and
returns its result table read back.  Output and checkpoints go under a
fresh folder of the shared working root.  In production the same calls run
against Kafka (``fmt="kafka"``) and are left running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.dashboard import stack_report, stack_report_sql
from orderlake.plans.reports import iso_ts_sql
from orderlake.session import pin_utc, table_path, work_dir
from orderlake.sources.sinks import read_live_table
from orderlake.sources.tables import read_named
from orderlake.streaming import ingest, live, resends


def _source(data_dir: str) -> str:
    return table_path(data_dir, "order_messages")


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a new live table; the table after draining."""
    pin_utc(spark)
    folder = work_dir(spark, "ingest")
    ingest.drain_ingest(spark, f"{folder}/live_orders", f"{folder}/checkpoint",
                        source=_source(data_dir))
    return read_live_table(spark, f"{folder}/live_orders")


#: Refresh interval of the drained jobs; the dashboard itself refreshes
#: every ``live.DEFAULT_REFRESH``.
JOB_REFRESH = "1 second"


def run_metric(spark: SparkSession, data_dir: str, metric: str | live.LiveMetric,
               dims: tuple[str, ...] = (), every: str = JOB_REFRESH) -> DataFrame:
    """Keep one live metric over the topic, refreshed on a fixed trigger,
    until everything available is processed; the last refresh read back."""
    pin_utc(spark)
    folder = work_dir(spark, "live-metric")
    tables = {name: read_named(spark, data_dir, name) for name in dims}
    query = live.start_live_metric(spark, metric, f"{folder}/result", f"{folder}/checkpoint",
                                   dims=tables, source=_source(data_dir), every=every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return live.read_latest(spark, f"{folder}/result")


def live_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count, revenue, delivered and pending."""
    return run_metric(spark, data_dir, "totals")


def live_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running headline figures: stream totals plus archived summaries."""
    return run_metric(spark, data_dir, "kpis", ("archive_summary",))


def payment_breakdown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running orders per payment type with shares."""
    return run_metric(spark, data_dir, "payment")


def units_by_product_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units per product name."""
    return run_metric(spark, data_dir, "units", ("products",))


def top_products_stream(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Running ten best-selling product names."""
    return run_metric(spark, data_dir, live.top_products_metric(k), ("products",))


def orders_by_courier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running orders per known courier."""
    return run_metric(spark, data_dir, "couriers", ("couriers",))


def lines_by_warehouse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order lines per warehouse location."""
    return run_metric(spark, data_dir, "warehouse_lines", ("products", "warehouses"))


def live_delivery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running orders per hour of order time and status, late orders included."""
    return run_metric(spark, data_dir, "timeline")


def customer_sessions_stream(spark: SparkSession, data_dir: str, gap: str = "1 hour") -> DataFrame:
    """Each customer's orders in quick succession, kept current as records arrive."""
    return run_metric(spark, data_dir, live.sessions_metric(gap))


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running orders and revenue of each day; a resent order counts once."""
    return run_metric(spark, data_dir, "daily_revenue")


def overdue_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending orders whose expected delivery time has passed."""
    return run_metric(spark, data_dir, "overdue")


def resent_order_records(spark: SparkSession, data_dir: str, horizon: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each record that repeats an earlier one's payload within ``horizon``, with the first such record."""
    pin_utc(spark)
    folder = work_dir(spark, "resends")
    query = resends.start_payload_log(spark, f"{folder}/payloads", f"{folder}/checkpoint", source=_source(data_dir), trigger={"availableNow": True})
    query.awaitTermination()
    return resends.resent_records(resends.read_payload_log(spark, f"{folder}/payloads"), horizon)


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure kept current on the topic by two streams (order
    grain and line grain); after draining, the figures stacked as one long
    table like the batch report."""
    pin_utc(spark)
    folder = work_dir(spark, "live-dashboard")
    dims = {name: read_named(spark, data_dir, name)
            for name in ("products", "warehouses", "couriers", "archive_summary")}
    orders_q, lines_q = live.start_live_dashboard(spark, f"{folder}/figures",
                                                  f"{folder}/checkpoint", dims,
                                                  source=_source(data_dir), every=JOB_REFRESH)
    try:
        orders_q.processAllAvailable()
        lines_q.processAllAvailable()
    finally:
        orders_q.stop()
        lines_q.stop()
    figures = {name: live.read_latest(spark, f"{folder}/figures/{name}") for name in live.DASHBOARD_FIGURES}
    figures["timeline"] = figures["timeline"].orderBy("hour", "status")
    return stack_report(figures)


def live_delivery_timeline_bounded_lateness(spark: SparkSession, data_dir: str,
                                            lateness: str = "2 hours") -> DataFrame:
    """Hourly orders by status that drops records later than ``lateness``
    and emits hours once closed; the closed hours written so far."""
    pin_utc(spark)
    folder = work_dir(spark, "bounded-timeline")
    query = live.start_bounded_timeline(spark, f"{folder}/result", f"{folder}/checkpoint",
                                        lateness, source=_source(data_dir),
                                        trigger={"processingTime": JOB_REFRESH})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/result")


# -- DuckDB statements of the streams' results after the topic is drained ---------
#
# A record is a document when its payload is UTF-8 text holding one JSON
# object; a field counts only when its JSON type fits the declared type.

_INT = "('UBIGINT','BIGINT')"
_NUM = "('UBIGINT','BIGINT','DOUBLE','HUGEINT')"

_STREAM_DOCS_SQL = f"""
WITH t AS (SELECT try(decode(value)) AS txt FROM order_messages),
j AS (SELECT CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                  THEN txt::JSON END AS doc FROM t)
SELECT doc,
  CASE WHEN json_type(doc, '$.order.total_amount') IN {_NUM}
       THEN round(CAST(json_extract_string(doc, '$.order.total_amount') AS DECIMAL(38,6)), 2) END AS amount,
  CASE WHEN json_type(doc, '$.delivery.status') = 'VARCHAR'
       THEN json_extract_string(doc, '$.delivery.status') END AS status,
  CASE WHEN json_type(doc, '$.order.payment_type') = 'VARCHAR'
       THEN json_extract_string(doc, '$.order.payment_type') END AS payment_type,
  CASE WHEN json_type(doc, '$.delivery.courier_id') IN {_INT}
       THEN CAST(json_extract_string(doc, '$.delivery.courier_id') AS BIGINT) END AS courier_id,
  CASE WHEN json_type(doc, '$.order.order_time') = 'VARCHAR'
       THEN json_extract_string(doc, '$.order.order_time') END AS order_time,
  CASE WHEN json_type(doc, '$.order_items') = 'ARRAY'
       THEN json_extract(doc, '$.order_items[*]') END AS items
FROM j
"""

_STREAM_LINES_SQL = f"""
SELECT CAST(json_extract_string(item, '$.product_id') AS BIGINT) AS product_id,
       CASE WHEN json_type(item, '$.quantity') IN {_INT}
            AND CAST(json_extract_string(item, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(item, '$.quantity') AS INTEGER) END AS quantity
FROM (SELECT unnest(items) AS item FROM ({_STREAM_DOCS_SQL}) d WHERE items IS NOT NULL) l
WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.product_id') IN {_INT}
"""

_STREAM_TOTALS_SQL = f"""
SELECT count(*) AS n, coalesce(sum(amount), 0) AS v,
       count(*) FILTER (WHERE status = 'Delivered') AS d,
       count(*) FILTER (WHERE status = 'Pending') AS p
FROM ({_STREAM_DOCS_SQL}) s
"""

LIVE_TOTALS_STREAM_SQL = f"""
SELECT n::BIGINT AS orders, v::DECIMAL(38,2) AS revenue, d::BIGINT AS delivered, p::BIGINT AS pending
FROM ({_STREAM_TOTALS_SQL}) t
"""

LIVE_KPIS_STREAM_SQL = f"""
WITH l AS ({_STREAM_TOTALS_SQL}),
a AS (SELECT coalesce(sum(total_orders), 0) AS n, coalesce(sum(total_value), 0) AS v FROM archive_summary)
SELECT (l.n + a.n)::BIGINT AS total_orders, (l.v + a.v)::DECIMAL(38,2) AS total_revenue,
       CASE WHEN l.n + a.n = 0 THEN 0.0 ELSE (l.v + a.v)::DOUBLE / (l.n + a.n) END AS avg_order_value,
       l.d::BIGINT AS delivered, l.p::BIGINT AS pending
FROM l, a
"""

PAYMENT_BREAKDOWN_STREAM_SQL = f"""
WITH c AS (SELECT payment_type, count(*) AS orders FROM ({_STREAM_DOCS_SQL}) s
           WHERE payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, orders::BIGINT AS orders, orders::DOUBLE / sum(orders) OVER () AS share FROM c
"""

ORDERS_BY_COURIER_STREAM_SQL = f"""
WITH c AS (SELECT courier_id, count(*) AS orders FROM ({_STREAM_DOCS_SQL}) s
           WHERE courier_id IS NOT NULL GROUP BY 1)
SELECT c.courier_id, k.name, c.orders::BIGINT AS orders
FROM c JOIN couriers k ON c.courier_id = k.courier_id
"""

UNITS_BY_PRODUCT_STREAM_SQL = f"""
SELECT p.name, coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM ({_STREAM_LINES_SQL}) l JOIN products p ON l.product_id = p.product_id
WHERE p.name IS NOT NULL GROUP BY p.name
"""

TOP_PRODUCTS_STREAM_SQL = f"""
WITH u AS ({UNITS_BY_PRODUCT_STREAM_SQL})
SELECT row_number() OVER (ORDER BY units DESC, name)::INTEGER AS rank, name, units
FROM u ORDER BY units DESC, name LIMIT 10
"""

LINES_BY_WAREHOUSE_STREAM_SQL = f"""
SELECT w.location, count(*)::BIGINT AS lines
FROM ({_STREAM_LINES_SQL}) l JOIN products p ON l.product_id = p.product_id
     JOIN warehouses w ON p.warehouse_id = w.warehouse_id
WHERE w.location IS NOT NULL GROUP BY w.location
"""

LIVE_DELIVERY_TIMELINE_SQL = f"""
WITH t AS (SELECT date_trunc('hour', {iso_ts_sql('order_time')}) AS hour, status
           FROM ({_STREAM_DOCS_SQL}) s)
SELECT hour, status, count(*)::BIGINT AS orders FROM t
WHERE hour IS NOT NULL AND status IS NOT NULL GROUP BY hour, status
"""

#: The live dashboard after draining: the same stacked figures over every
#: record.
LIVE_DASHBOARD_STREAM_SQL = stack_report_sql(
    LIVE_KPIS_STREAM_SQL, PAYMENT_BREAKDOWN_STREAM_SQL, TOP_PRODUCTS_STREAM_SQL,
    LIVE_DELIVERY_TIMELINE_SQL, ORDERS_BY_COURIER_STREAM_SQL, LINES_BY_WAREHOUSE_STREAM_SQL)
