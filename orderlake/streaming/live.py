"""Live dashboard metrics kept current on the order stream.

Every metric is split the way ``orderlake.operators.metrics`` splits it:
the stream keeps the per-id pre-aggregate as its state (one row per payment
type, product, courier or hour and status, or one global row), and each
refresh joins that small state to its dimension and finishes the figure
(names, shares, top k, archive totals) inside ``foreachBatch``.  The state is
bounded by the number of ids, not by the number of records; the dimension
join runs once per refresh on the aggregate, not once per record.

Records are decoded as ingest decodes them; undecodable payloads still count
as orders and resent payloads count again.  Without a lateness bound no
record is dropped as late, so the hourly timeline's state grows by one row
per hour and status.  With a lateness bound the timeline is windowed by
event time with a watermark and emits only closed hours (append mode).

Each refresh writes the whole result to a new folder under the sink, and
:func:`read_latest` reads the newest complete one, so a reader never meets a
half-written table.  The checkpoint holds offsets and state, so a restart on
the same checkpoint continues the running totals.

The stream counts every order of the topic from its first record on.  Only
orders archived before it first started are missing from it.  The summary of
that time is therefore kept beside the checkpoint and added to the figures;
later archive runs move orders that the stream has counted, and add nothing.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.operators import metrics as M
from orderlake.operators.documents import decode_orders, order_lines
from orderlake.sources.tables import path_exists, read_table
from orderlake.sources.topic import read_order_stream

DEFAULT_REFRESH = "5 seconds"

#: Refreshes of one run that stay on disk, for readers that have just opened one.
KEPT_REFRESHES = 5

#: The dimension tables, or a function that reads them afresh for each refresh.
Dimensions = dict[str, DataFrame] | Callable[[], dict[str, DataFrame]]


@dataclass(frozen=True)
class LiveMetric:
    """A streaming metric: the running state and how a refresh finishes it.

    ``keep`` names record columns that the state needs beside the document.
    ``rereads`` says that finishing reads the state more than once.
    """
    state: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    needs: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    rereads: bool = False


def _lines(fields: tuple[str, ...]):
    return lambda docs: order_lines(docs, fields=fields)


def _timeline_state(docs: DataFrame) -> DataFrame:
    events = docs.select(C.parse_time("order.order_time").alias("order_ts"),
                         F.col("delivery.status").alias("status"))
    return (events.filter(F.col("order_ts").isNotNull() & F.col("status").isNotNull())
                  .groupBy(F.window("order_ts", "1 hour"), "status")
                  .agg(F.count(F.lit(1)).alias("orders")))


def _timeline_finish(state: DataFrame, _dims: dict[str, DataFrame]) -> DataFrame:
    return (state.select(F.col("window.start").alias("hour"), "status", "orders")
                 .orderBy("hour", "status"))


def top_products_metric(k: int = 10) -> LiveMetric:
    """The ``k`` best-selling names, ranked."""
    return LiveMetric(
        state=lambda docs: M.units_per_product(_lines(("product_id", "quantity"))(docs)),
        finish=lambda s, dims: M.top_k(M.units_by_name(s, dims["products"]), k),
        needs=("products",))


def sessions_metric(gap: str = "1 hour") -> LiveMetric:
    """Each customer's orders that follow one another within ``gap``, late ones
    included: a late order can join two sessions.  The guest account is none."""
    def state(docs: DataFrame) -> DataFrame:
        orders = docs.select(F.col("order.user_id").alias("user_id"), C.parse_time("order.order_time").alias("ordered"), "order.total_amount")
        return orders.where(f"ordered IS NOT NULL AND user_id <> {schemas.GUEST_USER}").groupBy("user_id", F.session_window("ordered", gap)).agg(
            F.min("ordered").alias("session_start"), F.max("ordered").alias("session_end"), F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("revenue"))
    return LiveMetric(state=state, finish=lambda s, _d: s.drop("session_window"))


def _payload() -> Column:
    """Names a record's exact payload: a resent one has it again."""
    return F.sha2("value", 256)


def _daily_revenue_state(docs: DataFrame) -> DataFrame:
    known = docs.where("value IS NOT NULL AND _corrupt_record IS NULL").withColumn("payload", _payload()).dropDuplicates(["payload"])
    return known.groupBy(C.date_of("order.order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("order.total_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("revenue"))


def _overdue_state(docs: DataFrame) -> DataFrame:
    """Each pending order once; all other records share one row, which only tells the time."""
    expected = F.when(F.col("delivery.status") == schemas.PENDING, C.parse_time("delivery.expected_time"))
    order = F.struct("order.order_id", "order.user_id", "delivery.courier_id", expected.alias("expected_time"))
    return docs.groupBy(F.when(expected.isNotNull(), _payload()).alias("payload")).agg(
        F.first(order).alias("pending"), F.max("timestamp").alias("latest"))


def _overdue_finish(state: DataFrame, _dims: dict[str, DataFrame]) -> DataFrame:
    """An order is overdue once any record of the topic is younger than its expected time."""
    now = state.agg(F.max("latest")).first()[0]
    return state.where(F.col("payload").isNotNull()).select("pending.*").where(F.col("expected_time") < F.lit(now))


METRICS: dict[str, LiveMetric] = {
    "totals": LiveMetric(
        state=lambda docs: docs.agg(*M.totals_columns()),
        finish=lambda s, _d: s.select("orders", "revenue", "delivered", "pending")),
    "kpis": LiveMetric(
        state=lambda docs: docs.agg(*M.totals_columns()),
        finish=lambda s, dims: M.combine_kpis(s, M.archived_totals(dims["archive_summary"])),
        needs=("archive_summary",)),
    "payment": LiveMetric(
        state=M.payment_counts,
        finish=lambda s, _d: M.with_share(s)),
    "units": LiveMetric(
        state=lambda docs: M.units_per_product(_lines(("product_id", "quantity"))(docs)),
        finish=lambda s, dims: M.units_by_name(s, dims["products"]),
        needs=("products",)),
    "top_products": top_products_metric(),
    "couriers": LiveMetric(
        state=M.courier_counts,
        finish=lambda s, dims: M.name_couriers(s, dims["couriers"]),
        needs=("couriers",)),
    "warehouse_lines": LiveMetric(
        state=lambda docs: M.lines_per_product(_lines(("product_id",))(docs)),
        finish=lambda s, dims: M.lines_by_location(s, dims["products"], dims["warehouses"]),
        needs=("products", "warehouses")),
    "timeline": LiveMetric(state=_timeline_state, finish=_timeline_finish),
    "sessions": sessions_metric(),
    "daily_revenue": LiveMetric(state=_daily_revenue_state, finish=lambda s, _d: s, keep=("value",)),
    "overdue": LiveMetric(state=_overdue_state, finish=_overdue_finish, keep=("value", "timestamp"), rereads=True),
}


def _tables(dims: Dimensions, earlier: DataFrame | None = None) -> dict[str, DataFrame]:
    tables = dict(dims() if callable(dims) else dims)
    return tables if earlier is None else {**tables, "archive_summary": earlier}


def archived_before(spark: SparkSession, dims: Dimensions, checkpoint: str) -> DataFrame | None:
    """The archive summary as it was when the stream of this checkpoint first
    started (None if no summary is given)."""
    path = f"{checkpoint.rstrip('/')}-archived-before"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        summary = _tables(dims).get("archive_summary")
        if summary is None:
            return None
        summary.coalesce(1).write.mode("overwrite").parquet(path)
    return read_table(spark, path, schemas.ARCHIVE_SUMMARY)


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


class RefreshedTable:
    """A table that each refresh publishes whole, in a folder of its own."""

    def __init__(self, sink: str):
        self.sink = sink.rstrip("/")
        self.published: deque[str] = deque()

    def publish(self, frame: DataFrame, batch_id: int) -> None:
        path = f"{self.sink}/refresh-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(path)
        self.published.append(path)
        while len(self.published) > KEPT_REFRESHES:  # only folders that this run made
            files, folder = _file_system(frame.sparkSession, self.published.popleft())
            files.delete(folder, True)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete refresh of a live table."""
    files, folder = _file_system(spark, sink)
    complete = [str(status.getPath()) for status in files.listStatus(folder)
                if path_exists(spark, f"{status.getPath()}/_SUCCESS")]
    return spark.read.parquet(max(complete))


def refresh_writer(metric: LiveMetric, dims: Dimensions, sink: str, earlier: DataFrame | None = None):
    """A ``foreachBatch`` function that finishes the full state and publishes
    the result."""
    table = RefreshedTable(sink)

    def write(state: DataFrame, batch_id: int) -> None:
        if metric.rereads:
            state.persist()
        try:
            table.publish(metric.finish(state, _tables(dims, earlier)), batch_id)
        finally:
            state.unpersist()
    return write


def start_live_metric(spark: SparkSession, metric: str | LiveMetric, sink: str,
                      checkpoint: str, dims: Dimensions | None = None,
                      source: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      every: str | None = DEFAULT_REFRESH,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start keeping one metric current; refreshed every ``every``.

    ``dims`` holds the tables the metric joins (``products``, ``couriers``,
    ``warehouses``, ``archive_summary``), or is a function that reads them;
    it is then called at each refresh, so changed dimensions take effect.
    """
    spec = METRICS[metric] if isinstance(metric, str) else metric
    dims = dims or {}
    missing = [name for name in spec.needs if name not in _tables(dims)]
    if missing:
        raise ValueError(f"metric needs tables: {', '.join(missing)}")
    earlier = archived_before(spark, dims, checkpoint) if "archive_summary" in spec.needs else None
    docs = decode_orders(read_order_stream(spark, source, fmt, options), keep=spec.keep)
    writer = (spec.state(docs).writeStream
              .outputMode("complete")
              .foreachBatch(refresh_writer(spec, dims, sink, earlier))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


# -- the whole dashboard on two streams ----------------------------------------------

#: Figures the live dashboard keeps, each in its own folder under the sink.
DASHBOARD_FIGURES = ("kpis", "payment", "timeline", "couriers", "top_products", "warehouse_lines")


def dashboard_writers(dims: Dimensions, sink_root: str, k: int = 10, earlier: DataFrame | None = None):
    """``foreachBatch`` functions for the order-grain and line-grain streams.

    Each refresh caches its state snapshot (one row per id), publishes every
    figure derived from it, then releases it, so the micro-batch is not
    recomputed per figure.
    """
    tables = {name: RefreshedTable(f"{sink_root}/{name}") for name in DASHBOARD_FIGURES}

    def refresh(state: DataFrame, batch_id: int, figures_of: Callable) -> None:
        state.persist()
        try:
            for name, figure in figures_of(state, _tables(dims, earlier)).items():
                tables[name].publish(figure, batch_id)
        finally:
            state.unpersist()

    def order_figures(rollup: DataFrame, now: dict[str, DataFrame]) -> dict[str, DataFrame]:
        figures = M.order_figures(rollup, now["archive_summary"])
        figures["couriers"] = M.name_couriers(figures.pop("courier_counts"), now["couriers"])
        return figures

    def line_figures(per_product: DataFrame, now: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return M.line_figures(per_product, now["products"], now["warehouses"], k)

    return (lambda state, batch_id: refresh(state, batch_id, order_figures),
            lambda state, batch_id: refresh(state, batch_id, line_figures))


def start_live_dashboard(spark: SparkSession, sink_root: str, checkpoint_root: str,
                         dims: Dimensions, source: str | None = None,
                         fmt: str = "parquet", options: dict[str, str] | None = None,
                         every: str = DEFAULT_REFRESH, k: int = 10) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep every dashboard figure current with two streams instead of one
    per figure: an order-grain grouping-sets aggregate (totals, payment
    types, couriers, hourly timeline) and a per-product line aggregate (top
    products, lines per warehouse).  Each decodes the topic once.

    ``dims`` holds ``products``, ``warehouses``, ``couriers`` and
    ``archive_summary``, or reads them afresh for each refresh.  Returns the two running queries.
    """
    missing = [n for n in ("products", "warehouses", "couriers", "archive_summary") if n not in _tables(dims)]
    if missing:
        raise ValueError(f"the dashboard needs tables: {', '.join(missing)}")
    earlier = archived_before(spark, dims, f"{checkpoint_root}/orders")
    orders_refresh, lines_refresh = dashboard_writers(dims, sink_root, k, earlier)
    queries = []
    for name, state, refresh in (("orders", M.order_rollup, orders_refresh),
                                 ("lines", M.line_rollup, lines_refresh)):
        docs = decode_orders(read_order_stream(spark, source, fmt, options))
        queries.append(state(docs).writeStream
                       .outputMode("complete")
                       .foreachBatch(refresh)
                       .option("checkpointLocation", f"{checkpoint_root}/{name}")
                       .trigger(processingTime=every)
                       .start())
    return queries[0], queries[1]


def bounded_timeline_stream(docs: DataFrame, lateness: str) -> DataFrame:
    """Hourly orders by status with a watermark: records whose order time is
    more than ``lateness`` behind the latest seen are dropped, and an hour is
    emitted once the watermark passes its end."""
    events = (docs.select(C.parse_time("order.order_time").alias("order_ts"),
                          F.col("delivery.status").alias("status"))
                  .filter(F.col("order_ts").isNotNull() & F.col("status").isNotNull())
                  .withWatermark("order_ts", lateness))
    return (events.groupBy(F.window("order_ts", "1 hour"), "status")
                  .agg(F.count(F.lit(1)).alias("orders"))
                  .select(F.col("window.start").alias("hour"), "status", "orders"))


def closed_hours_writer(sink: str):
    """A ``foreachBatch`` function appending newly closed hours, one folder
    per batch (a replayed batch rewrites its own folder)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def start_bounded_timeline(spark: SparkSession, sink: str, checkpoint: str,
                           lateness: str = "2 hours", source: str | None = None,
                           fmt: str = "parquet", options: dict[str, str] | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the bounded-lateness hourly timeline (append mode)."""
    docs = decode_orders(read_order_stream(spark, source, fmt, options))
    writer = (bounded_timeline_stream(docs, lateness).writeStream
              .outputMode("append")
              .foreachBatch(closed_hours_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": DEFAULT_REFRESH}))
    return writer.start()
