"""Jobs that follow prices, deliveries, customers and records through time.

Summaries are written once for each day.  They have a limited size and can be
merged, so any longer period is answered without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.operators import documents as D
from orderlake.operators import running as R
from orderlake.operators.changes import refreshed_totals
from orderlake.plans.reports import iso_ts_sql
from orderlake.session import pin_utc, table_path, work_dir
from orderlake.sources.sinks import free_location, write_new_table
from orderlake.sources.tables import read_named, read_table

#: Base-2 logarithm of a distinct-count sketch's registers: at most 16 KB a day, and estimates within about 2.5 %.
SKETCH_BITS = 14
#: Size of a quantile sketch, a few tens of KB: ranks are right within about 0.4 %.
QUANTILE_SIZE = 800


def line_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the price and time of the same product's last earlier sale."""
    pin_utc(spark)
    orders = read_named(spark, data_dir, "live_orders").withColumn("time", C.parse_time("order.order_time"))
    lines = D.explode_items(orders, keep=("_id", "time"), outer=False, fields=("product_id", "price")).where("product_id IS NOT NULL AND time IS NOT NULL")
    sale = F.when(F.col("price").isNotNull(), F.struct("time", "_id", "pos", "price"))
    found = R.with_running(lines.withColumn("at", F.unix_micros("time")), "previous", R.MAX, sale, ("product_id",), "at")
    return found.select("_id", "pos", "product_id", "price", F.col("previous.price").alias("previous_price"), F.col("previous.time").alias("previous_time"))


LINE_PRICE_CHANGES_SQL = f"""
WITH l AS (
  SELECT _id, t, unnest(order_items) AS i, generate_subscripts(order_items, 1) - 1 AS pos
  FROM (SELECT _id, order_items, {iso_ts_sql('"order".order_time')} AS t FROM live_orders)),
k AS (SELECT _id, pos, t, i.product_id AS p, i.price AS price FROM l WHERE i.product_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT * FROM k WHERE price IS NOT NULL QUALIFY row_number() OVER (PARTITION BY p, t ORDER BY _id DESC, pos DESC) = 1)
SELECT k._id, k.pos::INTEGER, k.p, k.price, s.price, s.t FROM k ASOF LEFT JOIN s ON k.p = s.p AND k.t > s.t
"""


def courier_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most deliveries that each known courier has open at once by plan, and when first.

    A delivery is open from its order time up to its expected time.  Starts and
    ends that fall on one moment are summed first, so an end frees the courier
    for a delivery that starts then.
    """
    pin_utc(spark)
    times = read_named(spark, data_dir, "live_orders").select(
        "delivery.courier_id", F.unix_micros(C.parse_time("order.order_time")).alias("start"), F.unix_micros(C.parse_time("delivery.expected_time")).alias("end"))
    events = times.where("end > start AND courier_id IS NOT NULL").select("courier_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    moments = events.groupBy("courier_id", "at").agg(F.sum("change").alias("change"))
    load = R.with_running(moments, "open", R.SUM, F.col("change"), ("courier_id",), "at", inclusive=True)
    peak = load.groupBy("courier_id").agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    return read_named(spark, data_dir, "couriers").select("courier_id", "name").join(peak, "courier_id").select(
        "courier_id", "name", F.col("peak.open").alias("peak_deliveries"), F.timestamp_micros(-F.col("peak.before")).alias("peak_time"))


COURIER_PEAK_LOAD_SQL = f"""
WITH d AS (SELECT delivery.courier_id AS c, {iso_ts_sql('"order".order_time')} AS a, {iso_ts_sql('delivery.expected_time')} AS b FROM live_orders),
e AS (SELECT c, a AS t, 1 AS x FROM d WHERE b > a UNION ALL SELECT c, b, -1 FROM d WHERE b > a),
m AS (SELECT c, t, sum(x) AS x FROM e GROUP BY c, t),
o AS (SELECT c, t, sum(x) OVER (PARTITION BY c ORDER BY t) AS n FROM m)
SELECT c, name, n::BIGINT, t FROM o JOIN couriers ON c = courier_id QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, t) = 1
"""


def ingest_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and median delay between order time and arrival for each topic partition."""
    pin_utc(spark)
    records = read_table(spark, table_path(data_dir, "order_messages"), schemas.STREAM_RECORD)
    timed = D.decode_orders(records, keep=("topic", "partition", "timestamp"))
    lags = timed.select("topic", "partition", (F.unix_micros("timestamp") - F.unix_micros(C.parse_time("order.order_time"))).alias("lag")).where("lag IS NOT NULL")
    keys = ("topic", "partition")
    largest = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), (F.max("lag") / 1e6).alias("max_lag_seconds"))
    return largest.join(R.exact_median(lags, keys, "lag"), list(keys)).select(*keys, "records", "max_lag_seconds", (F.col("median") / 1e6).alias("median_lag_seconds"))


def customer_days(orders: DataFrame) -> DataFrame:
    """(day, customers): a sketch of the customers with an order on each day; the guest account is none."""
    return orders.select(C.date_of("order.order_time").alias("day"), F.col("order.user_id").alias("user_id")).where(
        f"day IS NOT NULL AND user_id <> {schemas.GUEST_USER}").groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customers"))


def customers_until(days: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """For every calendar day, the estimated customers in the so many days that end with it, from daily sketches alone."""
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return days.select("day", *[F.lit(0.0).alias(f"customers_{n}") for n in lengths])
    ends = days.select("customers", F.posexplode(F.sequence("day", F.date_add("day", max(lengths) - 1))).alias("after", "day")).where(F.col("day") <= F.lit(last))
    merged = ends.groupBy("day").agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("after") < n, F.col("customers")))).cast("double").alias(f"customers_{n}") for n in lengths])
    calendar = days.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return calendar.join(merged, "day", "left").select("day", *[F.coalesce(f"customers_{n}", F.lit(0.0)).alias(f"customers_{n}") for n in lengths])


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers by day, week and four weeks, from sketches written for each day."""
    pin_utc(spark)
    path = f"{work_dir(spark, 'active-customers')}/days"
    customer_days(read_named(spark, data_dir, "live_orders")).write.parquet(path)
    return customers_until(spark.read.parquet(path), (1, 7, 28))


def delay_days(orders: DataFrame) -> DataFrame:
    """(courier_id, day, deliveries, delays): a sketch of each courier's delivery delays in minutes, by day."""
    expected, actual = (F.unix_micros(C.parse_time(f"delivery.{name}")) for name in ("expected_time", "actual_time"))
    delays = orders.where((F.col("delivery.status") == schemas.DELIVERED) & F.col("delivery.courier_id").isNotNull()).select(
        "delivery.courier_id", C.date_of("delivery.actual_time").alias("day"), ((actual - expected) / 60e6).alias("delay")).where("delay IS NOT NULL")
    return delays.groupBy("courier_id", "day").agg(F.count(F.lit(1)).alias("deliveries"), F.kll_sketch_agg_double("delay", QUANTILE_SIZE).alias("delays"))


def delays_by(days: DataFrame, *period: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Deliveries and delay quantiles for each value of ``period``, from daily sketches alone."""
    merged = days.groupBy(*period).agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"))
    return merged.select(*period, "deliveries", *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(f"p{round(100 * q)}") for q in quantiles])


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and worst delivery delays of each courier and month, from sketches written for each day."""
    pin_utc(spark)
    path = f"{work_dir(spark, 'delivery-delays')}/days"
    delay_days(read_named(spark, data_dir, "live_orders")).write.parquet(path)
    return delays_by(spark.read.parquet(path).withColumn("month", F.trunc("day", "month")), "courier_id", "month")


def refresh_totals(totals_path: str, orders: DataFrame, upsert: DataFrame) -> DataFrame:
    """Bring stored daily totals up to date with an upsert into ``orders``.

    They are written to a free location beside the old ones, which the caller
    adopts together with the new live table; returns them read back.
    """
    spark = orders.sparkSession
    stored = spark.read.parquet(totals_path)
    path = free_location(spark, f"{totals_path.rstrip('/')}-next")
    write_new_table(refreshed_totals(stored, orders, upsert), path, source_path=totals_path)
    return spark.read.parquet(path)
