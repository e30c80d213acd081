"""Business questions and data checks over a table folder: courier
punctuality, customer retention, restocking, expected demand, products bought together, late
records, repeated documents and broken references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.operators import documents as D
from orderlake.operators.forecast import expected_daily_units
from orderlake.operators.running import exact_median
from orderlake.plans.reports import iso_ts_sql
from orderlake.session import pin_utc, table_path, work_dir
from orderlake.sources import sinks
from orderlake.sources.tables import read_named, read_table

def courier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, late ones and the median delay of each known courier.

    A pending order has an actual time too, so only the exact status
    ``Delivered`` counts as a delivery.
    """
    pin_utc(spark)
    orders = read_named(spark, data_dir, "live_orders")
    times = orders.where(F.col("delivery.status") == schemas.DELIVERED).select(
        "delivery.courier_id", C.parse_time("delivery.expected_time").alias("expected"), C.parse_time("delivery.actual_time").alias("actual"))
    delay = F.unix_micros("actual") - F.unix_micros("expected")
    delays = times.where("courier_id IS NOT NULL").select("courier_id", delay.alias("delay")).where("delay IS NOT NULL")
    counted = delays.groupBy("courier_id").agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("delay") > 0).alias("late"))
    middle = exact_median(delays, ("courier_id",), "delay").select("courier_id", (F.col("median") / 60e6).alias("median_delay_minutes"))
    return read_named(spark, data_dir, "couriers").join(counted, "courier_id").join(middle, "courier_id")


COURIER_PUNCTUALITY_SQL = f"""
WITH d AS (
  SELECT delivery.courier_id AS courier_id, epoch_us({iso_ts_sql('delivery.actual_time')}) - epoch_us({iso_ts_sql('delivery.expected_time')}) AS us
  FROM live_orders WHERE delivery.status = 'Delivered')
SELECT courier_id, any_value(name), any_value(region), any_value(rating), count(*)::BIGINT,
       (count(*) FILTER (WHERE us > 0))::BIGINT, quantile_cont(us::DOUBLE, 0.5) / 60e6
FROM d JOIN couriers USING (courier_id) WHERE us IS NOT NULL GROUP BY courier_id
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in
    each later month.  The guest account is no customer."""
    pin_utc(spark)
    months = read_named(spark, data_dir, "live_orders").select(
        F.col("order.user_id").alias("user_id"), F.trunc(C.date_of("order.order_time"), "month").alias("month"))
    active = months.where(f"user_id <> {schemas.GUEST_USER} AND month IS NOT NULL").distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cohorts = active.join(first, "user_id").groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # that of the first month
    return cohorts.withColumn("share", F.col("customers") / size)


CUSTOMER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT "order".user_id AS u, date_trunc('month', {iso_ts_sql('"order".order_time')})::DATE AS m
  FROM live_orders WHERE "order".user_id <> {schemas.GUEST_USER} AND {iso_ts_sql('"order".order_time')} IS NOT NULL),
c AS (SELECT u, min(m) AS cohort FROM a GROUP BY u),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, m)::INTEGER, count(*)::BIGINT, count(*) / any_value(size)
FROM a JOIN c USING (u) JOIN n USING (cohort) GROUP BY cohort, m
"""


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and how
    much more often than by chance (lift)."""
    orders = read_named(spark, data_dir, "live_orders")
    products = F.array_sort(F.array_distinct(F.filter("order_items.product_id", lambda p: p.isNotNull())))
    baskets = orders.select(products.alias("products")).where(F.size("products") > 0)
    # One row for each first product, so that the pairs of a large basket never stand in one row.
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    often = together.where(F.col("orders") >= min_orders)
    return (often.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b")
            .select("product_a", "product_b", "orders",
                    (F.col("orders").cast("double") * baskets.count() / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT _id, i.product_id AS p FROM (SELECT _id, unnest(order_items) AS i FROM live_orders) WHERE i.product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM l GROUP BY p)
SELECT x.p, y.p, count(*)::BIGINT, count(*)::DOUBLE * (SELECT count(DISTINCT _id) FROM l) / (any_value(a.n)::DOUBLE * any_value(b.n))
FROM l x JOIN l y ON x._id = y._id AND x.p < y.p JOIN n a ON a.p = x.p JOIN n b ON b.p = y.p
GROUP BY x.p, y.p HAVING count(*) >= 3
"""

RESTOCK_AS_OF, RESTOCK_DAYS = "2026-06-28", 28


def restock_report(spark: SparkSession, data_dir: str, as_of: str = RESTOCK_AS_OF, days: int = RESTOCK_DAYS) -> DataFrame:
    """Stock on hand, recent sales and days of stock left of each product."""
    pin_utc(spark)
    stock = read_named(spark, data_dir, "inventory").distinct().groupBy("product_id").agg(F.sum("stock_quantity").alias("stock"))
    date = C.date_of("order.order_time")
    end = dt.date.fromisoformat(as_of)
    recent = read_named(spark, data_dir, "live_orders").where((date >= F.lit(end - dt.timedelta(days))) & (date < F.lit(end)))
    sold = D.order_lines(recent, fields=("product_id", "quantity")).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    joined = read_named(spark, data_dir, "products").join(stock, "product_id", "left").join(sold, "product_id", "left")
    known = joined.select("product_id", "name", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("stock", "units_sold")])
    return known.withColumn("cover_days", F.try_divide((F.col("stock") * days).cast("double"), F.col("units_sold").cast("double")))


RESTOCK_REPORT_SQL = f"""
WITH s AS (SELECT product_id, sum(stock_quantity) AS stock FROM (SELECT DISTINCT * FROM inventory) GROUP BY product_id),
u AS (
  SELECT i.product_id AS product_id, sum(i.quantity) AS units
  FROM (SELECT unnest(order_items) AS i FROM live_orders
        WHERE CAST({iso_ts_sql('"order".order_time')} AS DATE) BETWEEN DATE '{RESTOCK_AS_OF}' - {RESTOCK_DAYS} AND DATE '{RESTOCK_AS_OF}' - 1)
  GROUP BY i.product_id)
SELECT product_id, name, coalesce(stock, 0)::BIGINT, coalesce(units, 0)::BIGINT, coalesce(stock, 0) * {RESTOCK_DAYS} / nullif(units, 0)::DOUBLE
FROM products LEFT JOIN s USING (product_id) LEFT JOIN u USING (product_id)
"""


def forecast_product_demand(spark: SparkSession, data_dir: str, as_of: str = RESTOCK_AS_OF, days: int = 3, history: int = 7) -> DataFrame:
    """Units of each catalog product expected on ``as_of`` and the days after
    it, from orders before it; the last ``history`` days set the level."""
    pin_utc(spark)
    start = dt.date.fromisoformat(as_of)
    orders = read_named(spark, data_dir, "live_orders").withColumn("day", C.date_of("order.order_time")).where(F.col("day") < F.lit(start))
    lines = D.order_lines(orders, keep=("day",), fields=("product_id", "quantity"))
    expected = expected_daily_units(read_named(spark, data_dir, "products"), lines, F.col("day") >= F.lit(start - dt.timedelta(history)), history)
    coming = F.array(*[F.lit(start + dt.timedelta(day)) for day in range(days)])
    return expected.select("product_id", F.explode(coming).alias("day"), "units")


def late_order_records(spark: SparkSession, data_dir: str, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Records of each hour of order time, and how many reach the topic more
    than ``lateness`` after it: what a watermark of that length would drop."""
    pin_utc(spark)
    records = read_table(spark, table_path(data_dir, "order_messages"), schemas.STREAM_RECORD)
    timed = D.decode_orders(records, keep=("timestamp",)).select("timestamp", C.parse_time("order.order_time").alias("ordered"))
    delays = timed.where("ordered IS NOT NULL").select(
        C.hour_of("ordered").alias("hour"), (F.unix_micros("timestamp") - F.unix_micros("ordered")).alias("delay"))
    return delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("delay") > lateness // dt.timedelta(microseconds=1)).alias("late_records"),
        F.floor(F.max("delay") / 1_000_000).alias("max_delay_seconds"))


def deduplicated(orders: DataFrame) -> DataFrame:
    """One row of each document: an archived one before others, then the
    smallest batch and id.  Rows without any document all stay."""
    rank = F.struct(F.coalesce(~F.col("archived"), F.lit(True)), "batch_id", "_id")
    whole = F.col("order").isNotNull() | F.col("order_items").isNotNull() | F.col("delivery").isNotNull()
    first = orders.where(whole).groupBy(*schemas.DOCUMENT_COLUMNS).agg(F.min(rank).alias("first")).select("first._id")
    return orders.where(whole).join(first, "_id", "left_semi").unionByName(orders.where(~whole))


def deduplicate_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table without documents that producer retries stored again,
    written to a new location with the number of removed rows beside it."""
    orders = read_named(spark, data_dir, "live_orders")
    folder = work_dir(spark, "deduplicated")
    sinks.write_live_table(deduplicated(orders), f"{folder}/live_orders", source_path=table_path(data_dir, "live_orders"))
    table = sinks.read_live_table(spark, f"{folder}/live_orders")
    sinks.report_removed(spark, folder, orders.count() - table.count())
    return table


DEDUPLICATE_LIVE_ORDERS_SQL = """
SELECT * FROM live_orders
QUALIFY ("order" IS NULL AND order_items IS NULL AND delivery IS NULL)
     OR row_number() OVER (PARTITION BY "order", order_items, delivery ORDER BY archived IS NOT TRUE, batch_id, _id) = 1
"""


def _reference(name: str, keys: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    cited = keys.groupBy(key.cast("bigint").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    joined = cited.join(known.toDF("key").where("key IS NOT NULL").distinct().withColumn("known", F.lit(True)), "key", "left")
    unknown = F.col("key").isNotNull() & F.col("known").isNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("unknown"), F.count_if(unknown).alias("unknown_keys"),
    ).select(F.lit(name).alias("reference"), "*")


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows cite users, products, couriers or warehouses that do not
    exist: reports silently leave those out."""
    orders, products, inventory, warehouses, users, couriers = (
        read_named(spark, data_dir, name) for name in ("live_orders", "products", "inventory", "warehouses", "users", "couriers"))
    lines = orders.select(F.explode("order_items.product_id").alias("product_id"))
    checks = [
        ("live_orders.order.user_id", orders, F.col("order.user_id"), users.select("user_id")),
        ("live_orders.order_items.product_id", lines, F.col("product_id"), products.select("product_id")),
        ("live_orders.delivery.courier_id", orders, F.col("delivery.courier_id"), couriers.select("courier_id")),
        ("products.warehouse_id", products, F.col("warehouse_id"), warehouses.select("warehouse_id")),
        ("inventory.warehouse_id", inventory, F.col("warehouse_id"), warehouses.select("warehouse_id")),
        ("inventory.product_id", inventory, F.col("product_id"), products.select("product_id")),
        ("warehouses.manager_id", warehouses, F.col("manager_id"), users.select("user_id")),
    ]
    found = [_reference(*check) for check in checks]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _reference_sql(name: str, cited: str, known: str) -> str:
    missing = f"k IS NOT NULL AND k NOT IN (SELECT {known.split('.')[1]} FROM {known.split('.')[0]} WHERE {known.split('.')[1]} IS NOT NULL)"
    return (f"SELECT '{name}', count(*)::BIGINT, (count(*) FILTER (WHERE k IS NULL))::BIGINT, (count(*) FILTER (WHERE {missing}))::BIGINT, "
            f"(count(DISTINCT k) FILTER (WHERE {missing}))::BIGINT FROM ({cited})")


UNMATCHED_REFERENCES_SQL = "\nUNION ALL\n".join(_reference_sql(*check) for check in (
    ("live_orders.order.user_id", 'SELECT "order".user_id AS k FROM live_orders', "users.user_id"),
    ("live_orders.order_items.product_id", "SELECT i.product_id AS k FROM (SELECT unnest(order_items) AS i FROM live_orders)", "products.product_id"),
    ("live_orders.delivery.courier_id", "SELECT delivery.courier_id AS k FROM live_orders", "couriers.courier_id"),
    ("products.warehouse_id", "SELECT warehouse_id AS k FROM products", "warehouses.warehouse_id"),
    ("inventory.warehouse_id", "SELECT warehouse_id AS k FROM inventory", "warehouses.warehouse_id"),
    ("inventory.product_id", "SELECT product_id AS k FROM inventory", "products.product_id"),
    ("warehouses.manager_id", "SELECT manager_id AS k FROM warehouses", "users.user_id")))


def sales_by_category(archive: DataFrame, live: DataFrame, products: DataFrame) -> DataFrame:
    """Daily orders, units, sales and cost of each category over the archive
    and the live table; a row that both hold counts once."""
    orders = archive.unionByName(live.join(archive.select("_id"), "_id", "left_anti"))
    lines = orders.select("_id", C.date_of("order.order_time").alias("sale_date"), F.explode("order_items").alias("line"))
    catalog = products.select("product_id", F.lower(F.trim("category")).alias("category"), "cost")
    priced = lines.select("_id", "sale_date", "line.product_id", "line.quantity", "line.price").join(catalog, "product_id", "left")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))
    per_order = priced.groupBy("sale_date", "category", "_id").agg(
        total("quantity").alias("units"), F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).alias("gross_sales"),
        F.coalesce(F.sum(F.col("cost") * F.col("quantity")), F.lit(0)).alias("cost"))
    return per_order.groupBy("sale_date", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("gross_sales").cast(schemas.TOTAL_MONEY).alias("gross_sales"), F.sum("cost").cast(schemas.TOTAL_MONEY).alias("cost"))
