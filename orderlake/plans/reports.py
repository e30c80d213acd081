"""Report jobs over a table folder.

Each job takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` (``<name>.parquet`` each) with their declared schemas and
returns the result as a lazy DataFrame.  Live rows are those whose archived
flag is not true; archived orders count through the summary table.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the same
tables, used by the tests as an independent statement of what the job
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.operators import documents as D
from orderlake.operators import metrics as M
from orderlake.session import pin_utc
from orderlake.sources.tables import read_named

#: DuckDB: an ISO date-time with optional fraction, or null.
_TS = ("(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
       "THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END)")


def iso_ts_sql(column: str) -> str:
    """DuckDB expression reading an ISO date-time text as a timestamp."""
    return _TS.format(c=column)


def _live(spark: SparkSession, data_dir: str, include_flagged: bool = False) -> DataFrame:
    pin_utc(spark)
    return M.live_rows(read_named(spark, data_dir, "live_orders"), include_flagged)


# -- headline figures -------------------------------------------------------------

def live_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-only order count, revenue, delivered and pending."""
    return M.live_totals(_live(spark, data_dir))


LIVE_ORDER_TOTALS_SQL = """
SELECT count(*)::BIGINT AS orders,
       coalesce(sum("order".total_amount), 0)::DECIMAL(38,2) AS revenue,
       count(*) FILTER (WHERE delivery.status = 'Delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE delivery.status = 'Pending')::BIGINT AS pending
FROM live_orders WHERE archived IS NOT TRUE
"""


def archived_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and value already archived, over every summary row."""
    return M.archived_totals(read_named(spark, data_dir, "archive_summary"))


ARCHIVED_TOTALS_SQL = """
SELECT coalesce(sum(total_orders), 0)::BIGINT AS orders,
       coalesce(sum(total_value), 0)::DECIMAL(38,2) AS value
FROM archive_summary
"""


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: live rows plus archived summaries."""
    return M.kpis(_live(spark, data_dir), read_named(spark, data_dir, "archive_summary"))


def _kpis_sql(where: str) -> str:
    return f"""
WITH l AS (
  SELECT count(*) AS n, coalesce(sum("order".total_amount), 0) AS v,
         count(*) FILTER (WHERE delivery.status = 'Delivered') AS d,
         count(*) FILTER (WHERE delivery.status = 'Pending') AS p
  FROM live_orders {where}),
a AS (SELECT coalesce(sum(total_orders), 0) AS n, coalesce(sum(total_value), 0) AS v FROM archive_summary)
SELECT (l.n + a.n)::BIGINT AS total_orders,
       (l.v + a.v)::DECIMAL(38,2) AS total_revenue,
       CASE WHEN l.n + a.n = 0 THEN 0.0 ELSE (l.v + a.v)::DOUBLE / (l.n + a.n) END AS avg_order_value,
       l.d::BIGINT AS delivered, l.p::BIGINT AS pending
FROM l, a
"""


REPORT_KPIS_SQL = _kpis_sql("WHERE archived IS NOT TRUE")


def report_kpis_with_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures counting flagged-but-unpurged rows as live too.

    Archived orders then count twice, live and in the summary; this is the
    figure a dashboard that ignores the flag shows until the purge runs."""
    return M.kpis(_live(spark, data_dir, include_flagged=True),
                  read_named(spark, data_dir, "archive_summary"))


REPORT_KPIS_WITH_FLAGGED_SQL = _kpis_sql("")


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with money as dollar text."""
    return M.formatted_kpis(report_kpis(spark, data_dir))


FORMATTED_KPIS_SQL = f"""
WITH k AS ({REPORT_KPIS_SQL}),
c AS (SELECT *, (total_revenue * 100)::HUGEINT AS cents FROM k)
SELECT total_orders,
       '$' || format('{{:,.2f}}', total_revenue::DOUBLE) AS total_revenue_text,
       '$' || format('{{:,.2f}}', CASE WHEN total_orders = 0 THEN 0
            ELSE sign(cents) * ((abs(cents) * 2 + total_orders) // (2 * total_orders)) END / 100.0)
         AS avg_order_value_text,
       delivered, pending
FROM c
"""


def report_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the dashboard has live rows or archive summaries to show."""
    return M.has_data(_live(spark, data_dir), read_named(spark, data_dir, "archive_summary"))


REPORT_HAS_DATA_SQL = """
SELECT (EXISTS (SELECT 1 FROM live_orders WHERE archived IS NOT TRUE)
        OR EXISTS (SELECT 1 FROM archive_summary)) AS has_data
"""


# -- breakdowns -----------------------------------------------------------------------

def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per payment type among live rows, with each type's share."""
    return M.payment_breakdown(_live(spark, data_dir))


PAYMENT_BREAKDOWN_SQL = """
WITH c AS (
  SELECT "order".payment_type AS payment_type, count(*) AS orders
  FROM live_orders WHERE archived IS NOT TRUE AND "order".payment_type IS NOT NULL
  GROUP BY 1)
SELECT payment_type, orders::BIGINT AS orders, orders::DOUBLE / sum(orders) OVER () AS share
FROM c ORDER BY orders DESC, payment_type
"""


_LIVE_LINES_SQL = """
  SELECT u.item.product_id AS product_id, u.item.quantity AS quantity
  FROM live_orders, UNNEST(order_items) AS u(item)
  WHERE archived IS NOT TRUE AND u.item.product_id IS NOT NULL
"""


def units_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product name across live orders."""
    return M.units_by_product(_live(spark, data_dir), read_named(spark, data_dir, "products"))


UNITS_BY_PRODUCT_NAME_SQL = f"""
WITH lines AS ({_LIVE_LINES_SQL})
SELECT p.name, coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM lines l JOIN products p ON l.product_id = p.product_id
WHERE p.name IS NOT NULL
GROUP BY p.name
"""


def top_selling_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names by units among live orders."""
    return M.top_products(_live(spark, data_dir), read_named(spark, data_dir, "products"), k)


TOP_SELLING_PRODUCTS_SQL = f"""
WITH u AS ({UNITS_BY_PRODUCT_NAME_SQL})
SELECT row_number() OVER (ORDER BY units DESC, name)::INTEGER AS rank, name, units
FROM u ORDER BY units DESC, name LIMIT 10
"""


def delivery_timeline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders per hour of order time and status, in time order."""
    return M.delivery_timeline(_live(spark, data_dir))


DELIVERY_TIMELINE_HOURLY_SQL = f"""
WITH t AS (
  SELECT date_trunc('hour', {iso_ts_sql('"order".order_time')}) AS hour, delivery.status AS status
  FROM live_orders WHERE archived IS NOT TRUE)
SELECT hour, status, count(*)::BIGINT AS orders
FROM t WHERE hour IS NOT NULL AND status IS NOT NULL
GROUP BY hour, status ORDER BY hour, status
"""


def orders_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders per known courier with the courier's name."""
    return M.orders_by_courier(_live(spark, data_dir), read_named(spark, data_dir, "couriers"))


ORDERS_BY_COURIER_SQL = """
WITH c AS (
  SELECT delivery.courier_id AS courier_id, count(*) AS orders
  FROM live_orders WHERE archived IS NOT TRUE AND delivery.courier_id IS NOT NULL
  GROUP BY 1)
SELECT c.courier_id, k.name, c.orders::BIGINT AS orders
FROM c JOIN couriers k ON c.courier_id = k.courier_id
ORDER BY c.courier_id
"""


def lines_by_warehouse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per warehouse location among live orders."""
    return M.lines_by_warehouse(_live(spark, data_dir), read_named(spark, data_dir, "products"),
                                read_named(spark, data_dir, "warehouses"))


LINES_BY_WAREHOUSE_LOCATION_SQL = f"""
WITH lines AS ({_LIVE_LINES_SQL})
SELECT w.location, count(*)::BIGINT AS lines
FROM lines l JOIN products p ON l.product_id = p.product_id
             JOIN warehouses w ON p.warehouse_id = w.warehouse_id
WHERE w.location IS NOT NULL
GROUP BY w.location ORDER BY w.location
"""


# -- order documents ----------------------------------------------------------------------

def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders with nested structs flattened to ``parent_child`` columns."""
    return D.flatten_structs(read_named(spark, data_dir, "live_orders"))


def _flat_columns_sql() -> str:
    cols = []
    for field in schemas.LIVE_ORDERS.fields:
        if field.name in ("order", "delivery"):
            cols += [f'"{field.name}".{child} AS {field.name}_{child}'
                     for child in field.dataType.fieldNames()]
        else:
            cols.append(field.name)
    return ", ".join(cols)


FLATTEN_ORDERS_SQL = f"SELECT {_flat_columns_sql()} FROM live_orders"


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line beside its order, keeping orders with no lines."""
    return D.explode_items(read_named(spark, data_dir, "live_orders"))


EXPLODE_ORDER_ITEMS_SQL = """
SELECT _id, (u.pos - 1)::INTEGER AS pos, u.item.order_item_id AS order_item_id, u.item.order_id AS order_id,
       u.item.product_id AS product_id, u.item.quantity AS quantity, u.item.price AS price
FROM live_orders,
     UNNEST(CASE WHEN len(order_items) > 0 THEN order_items END) WITH ORDINALITY AS u(item, pos)
UNION ALL
SELECT _id, NULL, NULL, NULL, NULL, NULL, NULL FROM live_orders
WHERE order_items IS NULL OR len(order_items) = 0
"""


def clean_item_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a usable product key."""
    lines = D.explode_items(read_named(spark, data_dir, "live_orders"), outer=False,
                            fields=("product_id", "quantity", "price"))
    return D.clean_item_keys(lines)


CLEAN_ITEM_PRODUCT_KEYS_SQL = """
SELECT _id, (u.pos - 1)::INTEGER AS pos, u.item.product_id AS product_id,
       u.item.quantity AS quantity, u.item.price AS price
FROM live_orders, UNNEST(order_items) WITH ORDINALITY AS u(item, pos)
WHERE u.item.product_id IS NOT NULL
"""


def _all_lines(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> DataFrame:
    return D.order_lines(read_named(spark, data_dir, "live_orders"), fields=fields)


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their catalog product; unknown products kept."""
    lines = _all_lines(spark, data_dir, ("product_id", "quantity", "price"))
    out = D.items_with_products(lines, read_named(spark, data_dir, "products"))
    return out.select("_id", "pos", "product_id", "quantity", "price", "name", "category",
                      "list_price", "warehouse_id")


ITEMS_WITH_PRODUCTS_SQL = f"""
WITH l AS ({CLEAN_ITEM_PRODUCT_KEYS_SQL})
SELECT l._id, l.pos, l.product_id, l.quantity, l.price, p.name, p.category,
       p.price AS list_price, p.warehouse_id
FROM l LEFT JOIN products p ON l.product_id = p.product_id
"""


def items_with_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines through their product to its warehouse; unmatched kept."""
    lines = _all_lines(spark, data_dir, ("product_id", "quantity"))
    out = D.items_with_warehouses(lines, read_named(spark, data_dir, "products"),
                                  read_named(spark, data_dir, "warehouses"))
    return out.select("_id", "pos", "product_id", "quantity", "warehouse_id", "location", "capacity")


ITEMS_WITH_WAREHOUSES_SQL = f"""
WITH l AS ({CLEAN_ITEM_PRODUCT_KEYS_SQL})
SELECT l._id, l.pos, l.product_id, l.quantity, p.warehouse_id, w.location, w.capacity
FROM l LEFT JOIN products p ON l.product_id = p.product_id
       LEFT JOIN warehouses w ON p.warehouse_id = w.warehouse_id
"""


def lines_with_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of known products with the catalog price copied on."""
    lines = _all_lines(spark, data_dir, ("product_id", "quantity", "price"))
    out = D.lines_with_prices(lines, read_named(spark, data_dir, "products"))
    return out.select("_id", "pos", "product_id", "quantity", "line_price", "catalog_price")


LINES_WITH_CATALOG_PRICES_SQL = f"""
WITH l AS ({CLEAN_ITEM_PRODUCT_KEYS_SQL})
SELECT l._id, l.pos, l.product_id, l.quantity, l.price AS line_price, p.price AS catalog_price
FROM l JOIN products p ON l.product_id = p.product_id
"""


def inventory_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock lines of known products with the product's catalog warehouse."""
    out = D.inventory_with_warehouse(read_named(spark, data_dir, "inventory"),
                                     read_named(spark, data_dir, "products"))
    return out.select("product_id", "warehouse_id", "stock_quantity", "last_restock_time",
                      "product_warehouse_id")


INVENTORY_WITH_WAREHOUSE_SQL = """
SELECT i.product_id, i.warehouse_id, i.stock_quantity, i.last_restock_time,
       p.warehouse_id AS product_warehouse_id
FROM inventory i JOIN products p ON i.product_id = p.product_id
"""


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total recomputed from its lines and discount."""
    return D.price_orders(read_named(spark, data_dir, "live_orders"))


PRICE_ORDERS_SQL = """
WITH g AS (
  SELECT _id, any_value("order".order_id) AS order_id, any_value("order".discount) AS discount,
         count(*) AS n,
         coalesce(sum(u.item.price * u.item.quantity), 0) AS gross
  FROM live_orders, UNNEST(order_items) AS u(item)
  GROUP BY _id)
SELECT _id, order_id, round(gross * (1 - discount), 2)::DECIMAL(18,2) AS total_amount, n::INTEGER AS quantity
FROM g
"""


def orders_with_status(spark: SparkSession, data_dir: str,
                       status: str = schemas.DELIVERED) -> DataFrame:
    """Live orders whose delivery status equals ``status`` exactly."""
    live = _live(spark, data_dir)
    return D.filter_status(live, status).select(
        "_id", F.col("order.total_amount").alias("total_amount"))


ORDERS_WITH_STATUS_SQL = """
SELECT _id, "order".total_amount AS total_amount
FROM live_orders WHERE archived IS NOT TRUE AND delivery.status = 'Delivered'
"""


def parsed_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order, expected and actual times, order hour and date."""
    pin_utc(spark)
    orders = read_named(spark, data_dir, "live_orders")
    ts = C.parse_time("order.order_time")
    return orders.select(
        "_id",
        ts.alias("order_ts"),
        C.hour_of(ts).alias("order_hour"),
        F.to_date(ts).alias("order_date"),
        C.parse_time("delivery.expected_time").alias("expected_ts"),
        C.parse_time("delivery.actual_time").alias("actual_ts"))


PARSED_ORDER_TIMES_SQL = f"""
SELECT _id, {iso_ts_sql('"order".order_time')} AS order_ts,
       date_trunc('hour', {iso_ts_sql('"order".order_time')}) AS order_hour,
       CAST({iso_ts_sql('"order".order_time')} AS DATE) AS order_date,
       {iso_ts_sql('delivery.expected_time')} AS expected_ts,
       {iso_ts_sql('delivery.actual_time')} AS actual_ts
FROM live_orders
"""
