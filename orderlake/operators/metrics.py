"""Dashboard metrics as DataFrame functions.

Each breakdown is split in two: a *pre-aggregation* over orders or lines,
keyed by the narrowest id (product, courier, payment type, hour), and a
*finish* that joins the small aggregate to its dimension and regroups by the
reported label.  Aggregating before the join keeps the shuffle to one
partial aggregate per key and task (hot products and the guest account cost
nothing extra), and the dimension join then runs on at most one row per id.
Streaming jobs keep the pre-aggregation as their state and run the finish
on each refresh.

The functions take the rows to count: callers choose live rows (flag not
true) or every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.operators.documents import order_lines


def live_rows(orders: DataFrame, include_flagged: bool = False) -> DataFrame:
    """Rows the report counts: those whose ``archived`` flag is not true, or
    every row with ``include_flagged``."""
    return orders if include_flagged else orders.filter(C.unflagged())


# -- headline figures ---------------------------------------------------------

def totals_columns():
    """Aggregates of the live totals: rows, revenue, delivered, pending."""
    status = F.col("delivery.status")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order.total_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("revenue"),
        F.count_if(status == F.lit(schemas.DELIVERED)).alias("delivered"),
        F.count_if(status == F.lit(schemas.PENDING)).alias("pending"),
    ]


def live_totals(orders: DataFrame) -> DataFrame:
    """One row: orders, revenue (nulls add nothing), delivered and pending
    (exact status text).  'Shipped' and null are in neither count."""
    return orders.agg(*totals_columns())


def archived_totals(summary: DataFrame) -> DataFrame:
    """One row: orders and value summed over every summary row (a retried
    run written twice counts twice); 0 when there is none.  The stored
    ``avg_value`` is never averaged."""
    return summary.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("value"),
    )


def combine_kpis(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Headline figures from one-row live and archived totals.

    The two rows are stacked and summed, so no join is needed; the average
    is revenue / orders as a double, or 0 without orders.
    """
    stacked = live.select("orders", "revenue", "delivered", "pending").unionByName(
        archived.select("orders", F.col("value").alias("revenue"),
                        F.lit(0).cast("long").alias("delivered"),
                        F.lit(0).cast("long").alias("pending")))
    summed = stacked.agg(
        F.sum("orders").cast("long").alias("total_orders"),
        F.sum("revenue").cast(schemas.TOTAL_MONEY).alias("total_revenue"),
        F.sum("delivered").cast("long").alias("delivered"),
        F.sum("pending").cast("long").alias("pending"),
    )
    return summed.select(
        "total_orders", "total_revenue",
        C.safe_ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "delivered", "pending")


def kpis(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Headline figures: live rows plus archived summaries."""
    return combine_kpis(live_totals(orders), archived_totals(summary))


def formatted_kpis(figures: DataFrame) -> DataFrame:
    """Headline figures with money as dollar text (half up, to the cent).

    The average is rounded from the exact quotient of revenue and orders,
    not from its double approximation.
    """
    return figures.select(
        "total_orders",
        C.format_money("total_revenue").alias("total_revenue_text"),
        C.format_money(C.half_up_quotient("total_revenue", "total_orders")).alias("avg_order_value_text"),
        "delivered", "pending")


def has_data(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: whether there is any live row or any summary row.

    Decided on the Spark driver with ``isEmpty``, which reads one partition, then
    more only while nothing is found, so a large table costs one row read;
    the summary is read only when there is no live row.
    """
    found = not orders.isEmpty() or not summary.isEmpty()
    return orders.sparkSession.createDataFrame([(found,)], "has_data boolean")


# -- payment types ----------------------------------------------------------------

def payment_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact non-null payment type."""
    return (orders.select(F.col("order.payment_type").alias("payment_type"))
                  .filter(F.col("payment_type").isNotNull())
                  .groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders")))


def with_share(counts: DataFrame) -> DataFrame:
    """Adds each type's share of all counted orders; ordered by orders
    descending, then type.  The total is a window over the aggregate, which
    holds one row per payment type."""
    total = F.sum("orders").over(Window.partitionBy())
    return (counts.select("payment_type", "orders",
                          (F.col("orders").cast("double") / total.cast("double")).alias("share"))
                  .orderBy(F.desc("orders"), "payment_type"))


def payment_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per payment type with each type's share, for the pie chart."""
    return with_share(payment_counts(orders))


# -- products -------------------------------------------------------------------------

def units_per_product(lines: DataFrame) -> DataFrame:
    """Units per product id (null quantities add nothing)."""
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def units_by_name(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Units per exact product name; same-named products merge, unknown
    products and null names drop out, all-null quantities give 0."""
    names = products.select("product_id", "name").filter(F.col("name").isNotNull())
    return (per_product.join(names, "product_id", "inner")
                       .groupBy("name")
                       .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units")))


def units_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product name over the orders' lines."""
    return units_by_name(units_per_product(order_lines(orders, fields=("product_id", "quantity"))),
                         products)


def top_k(by_name: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most units, ties by name in binary order, ranked
    1..k.  The limit runs per partition first, so only ``k`` rows per task
    reach the final ranking."""
    best = by_name.orderBy(F.desc("units"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc("name")))
    return best.select(rank.cast("int").alias("rank"), "name", "units").orderBy("rank")


def top_products(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names by units."""
    return top_k(units_by_product(orders, products), k)


# -- delivery timeline -------------------------------------------------------------

def timeline_counts(orders: DataFrame) -> DataFrame:
    """Orders per hour of order time and exact status; rows without a
    parseable time or a status are left out, empty hours give no row."""
    hour = C.hour_of(C.parse_time("order.order_time"))
    return (orders.select(hour.alias("hour"), F.col("delivery.status").alias("status"))
                  .filter(F.col("hour").isNotNull() & F.col("status").isNotNull())
                  .groupBy("hour", "status").agg(F.count(F.lit(1)).alias("orders")))


def delivery_timeline(orders: DataFrame) -> DataFrame:
    """Orders per hour and status, in time order."""
    return timeline_counts(orders).orderBy("hour", "status")


# -- couriers ----------------------------------------------------------------------------

def courier_counts(orders: DataFrame) -> DataFrame:
    """Orders per non-null courier id."""
    return (orders.select(F.col("delivery.courier_id").alias("courier_id"))
                  .filter(F.col("courier_id").isNotNull())
                  .groupBy("courier_id").agg(F.count(F.lit(1)).alias("orders")))


def name_couriers(counts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per-courier counts of known couriers with their names, by id."""
    return (counts.join(couriers.select("courier_id", "name"), "courier_id", "inner")
                  .select("courier_id", "name", "orders")
                  .orderBy("courier_id"))


def orders_by_courier(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Orders per known courier with the courier's name."""
    return name_couriers(courier_counts(orders), couriers)


# -- warehouses ----------------------------------------------------------------------------

def lines_per_product(lines: DataFrame) -> DataFrame:
    """Number of lines per product id."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


def lines_by_location(per_product: DataFrame, products: DataFrame,
                      warehouses: DataFrame) -> DataFrame:
    """Line counts per exact warehouse location, through each product's
    warehouse; unknown products or warehouses and null locations drop out,
    warehouses sharing a location merge.  Ordered by location."""
    homes = products.select("product_id", "warehouse_id").filter(F.col("warehouse_id").isNotNull())
    sites = warehouses.select("warehouse_id", "location").filter(F.col("location").isNotNull())
    return (per_product.join(homes, "product_id", "inner")
                       .join(sites, "warehouse_id", "inner")
                       .groupBy("location").agg(F.sum("lines").cast("long").alias("lines"))
                       .orderBy("location"))


def lines_by_warehouse(orders: DataFrame, products: DataFrame,
                       warehouses: DataFrame) -> DataFrame:
    """Order lines (not units, not orders) per warehouse location."""
    per_product = lines_per_product(order_lines(orders, fields=("product_id",)))
    return lines_by_location(per_product, products, warehouses)


# -- shared aggregates of the whole dashboard ---------------------------------------

_ROLLUP_KEYS = ("payment_type", "courier_id", "hour", "status")


def order_facts(orders: DataFrame) -> DataFrame:
    """Per-order columns the order-grain figures need."""
    return orders.select(
        F.col("order.payment_type").alias("payment_type"),
        F.col("delivery.courier_id").alias("courier_id"),
        C.hour_of(C.parse_time("order.order_time")).alias("hour"),
        F.col("delivery.status").alias("status"),
        F.col("order.total_amount").alias("amount"))


def order_rollup(orders: DataFrame) -> DataFrame:
    """One aggregate over orders for several groupings at once (tagged by
    ``_gid``): the totals, per payment type, per courier, per hour and
    status.  One shuffle serves four figures."""
    grouped = order_facts(orders).groupingSets(
        [[], ["payment_type"], ["courier_id"], ["hour", "status"]], *_ROLLUP_KEYS)
    return grouped.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("revenue"),
        F.count_if(F.col("status") == F.lit(schemas.DELIVERED)).alias("delivered"),
        F.count_if(F.col("status") == F.lit(schemas.PENDING)).alias("pending"),
        F.grouping_id().alias("_gid"))


def rollup_grain(rollup: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of one grouping of :func:`order_rollup`, null keys left out."""
    # grouping_id sets a bit, from the left, for each column not grouped.
    gid = sum(1 << (len(_ROLLUP_KEYS) - 1 - i)
              for i, name in enumerate(_ROLLUP_KEYS) if name not in keys)
    rows = rollup.filter(F.col("_gid") == F.lit(gid))
    for key in keys:
        rows = rows.filter(F.col(key).isNotNull())
    return rows


def line_rollup(orders: DataFrame) -> DataFrame:
    """Units and line counts per product id: one aggregate that serves the
    product and the warehouse figures."""
    return (order_lines(orders, fields=("product_id", "quantity"))
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def order_figures(rollup: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """Headline figures, payment types, couriers (unnamed) and the hourly
    timeline from the order rollup."""
    total = rollup_grain(rollup, ()).select("orders", "revenue", "delivered", "pending")
    return {
        "kpis": combine_kpis(total, archived_totals(summary)),
        "payment": with_share(rollup_grain(rollup, ("payment_type",)).select("payment_type", "orders")),
        "timeline": rollup_grain(rollup, ("hour", "status")).select("hour", "status", "orders")
                                                            .orderBy("hour", "status"),
        "courier_counts": rollup_grain(rollup, ("courier_id",)).select("courier_id", "orders"),
    }


def line_figures(per_product: DataFrame, products: DataFrame, warehouses: DataFrame,
                 k: int = 10) -> dict[str, DataFrame]:
    """Top products and lines per warehouse location from the line rollup."""
    return {
        "top_products": top_k(units_by_name(per_product.select("product_id", "units"), products), k),
        "warehouse_lines": lines_by_location(per_product.select("product_id", "lines"),
                                             products, warehouses),
    }
