"""The order dashboard: headline figures and five breakdowns from one
snapshot.

All figures come from the same table listing (each table is read once into
a DataFrame and every figure derives from it), so they describe one
consistent state even while ingest keeps adding batches.

The live table is scanned twice, once per grain:

- orders: one grouping-sets aggregate yields the totals, payment types,
  couriers and the hourly timeline in a single shuffle;
- lines: one aggregate per product id yields units and line counts, which
  feed both the product figures and the warehouse figures.

Both aggregates are checkpointed to the shared checkpoint folder as soon as
the report is built.  They hold one row per id, not per order, and every
figure then reads them instead of scanning the live table again; this also
fixes the snapshot the figures describe.

``order_report`` returns the figures as separate DataFrames;
``order_dashboard_report`` stacks them into one long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import metrics as M
from orderlake.plans import reports as R
from orderlake.session import pin_utc, shared_root
from orderlake.sources.tables import load_tables, table_paths

def order_report(tables: dict[str, DataFrame], k: int = 10,
                 include_flagged: bool = False) -> dict[str, DataFrame]:
    """The headline figures and five breakdowns as DataFrames."""
    live = M.live_rows(tables["live_orders"], include_flagged)
    shared_root(live.sparkSession)
    rollup = M.order_rollup(live).checkpoint()
    per_product = M.line_rollup(live).checkpoint()
    figures = M.order_figures(rollup, tables["archive_summary"])
    figures["couriers"] = M.name_couriers(figures.pop("courier_counts"), tables["couriers"])
    figures.update(M.line_figures(per_product, tables["products"], tables["warehouses"], k))
    return figures


_LONG = ("section", "key", "hour", "rank", "item_id", "count", "amount", "ratio")


def _long(section: str, key: Column | None = None, hour: Column | None = None,
          rank: Column | None = None, item_id: Column | None = None,
          count: Column | None = None, amount: Column | None = None,
          ratio: Column | None = None) -> list[Column]:
    typed = {"key": (key, "string"), "hour": (hour, "timestamp"), "rank": (rank, "int"),
             "item_id": (item_id, "bigint"), "count": (count, "bigint"),
             "amount": (amount, "decimal(38,2)"), "ratio": (ratio, "double")}
    cols = [F.lit(section).alias("section")]
    for name in _LONG[1:]:
        value, dtype = typed[name]
        cols.append((value if value is not None else F.lit(None)).cast(dtype).alias(name))
    return cols


def stack_report(report: dict[str, DataFrame]) -> DataFrame:
    """The report as one long table: ``section``, ``key`` (the label: a
    figure's name, payment type, product name, status, courier name or
    location), ``hour``, ``rank`` (top products), ``item_id`` (courier id),
    ``count``, ``amount`` and ``ratio`` (average order value, share)."""
    def figure(key: str, count=None, amount=None, ratio=None) -> Column:
        return F.struct(*_long("kpis", F.lit(key), count=count, amount=amount, ratio=ratio))

    kpis = report["kpis"].select(F.inline(F.array(
        figure("total_orders", count=F.col("total_orders")),
        figure("total_revenue", amount=F.col("total_revenue")),
        figure("avg_order_value", ratio=F.col("avg_order_value")),
        figure("delivered", count=F.col("delivered")),
        figure("pending", count=F.col("pending")))))
    parts = [
        kpis,
        report["payment"].select(*_long("payment", F.col("payment_type"), count=F.col("orders"),
                                        ratio=F.col("share"))),
        report["top_products"].select(*_long("top_products", F.col("name"), rank=F.col("rank"),
                                             count=F.col("units"))),
        report["timeline"].select(*_long("timeline", F.col("status"), hour=F.col("hour"),
                                         count=F.col("orders"))),
        report["couriers"].select(*_long("couriers", F.col("name"),
                                         item_id=F.col("courier_id"), count=F.col("orders"))),
        report["warehouse_lines"].select(*_long("warehouse_lines", F.col("location"),
                                                count=F.col("lines"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def order_dashboard_report(spark: SparkSession, data_dir: str, live_path: str | None = None,
                           summary_path: str | None = None) -> DataFrame:
    """Headline figures and five breakdowns from one snapshot, stacked.

    The live table and the archive summary may lie outside the folder, as
    after an archive run.
    """
    pin_utc(spark)
    tables = load_tables(spark, table_paths(data_dir, live_orders=live_path, archive_summary=summary_path))
    return stack_report(order_report(tables))


def _row(section: str, key: str, source: str, *, hour="NULL", rank="NULL", item_id="NULL",
         count="NULL", amount="NULL", ratio="NULL") -> str:
    return (f"SELECT '{section}' AS section, {key}::VARCHAR AS key, {hour}::TIMESTAMP AS hour, "
            f"{rank}::INTEGER AS rank, {item_id}::BIGINT AS item_id, {count}::BIGINT AS count, "
            f"{amount}::DECIMAL(38,2) AS amount, {ratio}::DOUBLE AS ratio FROM {source}")


def stack_report_sql(kpis: str, payment: str, top_products: str, timeline: str,
                     couriers: str, warehouse_lines: str) -> str:
    """DuckDB SQL stacking the six figures' statements like :func:`stack_report`."""
    head = (f"WITH k AS ({kpis}),\np AS ({payment}),\nt AS ({top_products}),\n"
            f"h AS ({timeline}),\nc AS ({couriers}),\nw AS ({warehouse_lines})\n")
    return head + "\nUNION ALL\n".join([
        _row("kpis", "'total_orders'", "k", count="total_orders"),
        _row("kpis", "'total_revenue'", "k", amount="total_revenue"),
        _row("kpis", "'avg_order_value'", "k", ratio="avg_order_value"),
        _row("kpis", "'delivered'", "k", count="delivered"),
        _row("kpis", "'pending'", "k", count="pending"),
        _row("payment", "payment_type", "p", count="orders", ratio="share"),
        _row("top_products", "name", "t", rank="rank", count="units"),
        _row("timeline", "status", "h", hour="hour", count="orders"),
        _row("couriers", "name", "c", item_id="courier_id", count="orders"),
        _row("warehouse_lines", "location", "w", count="lines"),
    ])


#: The stacked report in DuckDB SQL, built from the single figures' statements.
ORDER_DASHBOARD_REPORT_SQL = stack_report_sql(
    R.REPORT_KPIS_SQL, R.PAYMENT_BREAKDOWN_SQL, R.TOP_SELLING_PRODUCTS_SQL,
    R.DELIVERY_TIMELINE_HOURLY_SQL, R.ORDERS_BY_COURIER_SQL, R.LINES_BY_WAREHOUSE_LOCATION_SQL)
