"""Dashboard metrics on the edge-case set, and the one-snapshot report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.operators import metrics as M
from orderlake.plans.dashboard import order_report, stack_report


def test_kpis_count_corrupt_rows_and_skip_null_amounts(live, dims):
    row = M.kpis(live, dims["archive_summary"]).first()
    assert row["total_orders"] == 6
    assert row["total_revenue"] == Decimal("190.00")
    assert abs(row["avg_order_value"] - 190 / 6) < 1e-12
    assert (row["delivered"], row["pending"]) == (3, 1)


def test_kpis_with_summary_and_empty_tables(spark, live, dims):
    # Made-up summary rows: one run written twice, one with no amounts.
    summary = spark.createDataFrame(
        [("r1", 2, Decimal("120.00"), 60.0, Decimal("30.00"), Decimal("90.00"), dt.date(2024, 3, 10)),
         ("r1", 2, Decimal("120.00"), 60.0, Decimal("30.00"), Decimal("90.00"), dt.date(2024, 3, 10)),
         ("r2", 1, None, None, None, None, dt.date(2024, 3, 11))],
        dims["archive_summary"].schema)
    row = M.kpis(live, summary).first()
    assert (row["total_orders"], row["total_revenue"]) == (11, Decimal("430.00"))
    empty = M.kpis(live.limit(0), dims["archive_summary"]).first()
    assert tuple(empty) == (0, Decimal("0.00"), 0.0, 0, 0)
    archive_only = M.kpis(live.limit(0), summary).first()
    assert (archive_only["total_orders"], archive_only["delivered"]) == (5, 0)


def test_formatted_kpis(live, dims):
    row = M.formatted_kpis(M.kpis(live, dims["archive_summary"])).first()
    assert row["total_revenue_text"] == "$190.00"
    assert row["avg_order_value_text"] == "$31.67"


def test_payment_breakdown_orders_by_count_then_type(live):
    rows = [tuple(r) for r in M.payment_breakdown(live).collect()]
    assert [(t, n) for t, n, _ in rows] == [("Credit Card", 2), ("Cash", 1), ("Wallet", 1)]
    assert abs(sum(s for _, _, s in rows) - 1.0) < 1e-12


def test_units_merge_same_named_products(live, dims):
    got = {r["name"]: r["units"] for r in M.units_by_product(live, dims["products"]).collect()}
    assert got == {"Lamp": 5, "Desk": 1, "Mug": 1}
    top = [tuple(r) for r in M.top_products(live, dims["products"], k=2).collect()]
    assert top == [(1, "Lamp", 5), (2, "Desk", 1)]


def test_units_all_null_quantities_give_zero(spark, dims):
    rows = [("a", [{"product_id": 2, "quantity": None}])]
    orders = spark.createDataFrame(rows, "_id string, order_items array<struct<product_id:bigint, quantity:int>>")
    assert [tuple(r) for r in M.units_by_product(orders, dims["products"]).collect()] == [("Desk", 0)]


def test_delivery_timeline_without_gap_filling(live):
    rows = [tuple(r) for r in M.delivery_timeline(live).collect()]
    assert rows == [(dt.datetime(2024, 3, 7, 10), "Delivered", 1),
                    (dt.datetime(2024, 3, 8, 23), "Pending", 1),
                    (dt.datetime(2024, 3, 9, 0), "Shipped", 1),
                    (dt.datetime(2024, 3, 10, 8), "Delivered", 2)]


def test_orders_by_courier_keeps_known_couriers(live, dims):
    rows = [tuple(r) for r in M.orders_by_courier(live, dims["couriers"]).collect()]
    assert rows == [(1, "Ann", 2), (2, "Bo", 1)]


def test_lines_by_warehouse_counts_lines(live, dims):
    rows = [tuple(r) for r in M.lines_by_warehouse(live, dims["products"], dims["warehouses"]).collect()]
    assert rows == [("North", 2), ("South", 1)]


def test_has_data(spark, live, dims):
    assert M.has_data(live, dims["archive_summary"]).first()["has_data"] is True
    assert M.has_data(live.limit(0), dims["archive_summary"]).first()["has_data"] is False


def test_report_matches_single_metrics(live, dims):
    tables = {"live_orders": live, **dims}
    report = order_report(tables)
    assert tuple(report["kpis"].first()) == tuple(M.kpis(live, dims["archive_summary"]).first())
    assert report["payment"].collect() == M.payment_breakdown(live).collect()
    assert report["timeline"].collect() == M.delivery_timeline(live).collect()
    assert report["couriers"].collect() == M.orders_by_courier(live, dims["couriers"]).collect()
    assert report["top_products"].collect() == M.top_products(live, dims["products"]).collect()
    assert (report["warehouse_lines"].collect()
            == M.lines_by_warehouse(live, dims["products"], dims["warehouses"]).collect())
    stacked = stack_report(report)
    assert stacked.filter("section = 'kpis'").count() == 5


def test_report_on_empty_live_table(live, dims, spark):
    report = order_report({"live_orders": live.limit(0), **dims})
    assert report["kpis"].first()["total_orders"] == 0
    assert report["payment"].count() == 0 and report["timeline"].count() == 0
