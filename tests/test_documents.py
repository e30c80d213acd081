"""Order documents on the edge-case set: decoding, explosion, pricing,
flattening and assembly."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import documents as D
from tests.conftest import BROKEN


def test_decode_keeps_one_row_per_record(records):
    docs = D.decode_orders(records)
    rows = {r["_id"]: r for r in docs.collect()}
    assert sorted(rows) == [f"orders:0:{i}" for i in range(1, 7)]
    bad = rows["orders:0:6"]
    assert bad["order"] is None and bad["order_items"] is None and bad["delivery"] is None
    assert bad["_corrupt_record"] == BROKEN
    assert rows["orders:0:1"]["_corrupt_record"] is None
    assert rows["orders:0:1"]["order"]["total_amount"] == Decimal("90.00")
    assert rows["orders:0:4"]["order_items"] == []


def test_decode_nulls_only_mistyped_fields(spark):
    # Made up for the test: an amount given as text and a product id as a
    # string, next to well-typed fields.
    doc = {"order": {"order_id": 7, "total_amount": "n/a", "payment_type": "Cash"},
           "order_items": [{"product_id": "12", "quantity": 2}], "channel": "web"}
    texts = [json.dumps(doc), "null", "[]", "", "{'order': {'order_id': 1}}", '{"order": {"order_id": 1',
             None]
    rows = [("orders", 1, i, None, None if t is None else t.encode()) for i, t in enumerate(texts)]
    docs = D.decode_orders(spark.createDataFrame(rows, schemas.STREAM_RECORD)).orderBy("_id").collect()
    good = docs[0]
    assert good["_corrupt_record"] is None
    assert good["order"]["order_id"] == 7 and good["order"]["total_amount"] is None
    assert good["order"]["payment_type"] == "Cash"
    assert good["order_items"][0]["product_id"] is None and good["order_items"][0]["quantity"] == 2
    for row, text in zip(docs[1:], texts[1:]):
        assert row["order"] is None and row["order_items"] is None and row["delivery"] is None
        assert row["_corrupt_record"] == text


def test_decode_replaces_invalid_utf8(spark):
    # Deliberately broken UTF-8, made up for the test.
    rows = [("orders", 0, 1, None, b'{"order": {"payment_type": "\xff"}}'), ("orders", 0, 2, None, b"\xfe\xff")]
    docs = D.decode_orders(spark.createDataFrame(rows, schemas.STREAM_RECORD)).orderBy("_id").collect()
    assert docs[0]["order"]["payment_type"] == "�"
    assert docs[1]["_corrupt_record"] == "��"


def test_corrupt_records_lists_only_undecodable(records):
    bad = D.corrupt_records(records).collect()
    assert [(r["partition"], r["offset"], r["raw_text"]) for r in bad] == [(0, 6, BROKEN)]


def test_explode_then_clean(live):
    items = D.explode_items(live)
    assert items.count() == 8
    assert D.clean_item_keys(items).count() == 5


def test_explode_positions(live):
    rows = D.explode_items(live).filter(F.col("_id") == "orders:0:1").orderBy("pos").collect()
    assert [(r["pos"], r["product_id"], r["quantity"]) for r in rows] == [(0, 1, 2), (1, 2, 1)]
    empty = D.explode_items(live).filter(F.col("_id") == "orders:0:4").collect()
    assert len(empty) == 1 and empty[0]["pos"] is None


def test_price_orders_counts_lines_not_units(spark):
    rows = [("a", {"order_id": 1, "discount": Decimal("0.10")},
             [{"product_id": 1, "quantity": 2, "price": Decimal("30.00")},
              {"product_id": 2, "quantity": 1, "price": Decimal("40.00")}]),
            ("b", {"order_id": 2, "discount": None}, [{"product_id": 1, "quantity": 1, "price": Decimal("5.00")}]),
            ("c", {"order_id": 3, "discount": Decimal("0.00")}, []),
            ("d", {"order_id": 4, "discount": Decimal("0.50")},
             [{"product_id": 1, "quantity": None, "price": Decimal("5.00")},
              {"product_id": 1, "quantity": 1, "price": Decimal("0.05")}])]
    df = spark.createDataFrame(rows, "_id string, order struct<order_id:bigint, discount:decimal(4,2)>, "
                                     "order_items array<struct<product_id:bigint, quantity:int, price:decimal(18,2)>>")
    got = {r["_id"]: (r["total_amount"], r["quantity"]) for r in D.price_orders(df).collect()}
    assert got == {"a": (Decimal("90.00"), 2), "b": (None, 1), "d": (Decimal("0.03"), 2)}


def test_flatten_names_parent_child(live):
    flat = D.flatten_structs(live)
    assert flat.columns[:3] == ["_id", "order_order_id", "order_user_id"]
    assert "order_items" in flat.columns and "delivery_courier_id" in flat.columns
    assert dict(flat.dtypes)["order_items"].startswith("array")


def test_assemble_round_trips_documents(live):
    # The law holds for documents whose lines are already in key order.
    docs = live.filter(F.col("order").isNotNull() & (F.col("_id") != "orders:0:3"))
    headers = docs.select("_id", "order.*")
    lines = docs.select("_id", F.explode("order_items").alias("i")).select("_id", "i.*")
    deliveries = docs.filter(F.col("delivery").isNotNull()).select("_id", "delivery.*")
    back = D.assemble_orders(headers, lines, deliveries)
    expected = docs.select("_id", "order", F.coalesce("order_items", F.array().cast(schemas.ORDER_ITEMS))
                           .alias("order_items"), "delivery")
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_assemble_sorts_lines_and_handles_missing_parts(spark):
    headers = spark.createDataFrame([("x", 1), ("y", 2)], "_id string, order_id long")
    lines = spark.createDataFrame([("x", 5, 1, 9, 1, None), ("x", 2, 1, 8, 1, None)],
                                  "_id string, order_item_id long, order_id long, product_id long, "
                                  "quantity int, price decimal(18,2)")
    deliveries = spark.createDataFrame([], "_id string, delivery_id long, order_id long, status string, "
                                           "expected_time string, actual_time string, courier_id long")
    out = {r["_id"]: r for r in D.assemble_orders(
        headers.select("_id", "order_id", *[F.lit(None).alias(c) for c in schemas.ORDER.fieldNames()[1:]]),
        lines, deliveries).collect()}
    assert [i["order_item_id"] for i in out["x"]["order_items"]] == [2, 5]
    assert out["y"]["order_items"] == [] and out["y"]["delivery"] is None


def test_line_joins(live, dims):
    lines = D.order_lines(live)
    enriched = {(r["_id"], r["pos"]): r for r in D.items_with_products(lines, dims["products"]).collect()}
    assert enriched[("orders:0:1", 0)]["name"] == "Lamp"
    assert enriched[("orders:0:3", 0)]["name"] is None
    sites = D.items_with_warehouses(lines, dims["products"], dims["warehouses"]).collect()
    assert len(sites) == 5
    assert {r["location"] for r in sites} == {"North", "South", None}
    priced = D.lines_with_prices(lines, dims["products"])
    assert priced.count() == 4
