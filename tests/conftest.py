"""Shared fixtures: one local Spark session, the table folders, DuckDB views,
and a small hand-built order set with the edge cases the jobs must handle."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from orderlake import schemas
from orderlake.session import RECOMMENDED_CONF

TABLE_NAMES = ("live_orders", "archive_summary", "users", "products", "warehouses",
               "couriers", "inventory", "order_messages", "order_imports")


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]").appName("orderlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalize(value):
    """Comparable form of a Spark or DuckDB value."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def same_rows(a, b) -> bool:
    """Equal as bags of rows, via ``exceptAll`` both ways."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# -- the edge-case order set --------------------------------------------------------------
#
# Six topic messages, made up for the tests.  They cover a time with and
# without a fraction, an unknown key on a line, an empty and a null-keyed
# line, an unknown product and courier, a null amount, payment type and
# courier, and one payload that is not JSON.

MESSAGES = [
    {"order": {"order_id": 1, "order_time": "2024-03-07T10:05:00.250000", "total_amount": 90.00,
               "payment_type": "Credit Card"},
     "order_items": [{"product_id": 1, "quantity": 2, "event_time": "x"}, {"product_id": 2, "quantity": 1}],
     "delivery": {"status": "Delivered", "courier_id": 1}},
    {"order": {"order_id": 2, "order_time": "2024-03-08T23:59:59", "total_amount": 30.00,
               "payment_type": "Wallet"},
     "order_items": [{"product_id": 3, "quantity": 3}],
     "delivery": {"status": "Pending", "courier_id": 2}},
    {"order": {"order_id": 3, "order_time": "2024-03-09T00:00:00", "total_amount": 50.00,
               "payment_type": "Credit Card"},
     "order_items": [{"product_id": 99, "quantity": 5}, {"product_id": None, "quantity": 1}],
     "delivery": {"status": "Shipped", "courier_id": 77}},
    {"order": {"order_id": 4, "order_time": "2024-03-10T08:15:00", "total_amount": 20.00,
               "payment_type": "Cash"},
     "order_items": [],
     "delivery": {"status": "Delivered", "courier_id": 1}},
    {"order": {"order_id": 5, "order_time": "2024-03-10T08:45:00", "total_amount": None,
               "payment_type": None},
     "order_items": [{"product_id": 4, "quantity": 1}],
     "delivery": {"status": "Delivered", "courier_id": None}},
]
BROKEN = "{not json"


def message_texts() -> list[str]:
    return [json.dumps(m) for m in MESSAGES] + [BROKEN]


@pytest.fixture()
def records(spark):
    """The six messages as topic records at offsets 1..6 of partition 0."""
    rows = [("orders", 0, i + 1, dt.datetime(2024, 3, 11, 0, 0, i), text.encode("utf-8"))
            for i, text in enumerate(message_texts())]
    return spark.createDataFrame(rows, schemas.STREAM_RECORD)


@pytest.fixture()
def live(spark, records):
    """The six messages as a live table with unset flags."""
    from pyspark.sql import functions as F

    from orderlake.operators.documents import decode_orders
    decoded = decode_orders(records)
    return decoded.select(
        "_id", *schemas.DOCUMENT_COLUMNS,
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("boolean").alias("archived"),
        "_corrupt_record", F.lit(1).cast("long").alias("batch_id"))


@pytest.fixture()
def dims(spark):
    products = spark.createDataFrame(
        [(1, "Lamp", None, None, None, 1), (2, "Desk", None, None, None, 2),
         (3, "Lamp", None, None, None, 1), (4, "Mug", None, None, None, 9)], schemas.PRODUCTS)
    warehouses = spark.createDataFrame([(1, "North", None, None), (2, "South", None, None)],
                                       schemas.WAREHOUSES)
    couriers = spark.createDataFrame([(1, "Ann", None, None), (2, "Bo", None, None),
                                      (3, "Cy", None, None)], schemas.COURIERS)
    return {"products": products, "warehouses": warehouses, "couriers": couriers,
            "archive_summary": spark.createDataFrame([], schemas.ARCHIVE_SUMMARY)}


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
