"""Declared schemas of every table.

Every read passes one of these, so an empty or missing table still has its
columns, and files written before a column existed read it as null.  All
fields are nullable.  Ids are 64-bit, money is ``decimal(18,2)``, discounts
are ``decimal(4,2)`` fractions; order and delivery times stay ISO-8601 text
in the documents and are parsed where they are used.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Delivery status texts the headline figures count, matched exactly.
DELIVERED = "Delivered"
PENDING = "Pending"

#: The shared account of customers who order without signing in.
GUEST_USER = 1

MONEY = T.DecimalType(18, 2)
DISCOUNT = T.DecimalType(4, 2)
#: Sums of money over many rows.
TOTAL_MONEY = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER = _struct(
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_time", T.StringType()),
    ("total_amount", MONEY),
    ("discount", DISCOUNT),
    ("quantity", T.IntegerType()),
    ("payment_type", T.StringType()),
)

ORDER_ITEM = _struct(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
)

ORDER_ITEMS = T.ArrayType(ORDER_ITEM, True)

DELIVERY = _struct(
    ("delivery_id", T.LongType()),
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("expected_time", T.StringType()),
    ("actual_time", T.StringType()),
    ("courier_id", T.LongType()),
)

#: One order document as it travels on the topic.
DOCUMENT = _struct(
    ("order", ORDER),
    ("order_items", ORDER_ITEMS),
    ("delivery", DELIVERY),
)

DOCUMENT_COLUMNS = ("order", "order_items", "delivery")

#: One record of the order topic (Kafka's record columns, offline as files).
STREAM_RECORD = _struct(
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("value", T.BinaryType()),
)

#: The live order store: one row per stored document.  ``batch_id`` is the
#: ingest micro-batch, stored as the partition folder ``batch_id=N``.
LIVE_ORDERS = _struct(
    ("_id", T.StringType()),
    ("order", ORDER),
    ("order_items", ORDER_ITEMS),
    ("delivery", DELIVERY),
    ("order_date", T.DateType()),
    ("archived", T.BooleanType()),
    ("_corrupt_record", T.StringType()),
    ("batch_id", T.LongType()),
)

#: One row per archive run that moved data.
ARCHIVE_SUMMARY = _struct(
    ("run_id", T.StringType()),
    ("total_orders", T.LongType()),
    ("total_value", T.DecimalType(28, 2)),
    ("avg_value", T.DoubleType()),
    ("min_value", MONEY),
    ("max_value", MONEY),
    ("archive_date", T.DateType()),
)

#: An exported order file: the three document pieces as JSON text.
ORDER_IMPORT = _struct(
    ("order", T.StringType()),
    ("order_items", T.StringType()),
    ("delivery", T.StringType()),
)

USERS = _struct(
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("location", T.StringType()),
    ("age", T.IntegerType()),
    ("signup_date", T.DateType()),
)

WAREHOUSES = _struct(
    ("warehouse_id", T.LongType()),
    ("location", T.StringType()),
    ("capacity", T.IntegerType()),
    ("manager_id", T.LongType()),
)

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("warehouse_id", T.LongType()),
)

COURIERS = _struct(
    ("courier_id", T.LongType()),
    ("name", T.StringType()),
    ("region", T.StringType()),
    ("rating", T.DoubleType()),
)

INVENTORY = _struct(
    ("product_id", T.LongType()),
    ("warehouse_id", T.LongType()),
    ("stock_quantity", T.IntegerType()),
    ("last_restock_time", T.TimestampType()),
)

DIMENSIONS = {
    "users": USERS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "couriers": COURIERS,
    "inventory": INVENTORY,
}

#: Every table the report and the archive job read.
TABLES = {
    "live_orders": LIVE_ORDERS,
    "archive_summary": ARCHIVE_SUMMARY,
    **DIMENSIONS,
}
