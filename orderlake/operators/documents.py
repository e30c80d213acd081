"""Order documents: decoding, flattening, line explosion and line joins.

All steps are narrow projections or equi-joins; per-order work on the
nested line array (pricing) uses Spark's array functions so it needs no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions import columns as C


def record_id(topic: Column | str = "topic", partition: Column | str = "partition",
              offset: Column | str = "offset") -> Column:
    """Store id of a topic record: ``topic:partition:offset``.

    Derived from the record's position, so a replayed micro-batch produces
    the same ids and a resent payload gets a new one.
    """
    return F.concat_ws(":", F.col(topic) if isinstance(topic, str) else topic,
                       F.col(partition).cast("string") if isinstance(partition, str) else partition,
                       F.col(offset).cast("string") if isinstance(offset, str) else offset)


def _with_document(staged: DataFrame, text: str) -> DataFrame:
    """Add ``_doc``, the typed document of a JSON text; null if the text is not
    one JSON object."""
    parsed = staged.select("*", C.parse_json(text, schemas.DOCUMENT).alias("_parsed"))
    return parsed.select(*staged.columns, C.json_value("_parsed", text, schemas.DOCUMENT).alias("_doc"))


def decode_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records into typed nested order documents.

    One row per record; resent payloads stay separate rows.  ``_id`` is
    ``topic:partition:offset``.  Undecodable payloads give null ``order``,
    ``order_items`` and ``delivery`` and keep their text in
    ``_corrupt_record`` (null for a null payload).  ``keep`` names record
    columns to carry along (such as ``timestamp``).
    """
    staged = _with_document(raw.select(
        record_id().alias("_id"),
        C.payload_text("value").alias("_text"),
        *keep,
    ), "_text")
    doc = F.col("_doc")
    return staged.select(
        "_id",
        *[doc[name].alias(name) for name in schemas.DOCUMENT_COLUMNS],
        F.when(doc.isNull(), F.col("_text")).alias("_corrupt_record"),
        *keep,
    )


def corrupt_records(raw: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded as an order document, with
    their position, arrival time and raw text, for quarantine."""
    text = C.payload_text("value")
    staged = _with_document(raw.select("partition", "offset", "timestamp", text.alias("raw_text")),
                            "raw_text")
    return staged.filter(F.col("_doc").isNull()).select("partition", "offset", "timestamp", "raw_text")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten struct columns recursively into ``parent_child`` columns;
    arrays and other columns stay as they are.  One projection."""
    def walk(field: T.StructField, path: list[str]) -> list[Column]:
        if isinstance(field.dataType, T.StructType):
            out: list[Column] = []
            for child in field.dataType.fields:
                out.extend(walk(child, path + [child.name]))
            return out
        ref = F.col(".".join(f"`{p}`" for p in path))
        return [ref.alias(sep.join(path))]

    cols: list[Column] = []
    for field in df.schema.fields:
        cols.extend(walk(field, [field.name]))
    return df.select(*cols)


ITEM_FIELDS = tuple(schemas.ORDER_ITEM.fieldNames())


def explode_items(orders: DataFrame, keep: tuple[str, ...] = ("_id",),
                  outer: bool = True, fields: tuple[str, ...] = ITEM_FIELDS) -> DataFrame:
    """One row per order line beside its order, with ``pos`` its 0-based
    position.  With ``outer``, an empty or null list gives one row with null
    ``pos`` and line fields; otherwise such orders give no row.

    When only some line fields are wanted, the arrays of just those fields
    are zipped before exploding, so the Parquet scan reads only them.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    if tuple(fields) == ITEM_FIELDS:
        source = F.col("order_items")
    else:
        source = F.arrays_zip(*[F.col(f"order_items.{f}") for f in fields])
    lines = orders.select(*keep, gen(source).alias("pos", "_item"))
    return lines.select(*keep, "pos", *[F.col("_item")[f].alias(f) for f in fields])


def clean_item_keys(items: DataFrame, key: str = "product_id") -> DataFrame:
    """Lines with a usable integer product key; lines whose key is missing
    or not a number drop out."""
    dtype = items.schema[key].dataType
    return (items.withColumn(key, C.coerce_int(key, dtype))
                 .filter(F.col(key).isNotNull()))


def order_lines(orders: DataFrame, keep: tuple[str, ...] = ("_id",),
                fields: tuple[str, ...] = ("product_id", "quantity", "price")) -> DataFrame:
    """Order lines with a product key: the input of every line metric."""
    return clean_item_keys(explode_items(orders, keep, outer=False, fields=fields))


def normalize_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Turn dimension keys into 64-bit integers, also from text with white
    space around it.  A key that is null, empty or not a whole number stops the
    job: a dimension with a broken key would silently lose its rows in joins."""
    def integer(name: str) -> Column:
        text = C.strip_space(F.col(name).cast("string"))
        bad = F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), F.coalesce(text, F.lit("null"))))
        number = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))
        return F.coalesce(number, bad.cast("long"))
    return df.select(*[integer(c).alias(c) if c in keys else F.col(c) for c in df.columns])


def filter_status(orders: DataFrame, status: str) -> DataFrame:
    """Orders whose delivery status equals ``status`` exactly."""
    return orders.filter(F.col("delivery.status") == F.lit(status))


def items_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their catalog product; unknown products keep null columns.

    The catalog's ``price`` is renamed ``list_price`` so the line's own price
    stays as ``price``.  Adaptive execution picks broadcast or shuffle from
    the measured catalog size and splits hot product keys.
    """
    catalog = products.select("product_id", "name", "category",
                              F.col("price").alias("list_price"), "warehouse_id")
    return lines.join(catalog, "product_id", "left")


def items_with_warehouses(lines: DataFrame, products: DataFrame,
                          warehouses: DataFrame) -> DataFrame:
    """Lines carried through their product to its warehouse; unmatched lines
    keep null warehouse columns."""
    catalog = products.select("product_id", "warehouse_id")
    sites = warehouses.select("warehouse_id", "location", "capacity")
    return lines.join(catalog, "product_id", "left").join(sites, "warehouse_id", "left")


def lines_with_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products with the catalog price copied on."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    return (lines.withColumnRenamed("price", "line_price")
                 .join(catalog, "product_id", "inner"))


def inventory_with_warehouse(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Stock lines of known products with the product's catalog warehouse."""
    catalog = products.select("product_id", F.col("warehouse_id").alias("product_warehouse_id"))
    return stock.join(catalog, "product_id", "inner")


def price_orders(orders: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines.

    gross = sum of price x quantity over the lines (lines missing either add
    nothing); total = gross x (1 - discount), rounded once to cents, null
    without a discount; quantity = number of lines, not units.  Orders
    without lines give no row.  The sum runs over the nested array inside
    each row, so there is no explode and no shuffle.
    """
    money = T.DecimalType(28, 2)
    zero = F.lit(0).cast(money)
    gross = F.aggregate(
        "order_items", zero,
        lambda acc, item: (acc + F.coalesce((item["price"] * item["quantity"]).cast(money),
                                            zero)).cast(money))
    return (orders.filter(F.size("order_items") > 0)
                  .select("_id",
                          F.col("order.order_id").alias("order_id"),
                          C.apply_discount(gross, F.col("order.discount")).alias("total_amount"),
                          F.size("order_items").alias("quantity")))


def delivery_schedule(offsets: DataFrame, time_col: str = "order_time",
                      hours_col: str = "hours", minutes_col: str = "minutes",
                      keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Expected and actual delivery times from an order time and offsets.

    expected = order time + ``hours``; actual = expected + ``minutes`` (may
    be negative).  Both as ISO text with a fraction only when it is not
    zero.  Rows whose time does not parse or whose offsets are null give no
    row.
    """
    ts = C.parse_time(time_col)
    dated = offsets.select(*keep, ts.alias("_ts"), hours_col, minutes_col).filter(
        F.col("_ts").isNotNull() & F.col(hours_col).isNotNull() & F.col(minutes_col).isNotNull())
    expected, actual = C.delivery_times("_ts", hours_col, minutes_col)
    return dated.select(*keep, expected.alias("expected_time"), actual.alias("actual_time"))


def assemble_orders(headers: DataFrame, lines: DataFrame,
                    deliveries: DataFrame, key: str = "_id") -> DataFrame:
    """Nest flat headers, lines and deliveries into order documents.

    Matched on the store id ``key`` (order ids repeat).  Lines are gathered
    per order and sorted by ``order_item_id`` then ``product_id``; an order
    without lines gets an empty list, one without a delivery a null
    delivery.  The line aggregate is hash-partitioned on ``key``, and the
    joins reuse that partitioning.
    """
    item_fields = schemas.ORDER_ITEM.fieldNames()
    gathered = (lines.groupBy(key)
                     .agg(F.sort_array(F.collect_list(F.struct(
                         F.col("order_item_id").alias("_k1"),
                         F.col("product_id").alias("_k2"),
                         F.struct(*item_fields).alias("_item")))).alias("_lines"))
                     .select(key, F.transform("_lines", lambda x: x["_item"]).alias("order_items")))
    delivery_fields = schemas.DELIVERY.fieldNames()
    sent = deliveries.select(key, F.struct(*delivery_fields).alias("delivery"))
    order_fields = schemas.ORDER.fieldNames()
    docs = (headers.select(key, F.struct(*order_fields).alias("order"))
                   .join(gathered, key, "left")
                   .join(sent, key, "left"))
    empty = F.array().cast(schemas.ORDER_ITEMS)
    return docs.select(key, "order",
                       F.coalesce(F.col("order_items"), empty).alias("order_items"),
                       "delivery")
