"""Round trips of the exchange formats on the odd rows, and the import of
hand-made cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.documents import decode_orders
from orderlake.sources import files
from orderlake.sources.tables import read_named
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _documents(spark, folder):
    return (read_named(spark, folder, "live_orders").filter(F.col("order").isNotNull())
            .select("_id", *schemas.DOCUMENT_COLUMNS))


@pytest.mark.parametrize("name", sorted(schemas.DIMENSIONS))
def test_dimension_csv_round_trip(spark, odd, scratch, name):
    table = read_named(spark, odd, name)
    back = files.dimension_csv(table, f"{scratch}/{name}", schemas.DIMENSIONS[name])
    assert same_rows(back, table)


def test_dimension_csv_keeps_awkward_text(spark, scratch):
    # Made-up names with white space, commas, quotes, a newline and accents.
    rows = [(1, " padded ", "A,B", None, None, None), (2, 'say "hi"', "", None, None, None),
            (3, "two\nlines", "Ünïcödé", None, None, None), (4, None, "x" * 5000, None, None, None)]
    table = spark.createDataFrame(rows, schemas.PRODUCTS)
    assert same_rows(files.dimension_csv(table, f"{scratch}/p", schemas.PRODUCTS), table)


def test_import_parses_cells_and_counts_bad_ones(spark, scratch):
    # Made-up cells: valid, padded with new lines, cut off, single-quoted,
    # empty, null, and a lone object where a list belongs.
    rows = [('{"order_id": 1, "total_amount": "n/a", "channel": "web"}', '[{"product_id": "9", "quantity": 2}]', ""),
            ('\n  {"order_id": 2}  \n', "[]", '{"status": "Pending"}'),
            ('{"order_id": 3', "[{'product_id': 1}]", None),
            ("{'order_id': None}", '{"product_id": 1}', '{"status": "Shipped"'),
            (None, None, None)]
    path = f"{scratch}/orders.csv"
    files.write_csv(spark.createDataFrame(rows, schemas.ORDER_IMPORT), path, quote_all=True)
    got = files.import_orders_csv(spark, path).collect()
    by_id = {r["order"]["order_id"] if r["order"] else None: r for r in got}
    assert len(got) == 5
    first = by_id[1]
    assert first["order"]["total_amount"] is None and first["bad_cells"] == 0
    assert first["order_items"][0]["product_id"] is None and first["order_items"][0]["quantity"] == 2
    assert first["delivery"] is None
    second = by_id[2]
    assert second["order_items"] == [] and second["delivery"]["status"] == "Pending"
    assert sorted(r["bad_cells"] for r in got) == [0, 0, 0, 2, 3]


def test_kafka_options_default_and_yield_to_the_caller():
    from orderlake.sources.topic import kafka_options
    opts = kafka_options(64, {"kafka.bootstrap.servers": "b:9092"})
    assert opts["subscribe"] == "orders" and opts["minPartitions"] == "64"
    assert opts["startingOffsets"] == "earliest"
    own = kafka_options(64, {"subscribePattern": "orders-.*", "minPartitions": "8"})
    assert "subscribe" not in own and own["minPartitions"] == "8"
