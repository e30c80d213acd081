"""Jobs without a SQL statement, checked against plain Python over the same
rows (small folders only): decodability, size estimate, money text,
retention totals and pricing."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlake.plans import reports, retention
from orderlake.session import table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _python_decodable(value: bytes | None) -> bool:
    if value is None:
        return False
    try:
        doc = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return False
    return isinstance(doc, dict)


def _plain(value):
    if isinstance(value, Decimal):
        return value
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


class _Plain(json.JSONEncoder):
    def default(self, o):
        if isinstance(o, Decimal):
            return float(o)
        return super().default(o)


def test_size_estimate_within_five_percent_of_python(spark, folder):
    dated = retention.orders_with_order_date(spark, folder)
    live = spark.read.parquet(table_path(folder, "live_orders")).drop("order_date").join(dated, "_id")
    total = 0
    for row in live.collect():
        if row["archived"] is True:
            continue
        doc = {k: _plain(v) for k, v in row.asDict(recursive=True).items() if v is not None}
        total += len(json.dumps(doc, separators=(",", ":"), ensure_ascii=False, cls=_Plain).encode("utf-8"))
    got = retention.live_size_estimate(spark, folder).first()["size_bytes"]
    assert abs(got - total) <= 0.05 * total


def _dollars(x: Decimal) -> str:
    return "${:,.2f}".format(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_formatted_kpis_match_python_formatting(spark, folder):
    figures = reports.report_kpis(spark, folder).first()
    text = reports.formatted_kpis(spark, folder).first()
    assert text["total_revenue_text"] == _dollars(figures["total_revenue"])
    exact = (figures["total_revenue"] / figures["total_orders"]) if figures["total_orders"] else Decimal(0)
    assert text["avg_order_value_text"] == _dollars(exact)
    assert (text["total_orders"], text["delivered"], text["pending"]) == (
        figures["total_orders"], figures["delivered"], figures["pending"])


def test_retention_keeps_headline_totals(spark, folder):
    before = reports.report_kpis(spark, folder).first()
    after = retention.kpis_after_retention(spark, folder).first()
    assert (after["total_orders"], after["total_revenue"]) == (before["total_orders"], before["total_revenue"])


def test_price_orders_match_python(spark, folder):
    rows = spark.read.parquet(table_path(folder, "live_orders")).collect()
    expected = {}
    for r in rows:
        items = r["order_items"] or []
        if not items:
            continue
        gross = sum((i["price"] * i["quantity"] for i in items
                     if i["price"] is not None and i["quantity"] is not None), Decimal(0))
        discount = r["order"]["discount"] if r["order"] else None
        total = None if discount is None else (gross * (1 - discount)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected[r["_id"]] = (r["order"]["order_id"] if r["order"] else None, total, len(items))
    got = {r["_id"]: (r["order_id"], r["total_amount"], r["quantity"])
           for r in reports.price_orders(spark, folder).collect()}
    assert got == expected


def _fit(value, dtype):
    """A JSON value as the declared type, or None when it does not fit."""
    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(_fit(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None
        return tuple(_fit(v, dtype.elementType) for v in value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        bound = 2 ** 63 if isinstance(dtype, T.LongType) else 2 ** 31
        ok = isinstance(value, int) and not isinstance(value, bool) and -bound <= value < bound
        return value if ok else None
    if isinstance(dtype, T.DecimalType):
        if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
            return None
        q = Decimal(value).quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
        return q if len(q.as_tuple().digits) <= dtype.precision else None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else None
    raise TypeError(dtype)


def _rows(value):
    if value is None:
        return None
    if isinstance(value, list):
        return tuple(_rows(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_rows(v) for v in value)
    return value
