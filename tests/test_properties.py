"""Property checks of the column functions against plain Python, one Spark
job per generated batch."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions import columns as C

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

cents = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=2,
                    allow_nan=False, allow_infinity=False)


def _dollars(x: Decimal) -> str:
    return "$" + f"{x.quantize(Decimal('0.01'), rounding=ROUND_HALF_UP):,.2f}"


@SETTINGS
@given(st.lists(cents, min_size=1, max_size=50))
def test_format_money_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    got = [r[0] for r in df.select(C.format_money("v")).collect()]
    assert got == [_dollars(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(cents, st.integers(min_value=0, max_value=10**9)), min_size=1, max_size=50))
def test_half_up_quotient_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(38,2), n long")
    got = [r[0] for r in df.select(C.half_up_quotient("a", "n")).collect()]
    expected = [(a / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n else Decimal("0.00")
                for a, n in pairs]
    assert got == expected


moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31))


@SETTINGS
@given(st.lists(moments, min_size=1, max_size=50))
def test_iso_text_and_parse_time_round_trip(spark, values):
    texts = [v.isoformat() for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(C.parse_time("t").alias("ts")).select("ts", C.iso_text("ts").alias("back")).collect()
    assert [r["ts"] for r in rows] == values
    assert [r["back"] for r in rows] == texts
