"""Column functions: time parsing, money text, integer coercion, sizes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import columns as C


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_parse_time_accepts_iso_with_and_without_fraction(spark):
    assert _one(spark, C.parse_time, "2026-03-01T06:09:12.855281") == dt.datetime(2026, 3, 1, 6, 9, 12, 855281)
    assert _one(spark, C.parse_time, "2026-03-01T06:09:12") == dt.datetime(2026, 3, 1, 6, 9, 12)
    assert _one(spark, C.parse_time, "2026-03-01T06:09:12.25") == dt.datetime(2026, 3, 1, 6, 9, 12, 250000)


def test_parse_time_rejects_invalid_text(spark):
    for text in ["2026-02-30T10:00:00", "N/A", "yesterday", "", "2026-03-01", "2026-03-01 06:09:12", None]:
        assert _one(spark, C.parse_time, text) is None, text


def test_date_of_and_hour_of(spark):
    assert _one(spark, C.date_of, "2024-03-08T23:59:59") == dt.date(2024, 3, 8)
    hour = _one(spark, lambda c: C.hour_of(C.parse_time(c)), "2024-03-07T10:05:00.250000")
    assert hour == dt.datetime(2024, 3, 7, 10, 0)


def test_format_money_rounds_half_up(spark):
    cases = {"1234.5": "$1,234.50", "0": "$0.00", "0.005": "$0.01", "2.675": "$2.68",
             "1234567.125": "$1,234,567.13"}
    for value, text in cases.items():
        assert _one(spark, C.format_money, Decimal(value), "decimal(20,3)") == text


def test_half_up_quotient_is_exact(spark):
    df = spark.createDataFrame([(Decimal("190.00"), 6), (Decimal("0.05"), 2), (Decimal("1.00"), 0),
                                (Decimal("-0.05"), 2), (Decimal("10.00"), 3)],
                               "a decimal(38,2), n long")
    got = [r[0] for r in df.select(C.half_up_quotient("a", "n")).collect()]
    assert got == [Decimal("31.67"), Decimal("0.03"), Decimal("0.00"), Decimal("-0.03"), Decimal("3.33")]


def test_coerce_int_truncates_numeric_text(spark):
    df = spark.createDataFrame([("7.9",), ("12",), ("x",), (None,), ("-3.2",)], "v string")
    assert [r[0] for r in df.select(C.coerce_int("v")).collect()] == [7, 12, None, None, -3]


def test_safe_ratio_is_zero_without_denominator(spark):
    df = spark.createDataFrame([(10, 4), (3, 0), (1, None)], "a long, b long")
    assert [r[0] for r in df.select(C.safe_ratio("a", "b")).collect()] == [2.5, 0.0, 0.0]


def test_iso_text_shows_fraction_only_when_present(spark):
    ts = F.to_timestamp(F.col("v"))
    df = spark.createDataFrame([("2024-03-07 10:05:00",), ("2024-03-07 10:05:00.000250",)], "v string")
    assert [r[0] for r in df.select(C.iso_text(ts)).collect()] == [
        "2024-03-07T10:05:00", "2024-03-07T10:05:00.000250"]


def test_delivery_times_add_hours_then_minutes(spark):
    df = spark.createDataFrame([("2024-03-07T10:05:00", 24, -30)], "t string, h int, m int")
    expected, actual = C.delivery_times(C.parse_time("t"), "h", "m")
    row = df.select(expected, actual).first()
    assert tuple(row) == ("2024-03-08T10:05:00", "2024-03-08T09:35:00")


def test_row_bytes_grows_with_content(spark):
    df = spark.createDataFrame([(1, "a"), (1, "abcdef"), (None, None)], "k int, s string")
    sizes = [r[0] for r in df.select(C.row_bytes("k", "s")).collect()]
    assert sizes == [len('{"k":1,"s":"a"}'), len('{"k":1,"s":"abcdef"}'), len("{}")]


def test_unflagged_keeps_false_and_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "archived boolean")
    assert df.filter(C.unflagged()).count() == 2


def _read_json(spark, texts, dtype):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", "t", C.parse_json("t", dtype).alias("p"))
    rows = parsed.select("i", C.json_value("p", "t", dtype).alias("v")).orderBy("i").collect()
    return [row["v"] for row in rows]


def test_only_one_whole_json_value_is_read(spark):
    good = '{"a": 1}'
    a = T.StructType([T.StructField("a", T.LongType())])
    texts = [good, f" {good}\n", "{}", f"{good} junk", good + good, f"{good},{good}", good + "}", good + ', "y": {}',
             good + '], "x": [1', good[:-1], "{'a': 1}", "null", "[]", "3", '"a"', "", None]
    assert [v and v["a"] if v is None or v["a"] else "empty" for v in _read_json(spark, texts, a)] == [1, 1, "empty"] + [None] * 14
    lists = ["[]", f"[{good}]", f"[{good}],[{good}]", f'[{good}],"x":1', f"[{good}]]", good, "[1", "null"]
    assert [None if v is None else [x["a"] for x in v] for v in _read_json(spark, lists, T.ArrayType(a))] == [[], [1]] + [None] * 6


def test_members_take_only_their_own_json_type(spark):
    dtype = T.StructType([T.StructField("text", T.StringType()), T.StructField("money", T.DecimalType(18, 2)), T.StructField("n", T.LongType())])
    texts = ['{"text": "5", "money": 12.5, "n": 1}', '{"text": 5, "money": "12.50", "n": "1"}', '{"text": {"a": 1}, "money": 7, "n": 2}',
             '{"text": "", "money": 1e2, "n": 2.5}', '{"text": null, "money": true}']
    assert [tuple(v) for v in _read_json(spark, texts, dtype)] == [
        ("5", Decimal("12.50"), 1), (None, None, None), (None, Decimal("7.00"), 2), ("", Decimal("100.00"), None), (None, None, None)]


class _Context:
    def __init__(self, master):
        self.master, self._dir = master, None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = f"file:{path}/ctx"


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.sparkContext, self.conf = _Context(master), _Conf()


def test_shared_root_falls_back_only_on_a_local_master():
    import pytest

    from orderlake.session import shared_root, work_dir
    local = _Session("local[2]")
    root = shared_root(local)
    assert root.startswith("file:/") and shared_root(local) == root
    assert work_dir(local, "x").startswith(root + "/orderlake/x-")
    with pytest.raises(RuntimeError):
        shared_root(_Session("spark://cluster:7077"))
