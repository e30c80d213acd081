"""Column expressions shared by batch and streaming jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas

#: ISO-8601 date-time without zone, with an optional fraction of one to six
#: digits.  Order, expected and actual times all use it.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

#: JSON reader settings: strict quoting, so single-quoted literals are invalid.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """UTF-8 text of a binary payload; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


#: Field of the mark that follows a text when it is parsed.
_END = "_end"


def _as_written(dtype: T.DataType) -> T.DataType:
    """The type with text and decimals as variants, which remember how the JSON
    wrote them."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_written(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_written(dtype.elementType))
    return T.VariantType() if isinstance(dtype, (T.StringType, T.DecimalType)) else dtype


def _typed(value: Column, dtype: T.DataType) -> Column:
    """Text only from JSON strings, and decimals only from JSON numbers."""
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda item: _typed(item, dtype.elementType))
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.DecimalType):
        number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return F.when(number, F.try_variant_get(value, "$", dtype.simpleString()))
    return value


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_json(text: Column | str, dtype: T.DataType) -> Column:
    """Parse a text that should be one JSON object (or array, by ``dtype``).

    The text becomes the first element of an array whose second element is a
    mark made from the text.  Only if the text is one whole JSON value is the
    mark found in its place.  :func:`json_value` turns the result into the
    typed value; keep the two in separate projections, so that the text is
    parsed once.
    """
    t = _col(text)
    record = _as_written(dtype.elementType if isinstance(dtype, T.ArrayType) else dtype)
    marked = T.StructType([*record.fields, T.StructField(_END, T.StringType())])
    opening, closing = ('[{"', '"}]') if isinstance(dtype, T.ArrayType) else ('{"', '"}')
    element = T.ArrayType(marked) if isinstance(dtype, T.ArrayType) else marked
    schema = T.StructType([T.StructField("v", T.ArrayType(element))])
    wrapped = F.concat(F.lit('{"v":['), t, F.lit(f',{opening}{_END}":"'), _mark(t), F.lit(f"{closing}]}}"))
    return F.from_json(wrapped, schema, JSON_OPTIONS)["v"]


def json_value(parsed: Column | str, text: Column | str, dtype: T.DataType) -> Column:
    """The typed value of a text parsed with :func:`parse_json`.

    Null when the text is absent, malformed, followed by anything else, or
    another kind of JSON value.  Unknown keys are ignored, a missing key is
    null, and a member whose JSON value does not fit its type is null on its
    own: text takes only strings, and decimals only numbers.
    """
    value, end = F.get(_col(parsed), F.lit(0)), F.get(_col(parsed), F.lit(1))
    if isinstance(dtype, T.ArrayType):
        end = F.get(end, F.lit(0))
    whole = (F.size(_col(parsed)) == 2) & (end[_END] == _mark(_col(text)))
    return F.when(whole, _typed(value, dtype))


def strip_space(text: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def encode_json(c: Column | str) -> Column:
    """Compact JSON text of a struct or array; null fields are left out."""
    return F.to_json(_col(c))


def parse_time(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 text in the session zone (UTC), or null when
    the text is absent, empty, impossible (Feb 30) or not a date-time."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_PATTERN))


def date_of(text: Column | str) -> Column:
    """Calendar date of an ISO-8601 date-time text, or null."""
    return F.to_date(parse_time(text))


def hour_of(ts: Column | str) -> Column:
    """Start of the hour."""
    return F.date_trunc("hour", _col(ts))


def cutoff_date(as_of: Column | str, days: int) -> Column:
    """The archive cutoff: ``as_of`` less whole days."""
    base = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.date_sub(base, days)


def coerce_int(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """A 64-bit integer key, or null when the value is not a number.

    Text such as ``"7.9"`` truncates to 7; numeric input is cast directly.
    """
    c = _col(c)
    if dtype is not None and not isinstance(dtype, T.StringType):
        return c.try_cast("long")
    return F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, or 0 when ``b`` is 0 or null."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")),
                      F.lit(0.0))


def format_money(amount: Column | str) -> Column:
    """Dollar text: ``$1,234.50``, rounded half up to cents first.

    ``format_number`` alone rounds half to even, so the value is rounded to
    two places before it is formatted.
    """
    cents = F.round(_col(amount).cast(schemas.TOTAL_MONEY), 2)
    return F.concat(F.lit("$"), F.format_number(cents, 2))


def half_up_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to cents, exactly.

    Works in whole cents with integral division, so no binary or
    intermediate decimal rounding can move a tie.  0 when the denominator is
    0 or null.
    """
    cents = (_col(numerator).cast(schemas.TOTAL_MONEY) * 100).cast("decimal(38,0)")
    n = _col(denominator).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(cents) * 2 + n, n * 2)
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    rounded = F.when(n > 0, signed.cast("decimal(38,0)") / 100)
    return F.coalesce(rounded.cast(schemas.TOTAL_MONEY),
                      F.lit(0).cast(schemas.TOTAL_MONEY))


def apply_discount(gross: Column | str, rate: Column | str) -> Column:
    """``gross * (1 - rate)`` rounded once, half up, to cents."""
    return F.round(_col(gross) * (F.lit(1) - _col(rate)), 2).cast(schemas.MONEY)


def iso_text(ts: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS``, followed by ``.`` and six
    digits only when the microseconds are not zero."""
    ts = _col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def delivery_times(order_ts: Column | str, hours: Column | str,
                   minutes: Column | str) -> tuple[Column, Column]:
    """Expected time = order time + hours; actual = expected + minutes (may
    be negative, so earlier).  Both as ISO text."""
    expected = F.timestamp_add("HOUR", _col(hours), _col(order_ts))
    actual = F.timestamp_add("MINUTE", _col(minutes), expected)
    return iso_text(expected), iso_text(actual)


def row_bytes(*cols: Column | str) -> Column:
    """UTF-8 length of the row written as compact JSON (null fields left
    out).  Larger documents never give a smaller size."""
    return F.octet_length(F.to_json(F.struct(*[_col(c) for c in cols])))


def unflagged(archived: Column | str = "archived") -> Column:
    """Rows not yet archived: the flag is false or absent.

    Written as ``IS NULL OR = false`` so Parquet can evaluate it in the scan.
    """
    a = _col(archived)
    return a.isNull() | (a == F.lit(False))
