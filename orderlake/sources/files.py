"""CSV and JSON exchange files: dimensions, order exports and imports.

CSV cells keep surrounding white space, commas, quotes, newlines and
accents.  A null cell is written unquoted and empty, an empty string as
``""``; on reading, a marker that never occurs in data stands for null, so
the two stay apart.  Timestamps carry microseconds and the zone offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions import columns as C

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

CSV_WRITE_OPTIONS = {**_CSV_COMMON, "emptyValue": '""'}

#: Unquoted empty cells are read as this marker, which is then null; quoted
#: empty cells are empty strings.
_NULL_MARK = "\u0000"
CSV_READ_OPTIONS = {**_CSV_COMMON, "multiLine": "true", "mode": "PERMISSIVE",
                    "nullValue": _NULL_MARK, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write a table as CSV files with a header to a new location."""
    options = {**CSV_WRITE_OPTIONS, "quoteAll": "true" if quote_all else "false"}
    df.write.mode("errorifexists").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def dimension_csv(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write a dimension as CSV and read it back with its declared schema."""
    write_csv(df.select(*schema.fieldNames()), path)
    return read_csv(df.sparkSession, path, schema)


# -- order exports --------------------------------------------------------------------------

def encode_document_columns(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The three document pieces as JSON text; a null piece stays null."""
    return docs.select(*keep, *[C.encode_json(c).alias(c) for c in schemas.DOCUMENT_COLUMNS])


def export_orders_csv(docs: DataFrame, path: str, keep: tuple[str, ...] = ("_id",)) -> None:
    """Write order documents as CSV with a header and three quoted JSON text
    columns (``order``, ``order_items``, ``delivery``); ``keep`` columns go
    first.  Rows without an ``order`` (undecodable records) are not
    documents and are left out."""
    documents = docs.filter(F.col("order").isNotNull())
    write_csv(encode_document_columns(documents, keep), path, quote_all=True)


def read_order_file(spark: SparkSession, path: str,
                    extra: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """The raw text cells of an exported order file (header, quoted,
    multi-line cells)."""
    fields = [T.StructField(name, dtype) for name, dtype in extra] + list(schemas.ORDER_IMPORT.fields)
    return read_csv(spark, path, T.StructType(fields))


_PIECES = (("order", schemas.ORDER),
           ("order_items", schemas.ORDER_ITEMS),
           ("delivery", schemas.DELIVERY))


def parse_order_cells(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed documents from rows of JSON text cells.

    Each cell is trimmed and parsed with its declared type: ``order`` and
    ``delivery`` as objects, ``order_items`` as an array.  Unknown keys are
    ignored and a mistyped field is null on its own.  A cell that is null,
    empty, cut off, single-quoted or otherwise not valid JSON of its kind
    gives a null column and the row is kept; ``bad_cells`` counts the
    non-empty cells that failed.
    """
    trimmed = cells.select(*keep, *[C.strip_space(name).alias(name) for name, _ in _PIECES])
    parsed = trimmed.select("*", *[C.parse_json(name, dtype).alias(f"_{name}") for name, dtype in _PIECES])
    typed = parsed.select(*keep, *[C.json_value(f"_{name}", name, dtype).alias(name) for name, dtype in _PIECES],
                          *[(F.col(name) != "").alias(f"_{name}") for name, _ in _PIECES])
    bad = [F.when(F.col(f"_{name}") & F.col(name).isNull(), 1).otherwise(0) for name, _ in _PIECES]
    return typed.select(*keep, *[name for name, _ in _PIECES], sum(bad[1:], bad[0]).cast("int").alias("bad_cells"))


def import_orders_csv(spark: SparkSession, path: str,
                      extra: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """Load an exported order file into typed nested order documents."""
    cells = read_order_file(spark, path, extra)
    return parse_order_cells(cells, keep=tuple(name for name, _ in extra))


# -- JSON lines --------------------------------------------------------------------------------

#: A corrupt-record column name that no table uses, so a table's own
#: ``_corrupt_record`` column reads back as data.
JSON_READ_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable_line",
                     "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd"}


def export_orders_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (null fields left out)."""
    (df.write.mode("errorifexists")
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .option("ignoreNullFields", "true")
       .json(path))


def read_orders_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)
