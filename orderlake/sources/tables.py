"""Table reads with declared schemas.

Every table is read with its declared schema, never inferred.  A missing
path (such as a summary table no archive run has written yet) loads as an
empty DataFrame with the full schema, and files written before a column
existed read that column as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.session import table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed table with no rows."""
    return spark.createDataFrame([], schema)


#: Formats that are files: a path that does not exist is then an empty table.
FILE_FORMATS = ("parquet", "orc", "json", "csv")

#: Live tables are read recursively: ingest writes one ``batch_id=N`` folder
#: per micro-batch (``batch_id`` is also stored in the files), and rewrites
#: write flat files next to them.  Partition discovery is therefore off and
#: ``batch_id`` is an ordinary column.
LIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


def read_table(spark: SparkSession, path: str | None, schema: T.StructType,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read one table with its declared schema; a missing path is empty.

    For a connector, ``fmt`` and ``options`` name the store, and ``path`` may
    be None.
    """
    if fmt in FILE_FORMATS and not path_exists(spark, path):
        return empty_table(spark, schema)
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    try:
        df = reader.load(path) if path else reader.load()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return empty_table(spark, schema)
        raise
    return df.select(*schema.fieldNames())


def read_live_table(spark: SparkSession, path: str | None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a live order table (ingest folders and rewritten files alike)."""
    return read_table(spark, path, schemas.LIVE_ORDERS, fmt,
                      {**(LIVE_READ_OPTIONS if fmt in FILE_FORMATS else {}), **(options or {})})


def read_by_name(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a declared table from ``path``; every reader of the live table
    sees both its ingest folders and its rewritten files."""
    if name == "live_orders":
        return read_live_table(spark, path)
    return read_table(spark, path, schemas.TABLES[name])


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of a table folder by its name, with its declared schema."""
    return read_by_name(spark, name, table_path(data_dir, name))


def load_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load named tables lazily, each with its declared schema.

    ``paths`` maps table names (keys of ``orderlake.schemas.TABLES``) to
    locations.  Names that are not given load as typed empty tables.
    """
    return {name: (read_by_name(spark, name, paths[name]) if name in paths
                   else empty_table(spark, schema))
            for name, schema in schemas.TABLES.items()}


def table_paths(data_dir: str, **paths: str | None) -> dict[str, str]:
    """Locations of the report tables inside one table folder; ``paths``
    name those that lie elsewhere, such as a live table just published."""
    return {name: paths.get(name) or table_path(data_dir, name) for name in schemas.TABLES}
