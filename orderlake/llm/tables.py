"""Tables that one run keeps between its steps, in the shared folder.

Operators that loop, or that use an intermediate result more than once, write
it as Parquet under ``spark.checkpoint.dir``.  That cuts the lineage, so a lost
executor costs a re-read and not a recomputation, and values that depend on
how rows were dealt out (such as generated names) stay fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import work_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bytes that are passed to the file system at once.
WRITE_BYTES = 4 << 20
#: Bytes of rows that Spark hands to a Python worker at once, where memory is short.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers a few megabytes at a time while this lasts.

    Spark holds each batch several times outside its heap, so long texts in
    batches of the usual size take hundreds of megabytes of every executor.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def keep_batches_small(spark: SparkSession) -> None:
    """Like :func:`small_batches`, but for the rest of the session: a lazy result
    is computed only after the function that returns it has ended."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, str(BATCH_BYTES))


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it ends, while this lasts.

    Otherwise they stay until the JVM happens to collect the query's objects, so
    the disks fill with the shuffles of all finished steps.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class RunTables:
    """Parquet tables of one run; Spark removes the folder when it exits."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_dir(spark, label)
        jvm = spark.sparkContext._jvm
        self._folder = jvm.org.apache.hadoop.fs.Path(self.root)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.deleteOnExit(self._folder)
        self._count = 0

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` and return a reader of what was written."""
        self._count += 1
        path = f"{self.root}/{self._count}-{name}"
        with shuffles_deleted(self.spark):
            frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the tables that this run kept under ``name``, once no later step reads them."""
        for i in range(1, self._count + 1):
            self._files.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{i}-{name}"), True)

    def drop_others(self, name: str) -> None:
        """Delete all tables that this run kept, but for those under ``name``."""
        for status in self._files.listStatus(self._folder):
            if status.getPath().getName().partition("-")[2] != name:
                self._files.delete(status.getPath(), True)

    def write_bytes(self, name: str, *parts: bytes) -> None:
        """Write one file into the run's folder, a few megabytes at a time."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        stream = self._files.create(path)
        try:
            for part in map(memoryview, parts):
                for i in range(0, len(part), WRITE_BYTES):
                    stream.write(bytearray(part[i:i + WRITE_BYTES]))
        finally:
            stream.close()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_or_empty(text: str = "text"):
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))
