"""Upkeep of the order tables: checking rows, restoring lost ones, erasing
customers and merging small archive files.

No table is changed in place.  Each job writes to new locations, which the
caller adopts once the job has returned; after a failure the old tables are
whole, and a retry starts from them again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake import schemas
from orderlake.operators import documents as D
from orderlake.operators.rules import broken_rules
from orderlake.session import pin_utc, table_path, work_dir
from orderlake.sources import sinks
from orderlake.sources.tables import path_exists, read_live_table, read_named, read_table

log = logging.getLogger(__name__)


def quarantine_orders(orders: DataFrame, folder: str) -> DataFrame:
    """Split orders into ``folder/live_orders``, the sound rows, and
    ``folder/quarantine``, those that break a rule, with ``broken_rules``.
    Returns each broken rule of each row; ``folder/rule_counts`` has their
    numbers."""
    spark = orders.sparkSession
    checked = orders.withColumn("broken_rules", broken_rules())
    sinks.write_new_table(checked.where(F.size("broken_rules") > 0), f"{folder}/quarantine")
    sinks.write_live_table(checked.where(F.size("broken_rules") == 0), f"{folder}/live_orders")
    quarantined = spark.read.schema(checked.schema).parquet(f"{folder}/quarantine")
    found = quarantined.select("_id", F.explode("broken_rules").alias("rule"))
    found.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.json(f"{folder}/rule_counts")
    log.info("checked orders are in %s", folder)
    return found


def validate_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule that a row of the live table breaks."""
    pin_utc(spark)
    return quarantine_orders(read_named(spark, data_dir, "live_orders"), work_dir(spark, "validated"))


def recover_orders(records: DataFrame, live_path: str, archive_path: str, new_live_path: str) -> int:
    """Write the live table with every topic record that neither it nor the
    archive holds, and return how many were added.

    Added rows get a batch id of their own.  Records are told apart by their
    position alone; payloads are read and decoded only for the lost ones.
    """
    spark = records.sparkSession
    live = read_live_table(spark, live_path)
    known = live.select("_id").unionByName(sinks.read_archive(spark, archive_path).select("_id"))
    position = ["topic", "partition", "offset"]
    lost = records.select(*position, D.record_id().alias("_id")).join(known, "_id", "left_anti").select(*position)
    batch = (live.agg(F.max("batch_id")).first()[0] or 0) + 1
    added = D.decode_orders(records.join(lost, position, "left_semi")).dropDuplicates(["_id"]).withColumn("batch_id", F.lit(batch).cast("bigint"))
    sinks.write_live_table(live.unionByName(added, allowMissingColumns=True), new_live_path, source_path=live_path)
    number = read_live_table(spark, new_live_path).where(F.col("batch_id") == batch).count()
    log.info("added %d lost orders; the new table is in %s", number, new_live_path)
    return number


@dataclass(frozen=True)
class CustomerTables:
    """Where the tables that name customers lie."""

    users: str
    live: str
    archive: str


def without_customers(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """The orders, with no user id where it is one of ``erased``."""
    asked = erased.select(F.col("user_id").alias("_erased")).distinct()
    joined = orders.join(asked, F.col("order.user_id") == F.col("_erased"), "left")
    nameless = F.col("order").withField("user_id", F.lit(None).cast("bigint"))
    return joined.withColumn("order", F.when(F.col("_erased").isNotNull(), nameless).otherwise(F.col("order"))).drop("_erased")


def erase_from_tables(spark: SparkSession, erased: DataFrame, tables: CustomerTables, folder: str) -> CustomerTables:
    """Write the three tables without the customers whose ``user_id`` is in
    ``erased``, and return where they are.  Orders stay, so sales figures do
    too.  If an earlier attempt left ``folder`` behind, the next free name is
    taken."""
    folder = sinks.free_location(spark, folder)
    new = CustomerTables(f"{folder}/users", f"{folder}/live_orders", f"{folder}/orders_archive")
    users = read_table(spark, tables.users, schemas.USERS)
    sinks.write_new_table(users.join(erased.select("user_id"), "user_id", "left_anti").select(*users.columns), new.users)
    sinks.write_live_table(without_customers(read_live_table(spark, tables.live), erased), new.live)
    sinks.write_archive(without_customers(sinks.read_archive(spark, tables.archive), erased), new.archive)
    return new


#: Largest data file that merging archive files aims at.
MAX_FILE_BYTES = 134_217_728


def archive_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Number and bytes of the data files of each ``order_date``, from the
    folder listing alone."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(archive_path)
    return listed.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _merge_files(spark: SparkSession, archive_path: str, new_path: str, wanted: DataFrame) -> None:
    """Write the archive with ``wanted`` files for each date: every file is one
    task, so its number is what the rows are dealt out by."""
    first = F.sum("wanted").over(Window.orderBy("order_date")) - F.col("wanted")
    dates = wanted.select(F.col("order_date").alias("_date"), "wanted", first.alias("first"))  # one row a calendar day
    rows = sinks.read_archive(spark, archive_path).join(F.broadcast(dates), F.col("order_date").eqNullSafe(F.col("_date")))
    file = (F.col("first") + F.pmod(F.xxhash64("_id"), "wanted")).cast("int")
    total = wanted.agg(F.sum("wanted")).first()[0]
    rows.repartitionById(total, file).drop("_date", "wanted", "first").write.partitionBy("order_date").parquet(new_path)


def compact_archive(spark: SparkSession, archive_path: str, new_path: str, max_file_bytes: int = MAX_FILE_BYTES) -> str:
    """Merge the files of each archive date into one, or into several where one
    would exceed ``max_file_bytes``.

    Returns the archive to read from now on: a new one, or ``archive_path``
    itself if there is nothing to merge.  Merged files can be much smaller than
    their parts, so the result is looked at again until no date has too many.
    """
    if not path_exists(spark, archive_path):
        return archive_path
    # A tenth is left free, as rows are not dealt out quite evenly.
    several = F.ceil(F.col("bytes") / (0.9 * max_file_bytes))
    while True:
        files = archive_files(spark, archive_path)
        wanted = files.withColumn("wanted", F.least("files", F.when(F.col("bytes") <= max_file_bytes, 1).otherwise(several)))
        before, after = wanted.agg(F.sum("files"), F.sum("wanted")).first()
        if before == after:
            return archive_path
        target = sinks.free_location(spark, new_path)
        _merge_files(spark, archive_path, target, wanted)
        log.info("merged %d archive files into %d, in %s", before, after, target)
        archive_path = target


def archive_contents(spark: SparkSession, archive_path: str) -> DataFrame:
    """Orders and data files of each archive date."""
    orders = sinks.read_archive(spark, archive_path).groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    files = archive_files(spark, archive_path).select(F.col("order_date").alias("_date"), "files")
    return orders.join(files, F.col("order_date").eqNullSafe(F.col("_date"))).select("order_date", "orders", "files")
