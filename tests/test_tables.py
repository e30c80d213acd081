"""Declared-schema reads: missing tables, older files, the live layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources import sinks
from orderlake.sources.tables import load_tables, read_table


def test_missing_tables_load_typed_and_empty(spark, scratch):
    tables = load_tables(spark, {"archive_summary": f"{scratch}/nothing-here"})
    assert set(tables) == set(schemas.TABLES)
    for name, df in tables.items():
        assert df.schema == schemas.TABLES[name] and df.isEmpty()


def test_files_written_before_a_column_existed_read_it_as_null(spark, live, scratch):
    older = live.drop("_corrupt_record", "batch_id", "archived")
    older.write.parquet(f"{scratch}/old")
    back = sinks.read_live_table(spark, f"{scratch}/old")
    assert back.schema == schemas.LIVE_ORDERS
    assert back.filter(F.col("batch_id").isNotNull() | F.col("archived").isNotNull()).isEmpty()
    assert back.count() == live.count()


def test_live_table_reads_ingest_folders_and_rewritten_files_together(spark, live, scratch):
    root = f"{scratch}/live"
    sinks.write_live_table(live, root)
    live.withColumn("_id", F.concat("_id", F.lit("-b"))).write.parquet(f"{root}/batch_id=7")
    back = sinks.read_live_table(spark, root)
    assert back.count() == 2 * live.count()
    assert back.select("_id").distinct().count() == 2 * live.count()


def test_summary_reads_with_declared_types(spark, data_root):
    df = read_table(spark, f"{data_root}/odd/archive_summary.parquet", schemas.ARCHIVE_SUMMARY)
    assert df.schema == schemas.ARCHIVE_SUMMARY and df.count() > 0
