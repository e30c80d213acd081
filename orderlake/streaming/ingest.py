"""Continuous ingest of the order topic into the live table.

Each micro-batch is decoded (one row per record, resent payloads included,
undecodable payloads kept in ``_corrupt_record``) and written to its own
folder ``<live>/batch_id=<N>``, overwriting that folder.  Offsets are
committed in the checkpoint only after the batch is written, and a replayed
batch rewrites the same folder with the same ``_id`` values (derived from
topic, partition and offset), so a restart on the same checkpoint neither
loses nor repeats a record.

Draining (``availableNow``) processes everything that has arrived and stops
by itself; starting again on the same checkpoint resumes after the last
committed offset, with larger batch ids.  The sink folder may change between
runs (after an archive run publishes a new live table), because the batch
writer is ours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.operators.documents import decode_orders
from orderlake.sources.topic import read_order_stream


#: Time between two micro-batches: each writes at least one file, so short
#: intervals leave many small ones.
DEFAULT_INTERVAL = "30 seconds"


def batch_writer(live_path: str):
    """A ``foreachBatch`` function that decodes one micro-batch of topic
    records and writes it as the live table's folder for that batch.

    Each task decodes and writes its part of the batch, without a shuffle.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        batch = decode_orders(records)
        rows = batch.select(
            "_id", *schemas.DOCUMENT_COLUMNS,
            F.lit(None).cast("date").alias("order_date"),
            F.lit(None).cast("boolean").alias("archived"),
            "_corrupt_record",
            F.lit(batch_id).cast("long").alias("batch_id"))
        rows.write.mode("overwrite").parquet(f"{live_path}/batch_id={batch_id}")
    return write


def start_ingest(spark: SparkSession, live_path: str, checkpoint: str,
                 source: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting the order topic into the live table at ``live_path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    micro-batch every 30 seconds).
    """
    records = read_order_stream(spark, source, fmt, options, max_files_per_trigger)
    writer = (records.writeStream
              .foreachBatch(batch_writer(live_path))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": DEFAULT_INTERVAL})).start()


def drain_ingest(spark: SparkSession, live_path: str, checkpoint: str,
                 source: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Ingest every record available now, then stop by itself."""
    query = start_ingest(spark, live_path, checkpoint, source, fmt, options,
                         trigger={"availableNow": True},
                         max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
