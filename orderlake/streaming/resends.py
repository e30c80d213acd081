"""Records that producers sent again, found as both arrive.

A stream logs the digest of each decodable payload with its record's position
and arrival time: under a hundred bytes a record, in one folder for each
micro-batch, which a replay rewrites.  Resends are read from that log.  It is
complete however records were dealt over micro-batches, nothing is dropped as
late, and folders older than the horizon can go.  A payload that is sent very
often is searched in buckets of time, never pair by pair or in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.documents import decode_orders, record_id
from orderlake.operators.running import MIN, with_running
from orderlake.sources.topic import read_order_stream
from orderlake.streaming.live import DEFAULT_REFRESH, closed_hours_writer

POSITION = ("timestamp", "topic", "partition", "offset")
PAYLOADS = "payload string, timestamp timestamp, topic string, partition int, offset bigint"


def start_payload_log(spark: SparkSession, log: str, checkpoint: str, source: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start logging the payload digests of the topic's decodable records."""
    docs = decode_orders(read_order_stream(spark, source, fmt, options), keep=(*POSITION, "value"))
    known = docs.where("value IS NOT NULL AND _corrupt_record IS NULL").select(F.sha2("value", 256).alias("payload"), *POSITION)
    return (known.writeStream.foreachBatch(closed_hours_writer(log)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": DEFAULT_REFRESH})).start())


def read_payload_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(PAYLOADS).option("recursiveFileLookup", "true").parquet(log)


def resent_records(log: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """(_id, first_id, delay_seconds) for each record with an equal one before
    it, at most ``horizon`` older; ``first_id`` is the earliest of those.

    Records follow one another by arrival time, then by position.
    """
    repeated = log.groupBy("payload").agg(F.count(F.lit(1)).alias("records")).where("records > 1").select("payload")
    records = log.join(repeated, "payload", "left_semi").select("payload", F.struct(*POSITION).alias("record"), F.unix_micros("timestamp").alias("at"))
    # Time runs backwards here: from where a record's horizon starts, everything later has been passed.
    back = horizon // dt.timedelta(microseconds=1)
    passed = records.select("payload", (-F.col("at")).alias("place"), "record", F.lit(False).alias("asks"))
    asking = records.select("payload", (F.lit(back) - F.col("at")).alias("place"), "record", F.lit(True).alias("asks"))
    found = with_running(passed.unionByName(asking), "first", MIN, F.when(~F.col("asks"), F.col("record")), ("payload",), "place", inclusive=True)

    def own_id(record: str):
        return record_id(*(F.col(f"{record}.{name}") for name in POSITION[1:]))
    late = F.unix_micros("record.timestamp") - F.unix_micros("first.timestamp")
    return found.where("asks AND first < record").select(
        own_id("record").alias("_id"), own_id("first").alias("first_id"), F.floor(late / 1_000_000).alias("delay_seconds"))
