"""The order topic: publishing documents and reading records.

On a cluster the topic is Kafka (``format="kafka"``; pass the broker and
topic options through).  Offline, the same records live as Parquet files
with Kafka's record columns (``topic, partition, offset, timestamp, key,
value``) in a landing folder, which the file stream source reads; new files
in the folder are new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import columns as C
from orderlake.sources.tables import read_table

#: The topic order documents are published to and ingested from.
TOPIC = "orders"

#: Offline record files carry Kafka's ``key`` too.
FILE_RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def encode_orders(docs: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per document with a non-null ``order``: ``value`` is the
    UTF-8 JSON object of ``order``, ``order_items`` and ``delivery``
    (money keeps its cents, times their stored text); ``key`` is the store
    id, so the source row stays identifiable."""
    doc = F.struct(*[F.col(c) for c in schemas.DOCUMENT_COLUMNS])
    return (docs.filter(F.col("order").isNotNull())
                .select(F.lit(topic).alias("topic"),
                        F.encode(F.col("_id"), "UTF-8").alias("key"),
                        F.encode(C.encode_json(doc), "UTF-8").alias("value")))


def publish_orders(docs: DataFrame, fmt: str = "parquet", path: str | None = None,
                   options: dict[str, str] | None = None, topic: str = TOPIC) -> None:
    """Send each document as one message.

    With ``fmt="kafka"`` the records go to the broker named in ``options``.
    Otherwise they are written as record files under ``path``: the Spark
    partition stands for the topic partition and an increasing id for the
    offset, so no shuffle is needed.  Offsets go on after those that ``path``
    already holds, so every record has a position of its own.
    """
    messages = encode_orders(docs, topic)
    if fmt == "kafka":
        messages.write.format("kafka").options(**{"topic": topic, **(options or {})}).save()
        return
    last = read_order_records(messages.sparkSession, path, fmt).agg(F.max("offset")).first()[0]
    following = 0 if last is None else last + 1
    records = messages.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.lit(following) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key", "value").select(*FILE_RECORD_COLUMNS)
    records.write.mode("append").format(fmt).options(**(options or {})).save(path)


def read_order_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of record files, with the record schema; none if nothing was published."""
    return read_table(spark, path, schemas.STREAM_RECORD, fmt, {"recursiveFileLookup": "true"})


def kafka_options(parallelism: int, options: dict[str, str] | None = None) -> dict[str, str]:
    """Kafka source options: from the earliest offset, the order topic unless
    the caller names a subscription, and ``minPartitions`` set to the
    session's parallelism, which splits topic partitions over more tasks
    without a shuffle so decoding uses every core.  Caller options win."""
    opts = {"startingOffsets": "earliest", "minPartitions": str(parallelism), **(options or {})}
    if not {"subscribe", "subscribePattern", "assign"} & set(opts):
        opts["subscribe"] = TOPIC
    return opts


def read_order_stream(spark: SparkSession, source: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the order topic as a stream, from the earliest record.

    Kafka: ``source`` is ignored and ``options`` name the brokers; without a
    subscription option the topic is ``orders``.  ``maxOffsetsPerTrigger``
    bounds a micro-batch.  Files: ``source`` is the landing folder (or one
    file), read recursively with the fixed record schema.
    """
    if fmt == "kafka":
        opts = kafka_options(spark.sparkContext.defaultParallelism, options)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = (spark.readStream.format(fmt).schema(schemas.STREAM_RECORD)
                   .option("recursiveFileLookup", "true").options(**(options or {})))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)
