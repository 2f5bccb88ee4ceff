"""The measurement topic: batch and streaming readers.

A topic row is one delivery: ``src_partition, src_offset, published_at,
payload``.  A redelivered message is an exact copy of an earlier delivery, so
``(src_partition, src_offset)`` names a message and duplicates are dropped on
that key.  Deduplication is done as late as possible, after the payload has
been parsed and projected, so the shuffle carries a few small columns rather
than raw payloads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.schemas import TOPIC_SCHEMA

MESSAGE_KEY = ["src_partition", "src_offset"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than there are cores.

    A topic retained as one large file with one row group scans in a single
    task; parsing is the expensive step, so the rows are redistributed first.
    A scan of many files (the normal case at scale) already has enough
    partitions and is left alone.  Only the plan is inspected, no job runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read the retained topic as a static table (Parquet, topic schema)."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the topic as a stream of deliveries from the earliest retained data.

    ``path`` is a folder of Parquet files or one Parquet file.  Offsets may
    start above zero and have gaps; nothing here requires them to be dense.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offsets, tolerating lost offsets.

    Needs the Kafka connector on the classpath; the columns are renamed to the
    topic schema used everywhere else.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").alias("payload"),
    )


def distinct_messages(deliveries: DataFrame) -> DataFrame:
    """One row per message: redeliveries are exact copies and count once."""
    return deliveries.dropDuplicates(MESSAGE_KEY)
