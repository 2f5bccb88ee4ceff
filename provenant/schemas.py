"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a measurement message payload, in payload order.
PAYLOAD_FIELDS = (
    "cell_name",
    "tool",
    "tool_version",
    "metric",
    "value",
    "timestamp",
    "run_id",
    "git_sha",
    "ingested_at",
)

# Fields a simulation tool writes into a JSON-lines file (no provenance stamps).
MEASUREMENT_FIELDS = ("cell_name", "tool", "tool_version", "metric", "value", "timestamp")

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "value" else T.StringType(), True)
        for name in PAYLOAD_FIELDS
    ]
)

# A stored record: the payload plus the message's position in the topic.
RECORD_FIELDS = PAYLOAD_FIELDS + ("src_offset", "src_partition")

RECORD_SCHEMA = T.StructType(
    list(PAYLOAD_SCHEMA.fields)
    + [
        T.StructField("src_offset", T.LongType(), True),
        T.StructField("src_partition", T.IntegerType(), True),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType(), True),
        T.StructField("src_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

DATASET_RECORD_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields) + [T.StructField("dataset_version", T.LongType(), True)]
)

COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("operation", T.StringType(), True),
    ]
)

LINEAGE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("git_sha", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("delta_version", T.LongType(), True),
        T.StructField("processed_at", T.StringType(), True),
    ]
)

# Columns a lineage lookup answers with.
LOOKUP_FIELDS = ("run_id", "git_sha", "delta_version", "row_count", "processed_at")

FOLDER_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("is_dir", T.BooleanType(), True),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
