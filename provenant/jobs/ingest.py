"""Jobs that write the versioned store: streaming ingest, restarts, backfill, folder ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from provenant.functions.times import clock_reading, iso_clock_text
from provenant.operators import files as FO
from provenant.plans.ingest import folder_to_dataset as commit_folder
from provenant.plans.ingest import topic_backfill as commit_topic
from provenant.plans.store import FOLDER_LAYOUT, TOPIC_LAYOUT, VersionedStore
from provenant.sources.folder import read_lines, read_listing
from provenant.sources.topic import read_topic, read_topic_stream
from provenant.streaming.ingest import TopicIngest, run_until_caught_up
from provenant.workspace import new_run_folder, table_path


class StopRequested(RuntimeError):
    """Raised by ``stop_after`` to stop an ingest between two of its writes."""


class stop_after:
    """A step hook that stops the job once after each listed step, in order."""

    def __init__(self, *steps: str):
        self.remaining = list(steps)

    def __call__(self, step: str) -> None:
        if self.remaining and self.remaining[0] == step:
            self.remaining.pop(0)
            raise StopRequested(f"StopRequested after {step}")


def _stream_ingest(spark: SparkSession, tables_dir: str, purpose: str, hook=None) -> VersionedStore:
    root = new_run_folder(spark, purpose)
    store = VersionedStore(spark, f"{root}/store", TOPIC_LAYOUT)
    topic = table_path(tables_dir, "topic_messages")
    partitions = spark.read.parquet(topic).select("src_partition").distinct().count()
    handler = TopicIngest(store, partitions, on_step=hook)
    run_until_caught_up(
        spark, lambda: read_topic_stream(spark, topic), handler, f"{root}/checkpoint",
        ended=True, restart_after=lambda error: "StopRequested after" in str(error),
    )
    return store


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic as a stream into a new store; returns the committed lineage rows."""
    return _stream_ingest(spark, tables_dir, "stream-ingest").lineage_rows()


def stream_ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming ingest stopped between writes several times and restarted from its checkpoint."""
    hook = stop_after("dead_letters", "records", "lineage", "history")
    return _stream_ingest(spark, tables_dir, "stream-ingest-restart", hook).lineage_rows()


def topic_backfill(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the store from the whole retained topic in one batch run."""
    store = VersionedStore(spark, f"{new_run_folder(spark, 'topic-backfill')}/store", TOPIC_LAYOUT)
    commit_topic(store, read_topic(spark, table_path(tables_dir, "topic_messages")), now)
    return store.lineage_rows()


def folder_to_dataset(
    spark: SparkSession, tables_dir: str, git_sha: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Feed the watched folder straight into the store (no topic in between)."""
    store = VersionedStore(spark, f"{new_run_folder(spark, 'folder-ingest')}/store", FOLDER_LAYOUT)
    stamped = FO.ingest_records(
        read_listing(spark, table_path(tables_dir, "sim_files")),
        read_lines(spark, table_path(tables_dir, "sim_lines")),
        git_sha,
        iso_clock_text(clock_reading(now)),
    )
    commit_folder(store, stamped, now)
    return store.lineage_rows().select(
        "batch_id", "dataset_version", "source_file", "run_id", "git_sha", "run_row_count", "row_count"
    )
