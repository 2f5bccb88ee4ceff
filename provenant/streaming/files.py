"""Long-lived folder watcher: publish each new file's records exactly once.

The watcher consumes a stream of folder listing entries (``file_path,
modified_at, size_bytes, is_dir``), for instance written by a lister that
snapshots the folder, and the files' lines.  Each trigger chooses the
eligible new files, stamps their records (a run id per file that depends only
on the file's path and modification time, so a restart gives the same id) and
publishes them to ``<out>/epoch=E`` with an overwrite, so a replayed trigger
rewrites its own output.  Entries already seen are dropped by a streaming
deduplication on (path, modification time), which lives in the checkpoint:
files are published once across restarts, and files that arrived while the
watcher was stopped are picked up when it starts again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from provenant.functions.times import clock_reading, iso_clock_text
from provenant.operators import files as FO
from provenant.schemas import FOLDER_LISTING_SCHEMA

PUBLISHED_SCHEMA = (
    "source_file string, line_no int, run_id string, git_sha string, ingested_at string, "
    "cell_name string, tool string, tool_version string, metric string, value double, "
    "timestamp string, raw_line string"
)


def read_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing entries as they are appended (Parquet files in ``folder``)."""
    reader = spark.readStream.schema(FOLDER_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).dropDuplicates(["file_path", "modified_at"])


class FolderPublisher:
    """foreachBatch handler publishing the stamped records of newly listed files."""

    def __init__(
        self,
        lines: DataFrame,
        out: str,
        git_sha: str | None = None,
        now: Callable[[], dt.datetime] | None = None,
        on_epoch: Callable[[int], None] | None = None,
    ):
        self.lines = lines
        self.out = out.rstrip("/")
        self.git_sha = git_sha
        self.now = now
        self.on_epoch = on_epoch

    def __call__(self, listing: DataFrame, epoch_id: int) -> None:
        stamp = iso_clock_text(clock_reading(self.now() if self.now else None))
        records = FO.ingest_records(listing, self.lines, self.git_sha, stamp).drop("modified_at")
        records.write.mode("overwrite").parquet(f"{self.out}/epoch={epoch_id}")
        if self.on_epoch:
            self.on_epoch(epoch_id)

    def published(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{self.out}/epoch=*")
        except Exception as err:  # nothing published yet
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], PUBLISHED_SCHEMA)
            raise


def run_watcher(listing: DataFrame, publisher: FolderPublisher, checkpoint: str, trigger: str | None = None) -> None:
    """Run the watcher over what is listed now, or start it live with a processing-time ``trigger``."""
    writer = listing.writeStream.foreachBatch(publisher).option("checkpointLocation", checkpoint)
    if trigger:
        writer.trigger(processingTime=trigger).start()
        return
    writer.trigger(availableNow=True).start().awaitTermination()
