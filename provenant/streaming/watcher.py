"""Watching a real folder: publish the records of each new file exactly once.

The folder is listed at every trigger.  Spark's streaming state remembers which
files have been passed on, so a restart goes on where the last run stopped and
picks up what has arrived since.  A trigger writes its messages to a folder of
its own and replaces them when it is repeated after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provenant.functions.payload import payload_text
from provenant.functions.times import clock_reading, iso_clock_text
from provenant.operators import files as FO
from provenant.sources.files import read_entry_stream, read_file_lines
from provenant.sources.folder import eligible_files
from provenant.streaming.state import keep_state_on_disk

FILES = "source_file string, modified_at timestamp, run_id string, git_sha string"
MESSAGES = "source_file string, line_no int, value binary"


class FolderWatch:
    """Publishes the JSON-lines files of ``folder`` as messages under ``out``.

    ``start`` returns the running query: stop it with ``query.stop()``, and see
    its failure with ``query.awaitTermination()`` or ``query.exception()``.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str, git_sha: str | None = None, now: Callable[[], dt.datetime] | None = None):
        self.spark, self.folder, self.out = spark, folder, out.rstrip("/")
        self.git_sha, self.now = git_sha, now

    def start(self, every: str = "10 seconds") -> StreamingQuery:
        """List the folder at each interval and publish what is new. Start it again with the same ``out`` to go on."""
        keep_state_on_disk(self.spark)
        writer = read_entry_stream(self.spark, self.folder).writeStream.foreachBatch(self._publish)
        return writer.option("checkpointLocation", f"{self.out}/checkpoint").trigger(processingTime=every).start()

    def _publish(self, entries: DataFrame, epoch: int) -> None:
        stamp = iso_clock_text(clock_reading(self.now() if self.now else None))
        chosen = eligible_files(entries).persist()
        try:
            earlier = self._written("files", f"{FILES}, epoch long").where(F.col("epoch") < epoch)
            runs = FO.stamp_run_id(chosen, earlier).checkpoint()
            records = FO.ingest_records(chosen, read_file_lines(chosen, self.folder), self.git_sha, stamp, runs)
            FO.to_messages(records).write.mode("overwrite").parquet(f"{self.out}/messages/epoch={epoch}")
            runs.withColumn("git_sha", FO.code_version(self.git_sha)).write.mode("overwrite").parquet(f"{self.out}/files/epoch={epoch}")
        finally:
            chosen.unpersist()

    def _written(self, table: str, schema: str) -> DataFrame:
        empty = self.spark.createDataFrame([], schema).drop("epoch")
        empty.write.mode("ignore").parquet(f"{self.out}/{table}/epoch=-1")
        return self.spark.read.schema(schema).parquet(f"{self.out}/{table}")

    def messages(self) -> DataFrame:
        """Published messages: where each comes from, and its text as UTF-8 bytes."""
        return self._written("messages", MESSAGES)

    def published(self) -> DataFrame:
        """A row for each published file, empty ones included: run id, commit, and the messages that carry the run id."""
        run = F.get_json_object(payload_text(F.col("value")), "$.run_id").alias("run_id")
        carried = self.messages().groupBy(run).agg(F.count(F.lit(1)).alias("messages"))
        return self._written("files", FILES).join(carried, "run_id", "left").select(
            "source_file", "run_id", "git_sha", F.coalesce("messages", F.lit(0)).alias("messages")
        )
