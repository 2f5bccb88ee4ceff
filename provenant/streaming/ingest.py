"""Streaming ingest of the topic into the versioned store.

Micro-batches of the store are 15-second windows of publish time, which do not
line up with triggers.  Each trigger commits the windows that all partitions
have gone past and holds the messages of the others back.  A message that comes
after its window has been committed is stored in a later commit.

A trigger that is run again after a failure reads the same held messages, takes
them as they were judged before, and the store skips what it has.  All state lies in the checkpoint and the store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provenant.plans.ingest import judge_deliveries
from provenant.plans.store import VersionedStore
from provenant.sources.topic import MESSAGE_KEY
from provenant.streaming.delivery import ClosedWindows

DEFAULT_TRIGGER = "15 seconds"


class TopicIngest(ClosedWindows):
    """foreachBatch handler that commits complete windows of a topic with ``partitions`` partitions."""

    def __init__(
        self,
        store: VersionedStore,
        partitions: int,
        idle_seconds: int | None = None,
        now: Callable[[], dt.datetime] | None = None,
        on_step: Callable[[str], None] | None = None,
    ):
        super().__init__(store.path("stream"), partitions, self._commit, idle_seconds)
        self.store = store
        self.now = now
        self.on_step = on_step

    def _commit(self, messages: DataFrame, step: int) -> None:
        self.store.init()
        self.store.commit(self._judged(messages, step), self.now() if self.now else None, self.on_step, stored=True)

    def _judged(self, messages: DataFrame, step: int) -> DataFrame:
        """The judged messages of a step, from disk if an interrupted run of the same step has judged them.

        Only the newest step is kept.  A mark tells which messages it holds; it
        is taken away before they are replaced and set once they are complete.
        """
        spark, path, mark = self.store.spark, f"{self.root}/judged", f"{self.root}/judged_step"
        number = F.sum(F.xxhash64(*MESSAGE_KEY, "published_at").cast("decimal(38,0)"))
        held = messages.agg(F.lit(step).cast("long").alias("step"), F.count(F.lit(1)).alias("messages"), number.cast("string").alias("checksum"))
        wanted = [tuple(held.first())]
        spark.createDataFrame([], held.schema).write.mode("ignore").parquet(mark)
        judged = judge_deliveries(messages)
        if [tuple(row) for row in spark.read.schema(held.schema).parquet(mark).collect()] != wanted:
            spark.createDataFrame([], held.schema).write.mode("overwrite").parquet(mark)
            judged.write.mode("overwrite").parquet(path)
            spark.createDataFrame(wanted, held.schema).coalesce(1).write.mode("overwrite").parquet(mark)
        return spark.read.schema(judged.schema).parquet(path)


def start_topic_ingest(
    deliveries: DataFrame,
    handler: ClosedWindows,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the streaming ingest: one foreachBatch call per trigger."""
    writer = deliveries.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    deliveries: Callable[[], DataFrame],
    handler: ClosedWindows,
    checkpoint: str,
    ended: bool = False,
    restart_after: Callable[[Exception], bool] = lambda error: False,
) -> None:
    """Consume everything available; if the topic has ``ended``, commit its last windows too.

    ``deliveries`` builds a new streaming frame for each start.  After an error
    that ``restart_after`` accepts, the stream starts again from its checkpoint.
    """

    def consume() -> None:
        start_topic_ingest(deliveries(), handler, checkpoint, available_now=True).awaitTermination()

    for work in (consume, lambda: handler.finish(spark)) if ended else (consume,):
        while True:
            try:
                work()
                break
            except Exception as error:
                if not restart_after(error):
                    raise
