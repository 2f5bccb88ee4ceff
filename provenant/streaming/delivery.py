"""Whole windows of a topic that is read in many triggers.

Triggers cut a topic at arbitrary places, and one may bring one partition only.
``ClosedWindows`` passes on windows of publish time once no partition can add
to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.times import MICROS_PER_SECOND, batch_of
from provenant.schemas import TOPIC_SCHEMA

def read_steps(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows under ``path/step=N`` with their step; empty if nothing has been written yet."""
    try:
        return spark.read.schema(f"{schema}, step long").parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], f"{schema}, step long")
        raise


class ClosedWindows:
    """foreachBatch handler that passes on 15-second windows of publish time when they are complete.

    Publish time rises with the offset within a partition, so a window is
    complete once all ``partitions`` of the topic have gone past it.  Until then
    its messages are held back under ``root``.  With ``idle_seconds``, a
    partition that lies further behind the newest message than that is taken as
    idle and no longer waited for.  What it still brings is passed on late, and
    never dropped.  ``deliver(messages, step)`` must bear being repeated.
    """

    POSITIONS = "src_partition int, newest long"

    def __init__(
        self, root: str, partitions: int, deliver: Callable[[DataFrame, int], None], idle_seconds: int | None = None
    ):
        self.root = root.rstrip("/")
        self.partitions = partitions
        self.deliver = deliver
        self.idle_micros = None if idle_seconds is None else idle_seconds * MICROS_PER_SECOND

    def _state(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, dict[int, int]]:
        """The last completed step and how far each partition had come (one row for each partition)."""
        steps = read_steps(spark, f"{self.root}/positions", self.POSITIONS)
        if before is not None:
            steps = steps.where(F.col("step") < before)
        last = steps.agg(F.max("step")).first()[0]
        return last, {r.src_partition: r.newest for r in steps.where(F.col("step") == last).collect()} if last is not None else {}

    def _held(self, spark: SparkSession, step: int) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).parquet(f"{self.root}/held/step={step}")

    def _closed_before(self, positions: dict[int, int]) -> int | None:
        """Publish time in microseconds that all partitions have reached; None if some are still to be heard of."""
        newest = max(positions.values())
        if self.idle_micros is not None:
            return min(n for n in positions.values() if newest - n <= self.idle_micros)
        return min(positions.values()) if len(positions) >= self.partitions else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, step = batch.sparkSession, 2 * epoch_id
        last, positions = self._state(spark, step)
        incoming = batch.select(*TOPIC_SCHEMA.fieldNames()).persist()
        try:
            for row in incoming.groupBy("src_partition").agg(F.max(F.unix_micros("published_at")).alias("newest")).collect():
                positions[row.src_partition] = max(row.newest, positions.get(row.src_partition, row.newest))
            if not positions:
                return
            everything = incoming if last is None else incoming.unionByName(self._held(spark, last))
            reached = self._closed_before(positions)
            window = batch_of(F.col("published_at"))
            complete = F.lit(False) if reached is None else window < batch_of(F.timestamp_micros(F.lit(reached)))
            self.deliver(everything.where(complete), step)
            everything.where(~complete).write.mode("overwrite").parquet(f"{self.root}/held/step={step}")
            self._save(spark, positions, step)
        finally:
            incoming.unpersist()

    def _save(self, spark: SparkSession, positions: dict[int, int], step: int) -> None:
        """Written last, which completes the step."""
        rows = spark.createDataFrame([*positions.items()], self.POSITIONS)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/positions/step={step}")

    def finish(self, spark: SparkSession) -> None:
        """Pass on all that is held back. Call it when the topic has ended, or has been quiet for long.

        If messages come all the same, they are passed on late.
        """
        last, positions = self._state(spark)
        if last is None or last % 2:
            return
        self.deliver(self._held(spark, last), last + 1)
        spark.createDataFrame([], TOPIC_SCHEMA).write.mode("overwrite").parquet(f"{self.root}/held/step={last + 1}")
        self._save(spark, positions, last + 1)
