"""Bringing an existing dataset up to date with the topic.

The dataset is four Parquet tables: records, history, lineage and dead letters.
They may have been written by another tool.  A load appends to all of them and
marks its rows with a name of its own; the history comes last.  Readers take
the rows of loads that the history names, so what an interrupted load has left
is never read, even once other rows get the same version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.times import clock_reading, plain_clock_text
from provenant.operators import lineage as L
from provenant.operators.quality import dead_letter_envelope
from provenant.operators.sequence import dense_sequence
from provenant.plans.ingest import judge_deliveries
from provenant.plans.store import APPEND_OPERATION
from provenant.schemas import COMMIT_LOG_SCHEMA, DATASET_RECORD_SCHEMA, LINEAGE_STORE_SCHEMA, RECORD_SCHEMA
from provenant.sources.topic import MESSAGE_KEY

DEAD_LETTERS = (
    f"src_partition int, src_offset long, original_record struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in RECORD_SCHEMA)}>, "
    "error string, batch_id string, failed_at string, raw_payload string"
)


class ExistingDataset:
    """The dataset under ``root``: folders ``records``, ``history``, ``lineage`` and ``dead_letters``. One writer is assumed."""

    SCHEMAS = {
        "records": DATASET_RECORD_SCHEMA, "history": COMMIT_LOG_SCHEMA, "lineage": LINEAGE_STORE_SCHEMA, "dead_letters": DEAD_LETTERS,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def init(self) -> ExistingDataset:
        """Create the tables that are absent as empty ones."""
        for table, schema in self.SCHEMAS.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{table}")
        return self

    def _all(self, table: str) -> DataFrame:
        """All rows with their ``load``, null for those that were there before the first load."""
        schema = self.SCHEMAS[table]
        columns = schema if isinstance(schema, str) else ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return self.spark.read.schema(f"{columns}, load string").parquet(f"{self.root}/{table}")

    def _committed(self, table: str, version: str) -> DataFrame:
        """Rows of loads in the history, up to the last version of each. The history of loads has a row for each of them."""
        name = F.coalesce("load", F.lit(""))
        loads = self._all("history").groupBy(name.alias("known")).agg(F.max("version").alias("last"))
        rows = self._all(table)
        return rows.join(loads, (name == F.col("known")) & (F.col(version) <= F.col("last"))).drop("known", "last", "load")

    def records(self) -> DataFrame:
        """The newest state. Version N is the rows with a ``dataset_version`` of N or less."""
        return self._committed("records", "dataset_version")

    def lineage(self) -> DataFrame:
        """Lineage rows, those from before the first load as they were found."""
        before = self._all("lineage").where("load is null").drop("load")
        return before.unionByName(self._committed("lineage", "delta_version").join(before.select("id"), "id", "left_anti"))

    def history(self) -> DataFrame:
        return self._all("history").drop("load")

    def dead_letters(self) -> DataFrame:
        return self._all("dead_letters").drop("load")

    def _missing(self, deliveries: DataFrame) -> DataFrame:
        """Deliveries of messages that are neither stored nor dead-lettered.

        Only keys are compared.  After the first load few are left, and Spark
        then sends those to the payloads instead of shuffling all of them.
        """
        known = self.records().select(*MESSAGE_KEY).union(self.dead_letters().select(*MESSAGE_KEY))
        new = deliveries.select(*MESSAGE_KEY).distinct().join(known, MESSAGE_KEY, "left_anti").checkpoint()
        return deliveries.join(new, MESSAGE_KEY, "left_semi")

    def catch_up(self, deliveries: DataFrame, now: dt.datetime | None = None, on_step: Callable[[str], None] | None = None) -> DataFrame:
        """Store the messages of the topic that are missing, in versions after the newest one.

        Messages are judged and put into micro-batches like those of a stream.
        Returns a row for each new version and run.  If nothing is missing, no
        table changes.  A stop between any two writes is mended by the next call.
        """
        self.init()
        done = on_step or (lambda step: None)
        stamp = clock_reading(now)
        clock_text = F.lit(plain_clock_text(stamp))
        load = F.lit(uuid.uuid4().hex)
        append = lambda rows, table: rows.withColumn("load", load).write.mode("append").parquet(f"{self.root}/{table}")

        newest = self.history().agg(F.max("version")).first()[0]
        top_id = self._all("lineage").agg(F.max("id")).first()[0] or 0
        judged = judge_deliveries(self._missing(deliveries)).checkpoint()
        counts = judged.groupBy("batch_id").agg(F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid"))
        valid, invalid = counts.agg(F.sum("valid"), F.sum("invalid")).first()
        if invalid:
            dead = judged.where(~F.col("is_valid")).withColumn("payload", F.col("raw_payload").cast("binary"))
            append(dead_letter_envelope(dead, clock_text), "dead_letters")
            done("dead_letters")
        versions = L.assign_versions(counts, 0 if newest is None else newest + 1).checkpoint()
        versions = F.broadcast(versions)  # a row for each micro-batch
        stored = judged.where("is_valid").join(versions, "batch_id")
        runs = L.lineage_from_runs(L.resolve_code_version(stored), versions).withColumn("processed_at", clock_text).checkpoint()
        if valid:
            append(stored.select(*DATASET_RECORD_SCHEMA.fieldNames()), "records")
            done("records")
            rows = dense_sequence(runs.withColumnRenamed("dataset_version", "delta_version"), ["delta_version", "run_id"], "id", top_id + 1)
            append(rows.withColumn("batch_id", F.col("batch_id").cast("string")).select(*LINEAGE_STORE_SCHEMA.fieldNames()), "lineage")
            done("lineage")
            entries = versions.select(
                F.col("dataset_version").alias("version"), F.lit(stamp).cast("timestamp").alias("committed_at"), F.lit(APPEND_OPERATION).alias("operation")
            )
            append(entries.coalesce(1), "history")
            done("history")
        return runs.select("batch_id", "dataset_version", "run_id", "git_sha", "run_row_count", "row_count", "processed_at")
