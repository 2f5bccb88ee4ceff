"""The versioned store and its replay-safe commit protocol.

Layout under one root folder::

    records/commit_id=C/         valid rows of the versions created by commit C
    lineage/commit_id=C/         one row per (version, run)
    dead_letters/commit_id=C/    invalid messages
    batch_summary/commit_id=C/   total, valid and invalid counts per micro-batch
    history/                     one row per micro-batch: version (null when the
                                 batch had no valid message), committed_at,
                                 operation, batch_id, row_count, commit_id

A commit takes the judged messages of any number of micro-batches and:

1. drops messages that are stored already (a batch delivered twice changes
   nothing).  Other messages of a committed batch have come late and are
   stored with this commit, under a version of their own;
2. numbers the batches that hold a valid message, continuing after the newest
   version in the history;
3. overwrites the dead letters, summary, records and lineage of the commit;
4. appends the history rows last, in one small write.

Commits are numbered from 0 by the history, so an interrupted commit is
replayed under the same number and replaces everything that it left.  Readers
only see commits that are in the history.  Each step is one distributed write
whatever the number of runs or bad rows; only single rows of counts reach the
driver.  One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provenant.functions.times import clock_reading, plain_clock_text
from provenant.operators import lineage as L
from provenant.functions.rules import Rule
from provenant.operators.quality import ERROR_SEPARATOR, with_errors
from provenant.schemas import PAYLOAD_SCHEMA, RECORD_SCHEMA
from provenant.sources.dataset import VersionNotFound

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("operation", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("commit_id", T.LongType(), True),
    ]
)

APPEND_OPERATION = "WRITE"
# History operation of a micro-batch that had no valid message (no version).
SKIP_OPERATION = "SKIP"
# History operation of a version made of recovered dead letters.
REDRIVE_OPERATION = "REDRIVE"

# Steps after which an optional hook is called (used to test recovery).
STEPS = ("dead_letters", "batch_summary", "records", "lineage", "history")


@dataclass(frozen=True)
class Layout:
    """What a stored record is made of.

    ``record_schema`` describes a valid row (the dead-letter struct holds the
    same columns), ``message_key`` names a message, ``lineage_keys`` group valid
    rows into lineage rows within a batch, ``raw_col`` is the raw text kept on
    dead letters.
    """

    record_schema: T.StructType
    message_key: tuple[str, ...]
    lineage_keys: tuple[str, ...]
    raw_col: str

    @property
    def record_cols(self) -> list[str]:
        return self.record_schema.fieldNames()

    @property
    def tables(self) -> dict[str, str]:
        """Schema of each table that is written commit by commit."""
        record = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.record_schema)
        nested = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in self.record_schema)
        keys = "".join(f"{key} string, " for key in self.lineage_keys)
        return {
            "records": f"{record}, dataset_version long",
            "lineage": f"batch_id long, dataset_version long, {keys}git_sha string, run_row_count long, "
            "row_count long, processed_at string",
            "dead_letters": f"original_record struct<{nested}>, error string, batch_id string, failed_at string, "
            f"{self.raw_col} string",
            "batch_summary": "batch_id long, total long, valid long, invalid long, dataset_version long",
        }


TOPIC_LAYOUT = Layout(RECORD_SCHEMA, ("src_partition", "src_offset"), ("run_id",), "raw_payload")

FOLDER_LAYOUT = Layout(
    T.StructType([*PAYLOAD_SCHEMA.fields]).add("source_file", "string").add("line_no", "integer"),
    ("source_file", "line_no"),
    ("source_file", "run_id"),
    "raw_line",
)


class VersionedStore:
    """A versioned dataset with dead letters, batch summaries, lineage and history."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout = TOPIC_LAYOUT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ----------------------------------------------------------------- init

    def init(self) -> "VersionedStore":
        """Create every table as empty if absent; safe to repeat."""
        self.spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(self.path("history"))
        for table, schema in self.layout.tables.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path(table)}/commit_id=-1")
        return self

    # -------------------------------------------------------------- readers

    def history(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path("history"))

    def versions(self) -> DataFrame:
        """One row per committed version: version, committed_at, operation (the commit log)."""
        return self.history().where(F.col("version").isNotNull()).select("version", "committed_at", "operation")

    def newest_version(self) -> int | None:
        return self.history().agg(F.max("version")).first()[0]

    def _committed(self, table: str) -> DataFrame:
        rows = self.spark.read.schema(f"{self.layout.tables[table]}, commit_id long").parquet(self.path(table))
        # Commits up to the newest in the history are complete. What an interrupted one left has a higher number and
        # is not even listed, so that its replay can replace the files while this frame is in use.
        newest = self.history().agg(F.max("commit_id")).first()[0]
        return rows.where(F.col("commit_id").between(0, -1 if newest is None else newest))

    def records(self) -> DataFrame:
        """Committed records of all versions."""
        return self._committed("records")

    def as_of(self, version: int) -> DataFrame:
        """The records of ``version`` and all earlier ones. Folders of commits after it are not read."""
        commit = self.history().where(F.col("version") == version).agg(F.max("commit_id")).first()[0]
        if commit is None:
            raise VersionNotFound(f"dataset version N={version} is not in the commit history")
        return self.records().where((F.col("commit_id") <= commit) & (F.col("dataset_version") <= version))

    def lineage(self) -> DataFrame:
        """Committed lineage rows."""
        return self._committed("lineage")

    def dead_letters(self) -> DataFrame:
        """Dead letters of committed micro-batches (batch_id as text), without those recovered since."""
        letters, recovered = self._committed("dead_letters"), self._recovered()
        if recovered is None:
            return letters
        same = [letters[f"original_record.{k}"] == recovered[k] for k in self.layout.message_key]
        return letters.join(recovered, same, "left_anti")

    def _recovered(self) -> DataFrame | None:
        """Records that were dead letters once; None if there was no redrive. Only their commits' folders are read."""
        redrives = self.history().where(F.col("operation") == REDRIVE_OPERATION).select("commit_id").collect()
        return self._committed("records").where(F.col("commit_id").isin([r[0] for r in redrives])) if redrives else None

    def recovered(self, version: int) -> DataFrame:
        """The records of a version that a redrive appended, each with the ``error`` it was dead-lettered with."""
        key = self.layout.message_key
        errors = self._committed("dead_letters").select(*[F.col(f"original_record.{k}") for k in key], "error")
        return self.records().where(F.col("dataset_version") == version).join(errors, [*key])

    def batch_summary(self) -> DataFrame:
        """Per micro-batch and commit: total, valid, invalid and the version that was created."""
        return self._committed("batch_summary")

    # --------------------------------------------------------------- commit

    def _overwrite(self, df: DataFrame, table: str, commit_id: int) -> None:
        columns = T.StructType.fromDDL(self.layout.tables[table])
        rows = df.select(*[F.col(c.name).cast(c.dataType) for c in columns])
        if "dataset_version" in rows.columns:
            rows = rows.sortWithinPartitions("dataset_version")
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/commit_id={commit_id}")

    def _not_stored(self, judged: DataFrame, history: DataFrame) -> DataFrame:
        """The messages of ``judged`` that no commit holds. Only commits of the same batches are searched."""
        known = history.select("batch_id").distinct()
        again = judged.join(known, "batch_id", "left_semi")
        fresh = judged.join(known, "batch_id", "left_anti")
        if again.isEmpty():
            return fresh
        commits = history.join(again.select("batch_id").distinct(), "batch_id", "left_semi").select("commit_id").distinct()
        key = [*self.layout.message_key]
        stored = self.records().join(commits, "commit_id", "left_semi").select(*key)
        dead = self._committed("dead_letters").join(commits, "commit_id", "left_semi").select(*[F.col(f"original_record.{k}") for k in key])
        return fresh.unionByName(again.join(stored.union(dead), key, "left_anti"))

    def commit(
        self,
        judged: DataFrame,
        now: dt.datetime | None = None,
        on_step: Callable[[str], None] | None = None,
        stored: bool = False,
    ) -> int:
        """Commit the micro-batches in ``judged``; returns the number of new versions.

        ``judged`` holds distinct messages with ``batch_id``, ``errors``,
        ``is_valid``, the layout's record columns and its raw text column.  It is
        read several times, and kept for that unless it is ``stored`` already.
        """
        stamp = clock_reading(now)
        clock_text = F.lit(plain_clock_text(stamp))
        history = self.history()
        newest, last_commit = history.agg(F.max("version"), F.max("commit_id")).first()
        first_version = 0 if newest is None else newest + 1
        commit_id = 0 if last_commit is None else last_commit + 1

        if not stored:
            judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fresh = self._not_stored(judged, history)
            counts = (
                fresh.groupBy("batch_id")
                .agg(
                    F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("is_valid")).alias("valid"),
                    F.count_if(~F.col("is_valid")).alias("invalid"),
                )
                .checkpoint(eager=True)
            )
            batches, new_versions = counts.agg(F.count(F.lit(1)), F.count_if(F.col("valid") > 0)).first()
            if not batches:
                return 0
            versions = F.broadcast(L.assign_versions(counts, first_version))  # a row for each micro-batch

            record_struct = F.struct(*[F.col(c) for c in self.layout.record_cols])
            dead = fresh.where(~F.col("is_valid")).select(
                record_struct.alias("original_record"),
                F.array_join("errors", ERROR_SEPARATOR).alias("error"),
                "batch_id",
                clock_text.alias("failed_at"),
                self.layout.raw_col,
            )
            self._overwrite(dead, "dead_letters", commit_id)
            if on_step:
                on_step("dead_letters")

            self._overwrite(counts.join(versions, "batch_id", "left"), "batch_summary", commit_id)
            if on_step:
                on_step("batch_summary")

            valid = fresh.where("is_valid").join(versions, "batch_id")
            self._overwrite(valid, "records", commit_id)
            if on_step:
                on_step("records")

            keys = ("batch_id", *self.layout.lineage_keys)
            per_run = L.resolve_code_version(valid.select(*keys, "git_sha"), keys)
            rows = L.lineage_from_runs(per_run, versions).withColumn("processed_at", clock_text)
            self._overwrite(rows, "lineage", commit_id)
            if on_step:
                on_step("lineage")

            entries = counts.join(versions, "batch_id", "left").select(
                F.col("dataset_version").alias("version"),
                F.lit(stamp).cast("timestamp").alias("committed_at"),
                F.when(F.col("dataset_version").isNotNull(), F.lit(APPEND_OPERATION))
                .otherwise(F.lit(SKIP_OPERATION))
                .alias("operation"),
                "batch_id",
                F.col("valid").cast("long").alias("row_count"),
                F.lit(commit_id).cast("long").alias("commit_id"),
            )
            entries.coalesce(1).write.mode("append").parquet(self.path("history"))
            if on_step:
                on_step("history")
            return new_versions
        finally:
            if not stored:
                judged.unpersist()

    def redrive(
        self,
        rules: list[Rule],
        now: dt.datetime | None = None,
        on_step: Callable[[str], None] | None = None,
    ) -> int | None:
        """Judge the dead letters again by ``rules`` and append those that pass as one new version.

        Returns the version, or None if all letters still fail.  The letters
        stay on disk; readers leave out the recovered ones as soon as the
        version is in the history, so a stop midway loses and repeats nothing.
        """
        stamp = clock_reading(now)
        newest, last_commit = self.history().agg(F.max("version"), F.max("commit_id")).first()
        version = 0 if newest is None else newest + 1
        commit_id = 0 if last_commit is None else last_commit + 1
        passed = with_errors(self.dead_letters().select("original_record.*"), rules).where("is_valid")
        if passed.isEmpty():
            return None

        for table in ("dead_letters", "batch_summary"):  # an interrupted commit may have left rows there
            self._overwrite(self.spark.createDataFrame([], self.layout.tables[table]), table, commit_id)
        self._overwrite(passed.withColumn("dataset_version", F.lit(version)), "records", commit_id)
        if on_step:
            on_step("records")

        written = self.spark.read.schema(self.layout.tables["records"]).parquet(f"{self.path('records')}/commit_id={commit_id}")
        rows = written.count()
        per_run = L.resolve_code_version(written, self.layout.lineage_keys).select(
            "*",
            F.lit(None).alias("batch_id"),
            F.lit(version).alias("dataset_version"),
            F.lit(rows).alias("row_count"),
            F.lit(plain_clock_text(stamp)).alias("processed_at"),
        )
        self._overwrite(per_run, "lineage", commit_id)
        if on_step:
            on_step("lineage")

        entry = (version, stamp, REDRIVE_OPERATION, None, rows, commit_id)
        self.spark.createDataFrame([entry], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("history"))
        if on_step:
            on_step("history")
        return version

    # --------------------------------------------------------------- output

    def lineage_rows(self) -> DataFrame:
        """Committed lineage rows in the ingest output shape."""
        return self.lineage().drop("commit_id")
