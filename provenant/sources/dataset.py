"""The versioned dataset: snapshot, time travel and history.

The dataset is append-only: version N is exactly the rows tagged N or lower.
Records carry ``dataset_version`` and the history (commit log) has one row per
committed version.  Readers only see versions up to the newest one in the
history, so a half-written version is invisible.  Filters on
``dataset_version`` prune partitions when the records are partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.schemas import COMMIT_LOG_SCHEMA, DATASET_RECORD_SCHEMA

RECORD_COLUMNS = [f.name for f in DATASET_RECORD_SCHEMA.fields]


class VersionNotFound(ValueError):
    """Raised when a requested dataset version is not in the history."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DATASET_RECORD_SCHEMA).parquet(path)


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_LOG_SCHEMA).parquet(path)


def version_history(commit_log: DataFrame) -> DataFrame:
    """Every commit, newest first: version, committed_at, operation."""
    return commit_log.select("version", "committed_at", "operation").orderBy(F.desc("version"))


def latest_version_row(commit_log: DataFrame) -> DataFrame:
    """Exactly one row: the newest version and its commit time (nulls when empty)."""
    newest = commit_log.agg(F.max_by(F.struct("version", "committed_at"), "version").alias("v"))
    return newest.select(
        F.col("v.version").alias("latest_version"), F.col("v.committed_at").alias("committed_at")
    )


def latest_version(commit_log: DataFrame) -> int | None:
    """The newest committed version, or None for an empty history (one small action)."""
    return commit_log.agg(F.max("version")).first()[0]


def require_version(commit_log: DataFrame, version: int, label: str = "N") -> None:
    """Fail with an error naming ``version`` unless the history holds it."""
    if commit_log.where(F.col("version") == F.lit(version)).limit(1).count() == 0:
        raise VersionNotFound(f"dataset version {label}={version} is not in the commit history")


def snapshot(records: DataFrame, commit_log: DataFrame) -> DataFrame:
    """The latest committed state: rows of versions up to the newest in history.

    The bound is found with one small aggregate and applied as a literal, so
    the scan of the records prunes partitions and pushes the filter down.
    """
    newest = latest_version(commit_log)
    if newest is None:
        return records.where(F.lit(False)).select(*RECORD_COLUMNS)
    return records.where(F.col("dataset_version") <= F.lit(newest)).select(*RECORD_COLUMNS)


def as_of(records: DataFrame, commit_log: DataFrame, version: int) -> DataFrame:
    """Time travel: the dataset as of ``version``, cumulative over appends 0..version."""
    require_version(commit_log, version)
    return records.where(F.col("dataset_version") <= F.lit(version)).select(*RECORD_COLUMNS)


def version_or_latest(commit_log: DataFrame, version: int | None) -> int | None:
    """``version`` checked against the history, or the newest version when None."""
    if version is None:
        return latest_version(commit_log)
    require_version(commit_log, version)
    return version


def version_diff(records: DataFrame, commit_log: DataFrame, since: int, until: int) -> DataFrame:
    """Rows added after version ``since`` up to and including ``until``."""
    require_version(commit_log, since, "A")
    require_version(commit_log, until, "B")
    return records.where(
        (F.col("dataset_version") > F.lit(since)) & (F.col("dataset_version") <= F.lit(until))
    ).select(*RECORD_COLUMNS)
