"""Jobs over the lineage store, alone or against the dataset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators import audit as A
from provenant.operators import lineage as L
from provenant.sources.dataset import read_commit_log, read_records
from provenant.sources.lineage_store import read_lineage_store
from provenant.plans.lineage_index import LineageIndex
from provenant.plans.lineage_table import LineageTable
from provenant.plans.repair import repair_lineage_table
from provenant.workspace import new_run_folder, table_path

# A run and a version present at every scale of the sample tables, used when no key is given.
DEFAULT_RUN_ID = "run_df0f9df5"
DEFAULT_VERSION = 0


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lineage_store(spark, table_path(tables_dir, "lineage_store"))


def lineage_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lineage rows numbered from 1 in insertion order."""
    return L.lineage_sequence(_store(spark, tables_dir))


def lineage_by_run(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Stored lineage rows of one run."""
    return L.lineage_by_run(_store(spark, tables_dir), run_id)


def lineage_by_version(spark: SparkSession, tables_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Stored lineage rows of exactly one version."""
    return L.lineage_by_version(_store(spark, tables_dir), version)


def recent_lineage(spark: SparkSession, tables_dir: str, limit: int | None = 20) -> DataFrame:
    """The newest ``limit`` lineage rows, newest first."""
    return L.recent_lineage(_store(spark, tables_dir), limit)


def lineage_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the lineage table out for lookups, and look up every run of the dataset and every version of its history."""
    index = LineageIndex(spark, f"{new_run_folder(spark, 'lineage-index')}/lineage").init()
    index.insert(_store(spark, tables_dir))
    runs = read_records(spark, table_path(tables_dir, "dataset_records")).select("run_id").distinct()
    versions = read_commit_log(spark, table_path(tables_dir, "commit_log")).select(F.col("version").cast("string")).distinct()
    lookups = runs.select(F.lit("run").alias("kind"), F.col("run_id").alias("lookup_key"))
    return index.answers(lookups.union(versions.select(F.lit("version"), "version")))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with all its lineage rows nested."""
    return L.run_report(_store(spark, tables_dir))


def version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version with the lineage rows of exactly that version nested."""
    return L.version_report(_store(spark, tables_dir))


def lineage_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage rows stored more than once."""
    return L.lineage_duplicates(_store(spark, tables_dir))


def lineage_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: lineage against records and history."""
    return A.lineage_reconcile(
        _store(spark, tables_dir),
        read_records(spark, table_path(tables_dir, "dataset_records")),
        read_commit_log(spark, table_path(tables_dir, "commit_log")),
    )


def sha_misattribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage rows whose commit is not what the run's records resolve to."""
    return A.sha_misattribution(
        _store(spark, tables_dir), read_records(spark, table_path(tables_dir, "dataset_records"))
    )


def lineage_repair_merge(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Repair a working copy of the lineage table from the dataset and return the merged table.

    The lineage table is first placed under the shared root (the sample table
    is read-only), then repaired in place by appending the missing rows.
    """
    table = f"{new_run_folder(spark, 'lineage-repair')}/lineage"
    _store(spark, tables_dir).write.parquet(table)
    records = read_records(spark, table_path(tables_dir, "dataset_records"))
    history = read_commit_log(spark, table_path(tables_dir, "commit_log"))
    repair_lineage_table(spark, table, records, history, now)
    return read_lineage_store(spark, table)


def lineage_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the lineage of every stored record into a new lineage table; incomplete rows are refused."""
    records = read_records(spark, table_path(tables_dir, "dataset_records"))
    log = read_commit_log(spark, table_path(tables_dir, "commit_log"))
    sizes = records.groupBy("dataset_version").agg(F.count(F.lit(1)).alias("row_count"))
    times = log.select(
        F.col("version").alias("dataset_version"),
        F.date_format(F.to_utc_timestamp("committed_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("processed_at"),
    )
    rows = (
        records.select("dataset_version", "run_id", "git_sha").distinct()
        .join(sizes, "dataset_version").join(times, "dataset_version", "left")
        .withColumn("delta_version", F.col("dataset_version"))
        .withColumn("batch_id", F.col("dataset_version").cast("string"))
    )
    table = LineageTable(spark, f"{new_run_folder(spark, 'lineage-append')}/lineage").init()
    return table.append(rows)
