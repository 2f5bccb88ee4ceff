"""Repairing the lineage table from the stored dataset.

For every committed version and run that has records but no lineage row, a
lineage row is added; existing rows are never touched.  The new rows are
appended to the table folder in one write, so the table is repaired in place
and a second run finds nothing missing and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.times import clock_reading, plain_clock_text
from provenant.operators.lineage import UNKNOWN_SHA
from provenant.operators.sequence import dense_sequence
from provenant.schemas import LINEAGE_STORE_SCHEMA

LINEAGE_COLUMNS = [f.name for f in LINEAGE_STORE_SCHEMA.fields]


def missing_lineage(store: DataFrame, records: DataFrame, commit_log: DataFrame, processed_at: str) -> DataFrame:
    """Rows to add: one per (committed version, run) with records but no lineage row; ids not yet set."""
    committed = commit_log.select(F.col("version").alias("delta_version")).distinct()
    rows = records.withColumnRenamed("dataset_version", "delta_version").join(committed, "delta_version", "left_semi")
    per_run = rows.groupBy("delta_version", "run_id").agg(
        F.coalesce(F.min("git_sha"), F.lit(UNKNOWN_SHA)).alias("git_sha")
    )
    per_version = rows.groupBy("delta_version").agg(F.count(F.lit(1)).alias("row_count"))
    known_batch = (
        store.groupBy("delta_version")
        .agg(F.count_distinct("batch_id").alias("_n"), F.min("batch_id").alias("_b"))
        .where(F.col("_n") == 1)
        .select("delta_version", F.col("_b").alias("known_batch"))
    )
    absent = per_run.join(store.select("delta_version", "run_id"), ["delta_version", "run_id"], "left_anti")
    return (
        absent.join(per_version, "delta_version")
        .join(known_batch, "delta_version", "left")
        .select(
            F.coalesce("known_batch", F.col("delta_version").cast("string")).alias("batch_id"),
            "run_id",
            "git_sha",
            F.col("row_count").cast("long"),
            "delta_version",
            F.lit(processed_at).alias("processed_at"),
        )
    )


def repair_lineage_table(
    spark: SparkSession,
    table: str,
    records: DataFrame,
    commit_log: DataFrame,
    now: dt.datetime | None = None,
) -> int:
    """Append the missing lineage rows to the lineage table at ``table``; returns how many were added.

    New ids continue after the greatest existing id, numbered in (version, run) order.
    """
    store = spark.read.schema(LINEAGE_STORE_SCHEMA).parquet(table)
    top_id = store.agg(F.max("id")).first()[0]
    added = missing_lineage(store, records, commit_log, plain_clock_text(clock_reading(now))).checkpoint(eager=True)
    count = added.count()
    if count == 0:
        return 0
    numbered = dense_sequence(added, ["delta_version", "run_id"], "id", start=(top_id or 0) + 1)
    numbered.select(*LINEAGE_COLUMNS).write.mode("append").parquet(table)
    return count
