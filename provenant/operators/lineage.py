"""Versions and lineage: which runs, at which commit, produced each version.

Lineage is built from the valid messages of each micro-batch: one row per
(batch, run) with the run's own commit sha (the least non-null sha among its
valid messages, 'unknown' when all are null), the run's valid row count, and
the batch's valid row count repeated on each of its runs.  Batches with at
least one valid message get consecutive versions from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.operators.sequence import dense_sequence
from provenant.schemas import LOOKUP_FIELDS

UNKNOWN_SHA = "unknown"


def assign_versions(batch_counts: DataFrame, first_version: int = 0) -> DataFrame:
    """Consecutive versions, from ``first_version``, for batches holding a valid message.

    Input has ``batch_id`` and ``valid``; output ``batch_id, dataset_version``.
    Batches without a valid message consume no version.
    """
    with_valid = batch_counts.where(F.col("valid") > 0).select("batch_id")
    return dense_sequence(with_valid, ["batch_id"], "dataset_version", start=first_version)


def distinct_runs(valid: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Distinct (batch, run) pairs among valid messages."""
    return valid.select(batch_col, "run_id").distinct()


def resolve_code_version(valid: DataFrame, keys: tuple[str, ...] = ("batch_id", "run_id")) -> DataFrame:
    """Per (batch, run): the sha to record, how many distinct shas were seen, and the row count."""
    return valid.groupBy(*keys).agg(
        F.coalesce(F.min("git_sha"), F.lit(UNKNOWN_SHA)).alias("git_sha"),
        F.count_distinct("git_sha").alias("sha_count"),
        F.count(F.lit(1)).alias("run_row_count"),
    )


def lineage_from_runs(per_run: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per (version, run): sha, run row count and batch row count.

    ``per_run`` is the output of ``resolve_code_version``; ``versions`` maps
    ``batch_id`` to ``dataset_version``.  The batch total is a window sum
    partitioned by batch, so no step sees more than one batch's runs.
    """
    in_batch = Window.partitionBy("batch_id")
    return (
        per_run.join(versions, "batch_id")
        .withColumn("row_count", F.sum("run_row_count").over(in_batch).cast("long"))
        .drop("sha_count")
    )


def versions_from_runs(per_run: DataFrame, first_version: int = 0) -> DataFrame:
    """Versions for the batches that appear in a per-(batch, run) frame of valid messages."""
    batches = per_run.groupBy("batch_id").agg(F.sum("run_row_count").alias("valid"))
    return assign_versions(batches, first_version)


def lineage_rows(valid: DataFrame) -> DataFrame:
    """Lineage of distinct valid messages (with ``batch_id``), versions numbered from 0.

    The per-(batch, run) aggregate is checkpointed once and feeds both the
    version numbering and the lineage rows; it is far smaller than the messages.
    """
    per_run = resolve_code_version(valid).checkpoint(eager=True)
    return lineage_from_runs(per_run, versions_from_runs(per_run))


def lineage_by_run(store: DataFrame, run_id: str) -> DataFrame:
    """Stored lineage rows of one run (exact match); empty for an unknown run."""
    return store.where(F.col("run_id") == F.lit(run_id)).select(*LOOKUP_FIELDS)


def lineage_by_version(store: DataFrame, version: int) -> DataFrame:
    """Stored lineage rows of exactly one version, not cumulative."""
    return store.where(F.col("delta_version") == F.lit(version)).select(*LOOKUP_FIELDS)


def recent_lineage(store: DataFrame, limit: int | None = 20) -> DataFrame:
    """The newest ``limit`` rows by id, newest first; ``None`` means all rows."""
    ordered = store.select("id", *LOOKUP_FIELDS).orderBy(F.desc("id"))
    return ordered if limit is None else ordered.limit(max(int(limit), 0))


def nested_results(store: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: its stored rows in ascending id order."""
    entry = F.struct("id", *[F.col(c) for c in LOOKUP_FIELDS])
    return store.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(entry)),
            lambda e: F.struct(*[e[c].alias(c) for c in LOOKUP_FIELDS]),
        ).alias("results")
    )


def run_report(store: DataFrame) -> DataFrame:
    """Per run: all its stored lineage rows in ascending id order (the run lookup answer)."""
    return nested_results(store, "run_id")


def version_report(store: DataFrame) -> DataFrame:
    """Per version: the stored lineage rows of that version in ascending id order."""
    return nested_results(store, "delta_version")


def lineage_sequence(store: DataFrame) -> DataFrame:
    """Stored rows numbered from 1 in insertion (id) order, without gaps."""
    numbered = dense_sequence(store, ["id"], "seq", start=1)
    return numbered.select("seq", "id", "batch_id", "run_id", "git_sha", "row_count", "delta_version", "processed_at")


def lineage_duplicates(store: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in every column but the id."""
    cols = ["batch_id", "run_id", "git_sha", "row_count", "delta_version", "processed_at"]
    return (
        store.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )
