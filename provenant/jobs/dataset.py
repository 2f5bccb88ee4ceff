"""Jobs over the versioned dataset (``dataset_records``) and its history (``commit_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators import audit as A
from provenant.operators import cells as C
from provenant.operators import measurements as M
from provenant.sources import dataset as D
from provenant.workspace import table_path


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_records(spark, table_path(tables_dir, "dataset_records"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_commit_log(spark, table_path(tables_dir, "commit_log"))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.snapshot(_records(spark, tables_dir), _history(spark, tables_dir))


def _as_of(spark: SparkSession, tables_dir: str, version: int | None) -> DataFrame:
    records, history = _records(spark, tables_dir), _history(spark, tables_dir)
    n = D.version_or_latest(history, version)
    if n is None:
        return records.where(F.lit(False)).select(*D.RECORD_COLUMNS)
    return records.where(F.col("dataset_version") <= F.lit(n)).select(*D.RECORD_COLUMNS)


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest committed state of the dataset, every row kept."""
    return _snapshot(spark, tables_dir)


def time_travel_scan(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """The dataset as of ``version`` (default: the newest); an unknown version is an error."""
    history = _history(spark, tables_dir)
    if version is None:
        version = D.latest_version(history)
        if version is None:
            raise D.VersionNotFound("the commit history is empty")
    return D.as_of(_records(spark, tables_dir), history, version)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit, newest first."""
    return D.version_history(_history(spark, tables_dir))


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the newest version and its commit time."""
    return D.latest_version_row(_history(spark, tables_dir))


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed version: rows appended and rows as of it."""
    return A.record_count(_records(spark, tables_dir), _history(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the latest state by source position, with the inspected columns."""
    ordered = _snapshot(spark, tables_dir).orderBy("src_partition", "src_offset", "dataset_version").limit(n)
    return ordered.select("cell_name", "tool", "metric", "value", "run_id", "git_sha")


def dataset_provenance(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Runs, tools, tool versions and commits behind the dataset as of ``version``."""
    return A.dataset_provenance(_as_of(spark, tables_dir, version))


def metric_summary_as_of(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Per (cell, metric) statistics of the dataset as of ``version`` (default newest)."""
    return M.metric_summary(_as_of(spark, tables_dir, version))


def tool_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (metric, tool, tool version) statistics and the change from the previous tool version."""
    return M.tool_version_comparison(_snapshot(spark, tables_dir)).select(
        "metric", "tool", "tool_version", "records", "mean_value", "sd_value", "mean_change"
    )


def metric_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: record count and approximate p50, p90, p99."""
    return M.metric_quantiles(_snapshot(spark, tables_dir))


def heavy_hitter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cells with the most stored records."""
    return M.heavy_hitters(_snapshot(spark, tables_dir), 20)


def cell_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell names spelled several ways that differ only in case or surrounding white space."""
    return A.cell_name_variants(_snapshot(spark, tables_dir))


def dedup_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state with each source message once (the copy from the least version)."""
    return A.dedup_snapshot(_snapshot(spark, tables_dir))


def run_version_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: which versions hold its records."""
    return A.run_version_span(_snapshot(spark, tables_dir))


def commit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit sha: runs, records and versions of the latest state."""
    return A.commit_attribution(_snapshot(spark, tables_dir))


def version_diff(spark: SparkSession, tables_dir: str, since: int | None = None, until: int | None = None) -> DataFrame:
    """Records added after version ``since`` up to ``until``.

    ``until`` is the newest version by default, ``since`` the committed version before it.  Version numbers may have gaps.
    """
    history = _history(spark, tables_dir)
    if since is None or until is None:
        newest = D.latest_version(history)
        if newest is None:
            raise D.VersionNotFound("the commit history is empty")
        until = newest if until is None else until
        if since is None:
            earlier = D.latest_version(history.where(F.col("version") < until))
            since = until if earlier is None else earlier
    return D.version_diff(_records(spark, tables_dir), history, since, until)


def replayed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that re-append exactly the messages of an earlier version."""
    return A.replayed_versions(_records(spark, tables_dir))


def reprocess_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions grouped by the runs that link them, transitively."""
    return A.reprocess_closure(_records(spark, tables_dir))


def latest_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every cell, tool and metric, and the run and commit that it comes from."""
    return M.latest_measurements(_snapshot(spark, tables_dir))


def outlier_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, commits and tool versions in which outlying measurements are over-represented."""
    return M.outlier_attribution(_snapshot(spark, tables_dir))


def run_drift_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose mean drifts from all earlier runs of the same cell, tool and metric."""
    return M.run_drift(_snapshot(spark, tables_dir))


def yield_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell: the share of its simulated samples that meet all limits, and the metric that fails most often."""
    return C.cell_yield(_snapshot(spark, tables_dir))


def ppa_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current power, bandwidth and loss of every cell and tool, and whether no other cell beats them."""
    return C.best_tradeoffs(_snapshot(spark, tables_dir))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how long records take from measurement to ingest, and from there until they are readable."""
    return C.arrival_times(dedup_snapshot(spark, tables_dir), _history(spark, tables_dir))
