"""The records between two versions, where version numbers have gaps."""

import datetime as dt

import pytest

from provenant.jobs import dataset
from provenant.schemas import COMMIT_LOG_SCHEMA, DATASET_RECORD_SCHEMA
from provenant.sources.dataset import VersionNotFound


def write_dataset(spark, root, versions):
    """A dataset with one record for each version."""
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(v, when, "WRITE") for v in versions], COMMIT_LOG_SCHEMA).write.parquet(f"{root}/commit_log.parquet")
    blank = dict.fromkeys(DATASET_RECORD_SCHEMA.fieldNames())
    rows = [blank | {"cell_name": "c", "run_id": "r", "value": 1.0, "src_partition": 0, "src_offset": v, "dataset_version": v} for v in versions]
    spark.createDataFrame(rows, DATASET_RECORD_SCHEMA).write.parquet(f"{root}/dataset_records.parquet")
    return str(root)


def added(frame):
    return sorted(r.dataset_version for r in frame.collect())


def test_the_version_before_the_newest_need_not_be_one_less(spark, tmp_path):
    tables = write_dataset(spark, tmp_path, [0, 3, 7])
    assert added(dataset.version_diff(spark, tables)) == [7]
    assert added(dataset.version_diff(spark, tables, until=3)) == [3]
    assert added(dataset.version_diff(spark, tables, since=0)) == [3, 7]
    with pytest.raises(VersionNotFound, match="6"):
        dataset.version_diff(spark, tables, since=6)


def test_a_first_version_has_nothing_before_it_to_compare_with(spark, tmp_path):
    assert added(dataset.version_diff(spark, write_dataset(spark, tmp_path, [4]))) == []
