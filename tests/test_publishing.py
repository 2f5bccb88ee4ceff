"""Messages published from files, and a lineage table of its own."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from provenant.functions.times import parse_instant
from provenant.jobs import lineage
from provenant.operators import lineage as L
from provenant.plans.lineage_table import LineageTable
from provenant.workspace import new_run_folder


def test_a_new_lineage_table_is_empty_and_refuses_nulls(spark):
    table = LineageTable(spark, new_run_folder(spark, "test-lineage") + "/lineage").init()
    assert L.lineage_by_run(table.rows(), "nobody").isEmpty()
    schema = "batch_id string, run_id string, git_sha string, row_count long, delta_version long, processed_at string"
    rows = spark.createDataFrame([("1", "r", "s", 2, 1, "t"), ("1", "q", None, 2, 1, "t"), ("2", "r", "s", 1, 2, "t")], schema)
    for first in (1, 3):
        result = table.init().append(rows).collect()
        assert sorted(r.id for r in result if r.stored) == [first, first + 1]
        assert [r.run_id for r in result if not r.stored] == ["q"]
    assert table.rows().count() == 4 and table.rows().where("git_sha is null").isEmpty()


def test_lineage_of_the_sample_records(spark, sf0001):
    result = lineage.lineage_append(spark, sf0001)
    keys = spark.read.parquet(os.path.join(sf0001, "dataset_records.parquet")).select("dataset_version", "run_id", "git_sha")
    assert result.count() == keys.distinct().count()
    assert result.where("stored != (git_sha is not null and processed_at is not null)").isEmpty()


def test_text_after_an_instant_makes_it_unreadable(spark):
    texts = spark.createDataFrame([("2030-01-02 03:04:05",), ("2030-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_instant(F.col("t"))).collect()] == [False, True]
