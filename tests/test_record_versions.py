"""Giving messages the versions of their micro-batches."""

import datetime as dt
import re

from provenant.operators import lineage
from provenant.plans.catch_up import ExistingDataset
from provenant.plans.ingest import topic_backfill
from provenant.plans.store import VersionedStore
from provenant.schemas import TOPIC_SCHEMA
from provenant.workspace import new_run_folder


def plans_of_versioned_records(monkeypatch):
    plans, resolve = [], lineage.resolve_code_version

    def seen(valid, *keys):
        plans.append(valid._jdf.queryExecution().sparkPlan().toString())
        return resolve(valid, *keys)

    monkeypatch.setattr(lineage, "resolve_code_version", seen)
    return plans


def first_join(plan):
    """The topmost join, which gives records their versions."""
    return re.search(r"\w+Join", plan).group()


def one_message(spark):
    payload = b'{"cell_name": "c", "value": 1, "run_id": "r"}'
    return spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 1), payload)], TOPIC_SCHEMA)


def test_a_commit_does_not_shuffle_records_to_number_them(spark, monkeypatch):
    plans = plans_of_versioned_records(monkeypatch)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # no table counts as small by itself
    try:
        assert topic_backfill(VersionedStore(spark, new_run_folder(spark, "test")), one_message(spark)) == 1
    finally:
        spark.conf.set(threshold, before)
    assert first_join(plans[0]) == "BroadcastHashJoin"


def test_a_catch_up_does_not_shuffle_records_to_number_them(spark, monkeypatch):
    plans = plans_of_versioned_records(monkeypatch)
    assert ExistingDataset(spark, new_run_folder(spark, "test")).catch_up(one_message(spark)).count() == 1
    assert first_join(plans[0]) == "BroadcastHashJoin"
