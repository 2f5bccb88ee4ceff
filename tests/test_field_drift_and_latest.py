"""Small made-up tables with known answers: payload fields, latest values, outlier shares, recovered dead letters."""

import datetime as dt
import os

import pytest

from provenant.functions.rules import default_rules
from provenant.jobs.ingest import StopRequested, stop_after
from provenant.operators.measurements import latest_measurements, outlier_attribution
from provenant.operators.quality import payload_fields
from provenant.plans.ingest import topic_backfill
from provenant.plans.store import VersionedStore
from provenant.schemas import DATASET_RECORD_SCHEMA, TOPIC_SCHEMA
from provenant.sources.topic import read_topic
from provenant.workspace import new_run_folder

NOON = dt.datetime(2024, 5, 1, 12)


def test_payload_fields_count_the_last_value_of_each_key(spark):
    payloads = [  # made up for this test, broken ones included
        b'{"value": 1, "Value": "x", "mesh": {"a": 1, "a": 2}, "tags": [1]}',
        b'{"value": "2", "value": NaN, "ok": true, "gone": null}',
        b"{'value': '3'} and more",
        b'{"value": 4', b"[1]", b"null", b"", None, b"{}",
    ]
    rows = [(0, k, NOON + dt.timedelta(hours=k), p) for k, p in enumerate(payloads)]
    found = payload_fields(spark.createDataFrame(rows + rows[:1], TOPIC_SCHEMA)).collect()
    assert {(r.field, r.json_type, r.known, r.messages) for r in found} == {
        ("value", "number", True, 2), ("value", "string", True, 1), ("Value", "string", False, 1),
        ("mesh", "object", False, 1), ("tags", "array", False, 1), ("ok", "boolean", False, 1), ("gone", "null", False, 1),
    }
    (numbers,) = [r for r in found if (r.field, r.json_type) == ("value", "number")]
    assert (numbers.first_seen, numbers.last_seen) == (NOON, NOON + dt.timedelta(hours=1))


def record(value, *, cell="c", metric="m", time=None, run="r", sha=None, tool="t", tool_version="1.0", offset=0, version=0):
    return (cell, tool, tool_version, metric, value, time, run, sha, None, offset, 0, version)


def test_latest_measurement_is_by_event_time_then_version(spark):
    rows = [
        record(1.0, time="2024-05-01T12:00:00Z", version=9),
        record(2.0, time="2024-05-01T14:00:00+01:00", version=1),
        record(3.0, time="2024-05-01 13:00:00", version=2),
        record(4.0, time="yesterday", version=10),
        record(5.0, metric=None, time=None, version=3, offset=7),
        record(6.0, metric=None, time="soon", version=3, offset=8),
    ]
    found = latest_measurements(spark.createDataFrame(rows, DATASET_RECORD_SCHEMA)).collect()
    assert {(r.metric, r.value, r.event_time, r.dataset_version) for r in found} == {
        ("m", 3.0, NOON + dt.timedelta(hours=1), 2), (None, 6.0, None, 3),
    }


def test_outliers_are_attributed_to_every_factor(spark):
    rows = [record(float(k), run="a", offset=k) for k in range(9)]
    rows += [record(99.0, run="b", sha="s", tool_version="2.0", offset=9)]
    rows += [record(1.0, cell="flat", run="c", offset=10 + k) for k in range(6)]  # no deviation, so no score
    found = outlier_attribution(spark.createDataFrame(rows, DATASET_RECORD_SCHEMA)).collect()
    assert {(r.factor, r.tool, r.level, r.records, r.outliers, r.share, r.lift) for r in found} == {
        ("run_id", None, "a", 9, 0, 0.0, 0.0), ("run_id", None, "b", 1, 1, 1.0, 10.0),
        ("git_sha", None, None, 9, 0, 0.0, 0.0), ("git_sha", None, "s", 1, 1, 1.0, 10.0),
        ("tool_version", "t", "1.0", 9, 0, 0.0, 0.0), ("tool_version", "t", "2.0", 1, 1, 1.0, 10.0),
    }


def test_recovered_dead_letters_move_into_one_version(spark, sf0001):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    store = VersionedStore(spark, new_run_folder(spark, "test-redrive") + "/store")
    topic_backfill(store, topic.where("src_offset % 2 = 0"))
    with pytest.raises(StopRequested):  # leaves dead letters behind that must not come to light
        topic_backfill(store, topic, on_step=stop_after("records"))
    stored, dead, newest = store.records().count(), store.dead_letters().count(), store.newest_version()
    expected = store.dead_letters().where(
        "error like 'value % out of expected range' and abs(original_record.value) < 1000"
    ).count()
    assert expected > 0
    with pytest.raises(StopRequested):
        store.redrive(default_rules(-1000, 1000), on_step=stop_after("lineage"))
    assert (store.records().count(), store.dead_letters().count()) == (stored, dead)

    assert store.redrive(default_rules(-1000, 1000)) == newest + 1
    assert (store.records().count(), store.dead_letters().count()) == (stored + expected, dead - expected)
    assert store.recovered(newest + 1).where("abs(value) >= 100 and error like 'value %'").count() == expected
    assert store.lineage().where(f"dataset_version = {newest + 1}").selectExpr("sum(run_row_count)").first()[0] == expected
    assert store.redrive(default_rules(-1000, 1000)) is None

    topic_backfill(store, topic.where("src_offset % 2 = 0"))  # redelivered: recovered messages are known
    assert (store.records().count(), store.dead_letters().count()) == (stored + expected, dead - expected)
