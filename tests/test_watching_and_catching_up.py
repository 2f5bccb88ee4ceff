"""Watching a real folder across restarts, and continuing a dataset that exists already."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from frames import rows_of_spark, same_rows
from provenant.jobs.ingest import StopRequested, stop_after
from provenant.jobs.topic import build_lineage
from provenant.plans.catch_up import ExistingDataset
from provenant.schemas import COMMIT_LOG_SCHEMA, DATASET_RECORD_SCHEMA, LINEAGE_STORE_SCHEMA, TOPIC_SCHEMA
from provenant.sources.topic import MESSAGE_KEY, read_topic
from provenant.streaming.watcher import FolderWatch
from provenant.workspace import new_run_folder


def put(folder, name, data, when):
    """Move a whole file into the folder, last changed at ``when``."""
    path = folder.parent / "on its way"
    path.write_bytes(data)
    os.utime(path, (when, when))
    path.rename(folder / name)


def test_each_file_is_published_once_whenever_it_arrives(spark, tmp_path):
    folder = tmp_path / "watched"
    folder.mkdir()
    line = lambda k: json.dumps({"cell_name": f"c{k}", "value": k, "extra": None}).encode() + b"\n"
    watch = FolderWatch(spark, f"file://{folder}", f"file://{tmp_path}/out", git_sha="abc")
    put(folder, "first.json", line(1) + b"  \n" + line(2), 1000)
    put(folder, "notes.txt", line(3), 1000)
    query = watch.start("1 second")
    query.processAllAvailable()
    put(folder, "_second.json", b"not json\n" + line(4), 900)  # older than what has been seen
    put(folder, "empty.json", b"", 1001)
    query.processAllAvailable()
    query.stop()
    put(folder, "third one.json", line(5), 1002)
    query = watch.start("1 second")
    query.processAllAvailable()
    time.sleep(2)
    query.stop()
    found = {r.source_file: r.messages for r in watch.published().collect()}
    assert found == {"first.json": 2, "_second.json": 2, "empty.json": 0, "third one.json": 1}
    assert watch.published().count() == 4 and watch.published().select("run_id").distinct().count() == 4
    sent = [json.loads(bytes(r.value)) for r in watch.messages().collect()]
    assert len(sent) == 5 and all(m["git_sha"] == "abc" for m in sent) and sum("extra" in m for m in sent) == 4


def test_the_caller_sees_why_a_watch_failed(spark, tmp_path):
    query = FolderWatch(spark, f"file://{tmp_path}/absent", f"file://{tmp_path}/out").start("1 second")
    with pytest.raises(Exception, match="absent"):
        query.awaitTermination(60)


def keys_of(rows):
    return sorted(map(tuple, rows.select(*MESSAGE_KEY).collect()))


def test_catching_up_from_nothing_equals_the_lineage_of_the_topic(spark, sf0001):
    dataset = ExistingDataset(spark, new_run_folder(spark, "test-catch-up"))
    added = dataset.catch_up(read_topic(spark, os.path.join(sf0001, "topic_messages.parquet")))
    columns = ["batch_id", "dataset_version", "run_id", "git_sha", "run_row_count", "row_count"]
    assert same_rows(rows_of_spark(added.select(columns)), rows_of_spark(build_lineage(spark, sf0001).select(columns)))


def message(partition, offset, second, run="r1", value=1.0):
    payload = json.dumps({"cell_name": "c", "run_id": run, "value": value}).encode()
    return partition, offset, second, payload


def topic_of(spark, messages):
    rows = spark.createDataFrame(messages, "src_partition int, src_offset long, second long, payload binary")
    return rows.withColumn("published_at", F.timestamp_seconds("second")).select(*TOPIC_SCHEMA.fieldNames())


@pytest.fixture
def existing(spark):
    """Versions 0 and 1, and a record of version 2 whose commit broke."""
    root = new_run_folder(spark, "test-existing")
    record = lambda offset, version: ("c", None, None, None, 1.0, None, "r0", None, None, offset, 0, version)
    spark.createDataFrame([record(0, 0), record(1, 1), record(1, 1), record(2, 2)], DATASET_RECORD_SCHEMA).write.parquet(f"{root}/records")
    log = spark.createDataFrame([(0, 10), (1, 20)], "version long, second long")
    log.select("version", F.timestamp_seconds("second").alias("committed_at"), F.lit("WRITE").alias("operation")).write.parquet(f"{root}/history")
    spark.createDataFrame([(7, "0", "r0", "s", 1, 0, "t")], LINEAGE_STORE_SCHEMA).write.parquet(f"{root}/lineage")
    assert COMMIT_LOG_SCHEMA.fieldNames() == ["version", "committed_at", "operation"]
    return ExistingDataset(spark, root)


def test_an_existing_dataset_is_continued_and_a_second_run_adds_nothing(spark, existing):
    messages = [message(0, k, 15 * k) for k in range(5)] + [message(1, 0, 3, run=""), message(1, 1, 46, "r2")]
    added = {(r.batch_id, r.dataset_version, r.run_id, r.run_row_count, r.row_count) for r in existing.catch_up(topic_of(spark, messages + messages[:3])).collect()}
    # Offset 2 was left by the broken commit, so it is stored again; 0 and 1 are stored already.
    assert added == {(2, 2, "r1", 1, 1), (3, 3, "r1", 1, 2), (3, 3, "r2", 1, 2), (4, 4, "r1", 1, 1)}
    stored = [(0, 0), (0, 1), (0, 1), (0, 2), (0, 3), (0, 4), (1, 1)]
    assert keys_of(existing.records()) == stored and keys_of(existing.dead_letters()) == [(1, 0)]
    assert keys_of(existing.records().where("dataset_version <= 1")) == stored[:3]
    assert sorted(r.id for r in existing.lineage().collect()) == [7, 8, 9, 10, 11]

    assert existing.catch_up(topic_of(spark, messages)).isEmpty()
    assert keys_of(existing.records()) == stored and keys_of(existing.dead_letters()) == [(1, 0)]
    grown = [*messages, message(1, 2, 1), message(1, 3, 47, "r9"), message(1, 4, 2, value=None)]
    assert {(r.batch_id, r.dataset_version, r.run_id) for r in existing.catch_up(topic_of(spark, grown)).collect()} == {(0, 5, "r1"), (3, 6, "r9")}
    assert keys_of(existing.records()) == sorted([*stored, (1, 2), (1, 3)]) and keys_of(existing.dead_letters()) == [(1, 0), (1, 4)]
    assert [r.version for r in existing.history().orderBy("version").collect()] == [*range(7)]


@pytest.mark.parametrize("step", ["dead_letters", "records", "lineage", "history"])
def test_a_stop_between_two_writes_is_mended_by_the_next_run(spark, existing, step):
    messages = topic_of(spark, [message(0, k, 15 * k) for k in range(4)] + [message(1, 0, 3, run="")])
    with pytest.raises(StopRequested):
        existing.catch_up(messages, on_step=stop_after(step))
    again = existing.catch_up(messages)
    assert again.count() == (0 if step == "history" else 2)
    assert keys_of(existing.records()) == [(0, 0), (0, 1), (0, 1), (0, 2), (0, 3)] and keys_of(existing.dead_letters()) == [(1, 0)]
    assert existing.lineage().groupBy("delta_version", "run_id").count().where("count > 1").isEmpty() and existing.lineage().count() == 3
