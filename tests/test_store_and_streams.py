"""The versioned store: laws of a commit, replays, restarts, and stream equals batch."""

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import rows_of_spark, same_rows
from provenant.jobs import ingest as I
from provenant.jobs import topic as T
from provenant.plans.ingest import topic_backfill
from provenant.plans.store import VersionedStore
from provenant.sources.dataset import VersionNotFound
from provenant.sources.topic import read_topic, read_topic_stream
from provenant.streaming.ingest import TopicIngest, run_until_caught_up
from provenant.workspace import new_run_folder

FIXED = ["batch_id", "dataset_version", "run_id", "git_sha", "run_row_count", "row_count"]


def tables(store):
    recs = store.records().drop("commit_id")
    dead = store.dead_letters().drop("commit_id", "failed_at")
    summ = store.batch_summary().drop("commit_id")
    hist = store.history().where("version is not null").select("version", "batch_id", "row_count")
    return [rows_of_spark(x) for x in (recs, dead, summ, hist, store.lineage_rows().select(*FIXED))]


@pytest.fixture(scope="module")
def backfilled(spark, sf0001):
    store = VersionedStore(spark, new_run_folder(spark, "test-backfill") + "/store")
    topic_backfill(store, read_topic(spark, os.path.join(sf0001, "topic_messages.parquet")))
    return store


def test_backfill_laws(spark, sf0001, backfilled):
    lineage = backfilled.lineage_rows()
    per_version = lineage.groupBy("dataset_version").agg(
        F.sum("run_row_count").alias("s"), F.max("row_count").alias("m"), F.min("row_count").alias("n")
    )
    assert per_version.where("s != m or m != n").count() == 0
    versions = [r[0] for r in lineage.select("dataset_version").distinct().orderBy("dataset_version").collect()]
    assert versions == list(range(len(versions)))
    stored = backfilled.records().groupBy("dataset_version").count()
    joined = stored.join(per_version, "dataset_version")
    assert joined.where("count != m").count() == 0
    distinct = T.parse_messages(spark, sf0001).count()
    assert backfilled.records().count() + backfilled.dead_letters().count() == distinct


def test_backfill_equals_flagship(spark, sf0001, backfilled):
    flagship = T.build_lineage(spark, sf0001).select(*FIXED)
    assert same_rows(rows_of_spark(backfilled.lineage_rows().select(*FIXED)), rows_of_spark(flagship))


def test_backfill_rerun_changes_nothing(spark, sf0001, backfilled):
    before = tables(backfilled)
    assert topic_backfill(backfilled, read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))) == 0
    after = tables(backfilled)
    for a, b in zip(before, after):
        assert same_rows(a, b)


def test_as_of_contains_earlier_versions(backfilled):
    recs = backfilled.records()
    counts = [recs.where(F.col("dataset_version") <= v).count() for v in range(3)]
    assert counts == sorted(counts)


def test_stream_equals_backfill_with_stops(spark, sf0001, backfilled):
    root = new_run_folder(spark, "test-stream")
    store = VersionedStore(spark, root + "/store")
    hook = I.stop_after("dead_letters", "records", "lineage", "history")
    path = os.path.join(sf0001, "topic_messages.parquet")
    handler = TopicIngest(store, partitions_of(read_topic(spark, path)), on_step=hook)
    run_until_caught_up(
        spark, lambda: read_topic_stream(spark, path), handler, root + "/checkpoint",
        ended=True, restart_after=lambda error: "StopRequested after" in str(error),
    )
    assert hook.remaining == []
    for a, b in zip(tables(store), tables(backfilled)):
        assert same_rows(a, b)


def test_interrupted_commit_is_invisible_until_replayed(spark, sf0001):
    store = VersionedStore(spark, new_run_folder(spark, "test-invisible") + "/store")
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    with pytest.raises(I.StopRequested):
        topic_backfill(store, topic, on_step=I.stop_after("lineage"))
    assert store.records().isEmpty() and store.dead_letters().isEmpty() and store.newest_version() is None
    topic_backfill(store, topic)
    assert store.newest_version() is not None
    assert store.records().count() == store.records().dropDuplicates(["src_partition", "src_offset"]).count()


def partitions_of(topic):
    return topic.select("src_partition").distinct().count()


def keys_of(store):
    stored = store.records().select("src_partition", "src_offset")
    dead = store.dead_letters().select("original_record.src_partition", "original_record.src_offset")
    return sorted(map(tuple, stored.union(dead).collect()))


def distinct_keys(topic):
    return sorted(map(tuple, topic.select("src_partition", "src_offset").distinct().collect()))


def land(topic, folder, column, name):
    """Write the topic as one file for each value of ``column``, in its order."""
    for value in sorted(r[0] for r in topic.select(column).distinct().collect()):
        part = topic.where(F.col(column) == value).select("src_partition", "src_offset", "published_at", "payload")
        part.coalesce(1).write.parquet(f"{folder}/{name}{value}")


@pytest.mark.parametrize("cut", ["time", "partition"])
def test_a_stream_in_many_triggers_equals_one_run(spark, sf0001, tmp_path, cut, backfilled):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    chunk = F.ntile(4).over(Window.orderBy("published_at")) if cut == "time" else F.col("src_partition")
    land(topic.withColumn("chunk", chunk), tmp_path, "chunk", "chunk=")
    root = new_run_folder(spark, "test-triggers")
    store = VersionedStore(spark, root + "/store")
    run_until_caught_up(
        spark, lambda: read_topic_stream(spark, str(tmp_path), max_files_per_trigger=1),
        TopicIngest(store, partitions_of(topic)), root + "/checkpoint", ended=True,
    )
    for a, b in zip(tables(store), tables(backfilled)):
        assert same_rows(a, b)


def test_messages_after_an_early_end_are_still_stored(spark, sf0001, tmp_path):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    half = topic.withColumn("half", F.pmod("src_offset", F.lit(2)))  # both halves have messages of every window
    root = new_run_folder(spark, "test-early-end")
    store = VersionedStore(spark, root + "/store")
    for k in (0, 1):
        land(half.where(F.col("half") == k), tmp_path, "half", "half=")
        run_until_caught_up(
            spark, lambda: read_topic_stream(spark, str(tmp_path)), TopicIngest(store, partitions_of(topic)),
            root + "/checkpoint", ended=True,
        )
    assert keys_of(store) == distinct_keys(topic)
    versions = [r[0] for r in store.versions().orderBy("version").select("version").collect()]
    assert versions == list(range(len(versions)))


def test_a_backfill_over_a_grown_topic_adds_what_is_new(spark, sf0001):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    store = VersionedStore(spark, new_run_folder(spark, "test-grown") + "/store")
    topic_backfill(store, topic.where("src_offset % 3 = 0"))
    topic_backfill(store, topic)
    assert keys_of(store) == distinct_keys(topic)


def test_time_travel_reads_the_commits_up_to_the_version_only(spark, sf0001, capsys):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    store = VersionedStore(spark, new_run_folder(spark, "test-travel") + "/store")
    topic_backfill(store, topic.where("src_offset % 3 = 0"))
    before, newest = rows_of_spark(store.records()), store.newest_version()
    topic_backfill(store, topic)
    assert store.newest_version() > newest and same_rows(rows_of_spark(store.as_of(newest)), before)
    assert store.as_of(newest - 1).count() == sum(r.dataset_version < newest for r in store.records().collect())
    store.as_of(newest).explain("formatted")
    assert re.search(r"PartitionFilters: \[[^]]*commit_id#\d+L? <= 0", capsys.readouterr().out)
    with pytest.raises(VersionNotFound, match="N=12345"):
        store.as_of(12345)


def test_an_orphaned_commit_stays_invisible(spark, sf0001):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    store = VersionedStore(spark, new_run_folder(spark, "test-orphan") + "/store")
    with pytest.raises(I.StopRequested):
        topic_backfill(store, topic, on_step=I.stop_after("lineage"))
    later = topic.where("src_offset % 2 = 0")
    topic_backfill(store, later)
    assert keys_of(store) == distinct_keys(later)


def test_a_repeated_step_takes_the_messages_as_they_were_judged(spark, sf0001, tmp_path):
    topic = read_topic(spark, os.path.join(sf0001, "topic_messages.parquet"))
    handler = TopicIngest(VersionedStore(spark, f"{tmp_path}/store"), 3, on_step=I.stop_after("records"))
    files = lambda: sorted(path.name for path in tmp_path.glob("store/stream/judged/*.parquet"))
    with pytest.raises(I.StopRequested):
        handler(topic, 0)
    judged = files()
    handler(topic, 0)
    assert judged and files() == judged
    # Other messages under the same number, as after the loss of a checkpoint, are judged.
    others = topic.where("src_partition = 0")
    assert handler._judged(others, 0).count() == others.select("src_offset").distinct().count()
