"""Batch ingest plans: rebuild the store from the topic or straight from the folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.functions.payload import payload_text
from provenant.functions.rules import Rule
from provenant.functions.times import batch_of
from provenant.operators import quality as Q
from provenant.plans.store import FOLDER_LAYOUT, TOPIC_LAYOUT, VersionedStore
from provenant.sources.topic import MESSAGE_KEY


def judge_deliveries(deliveries: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Topic deliveries as the store commits them: distinct, parsed, judged, batched, raw text kept."""
    parsed = Q.parse_messages(deliveries, keep=("payload",))
    judged = Q.with_batch(Q.with_errors(parsed, rules))
    return judged.withColumn("raw_payload", payload_text(F.col("payload"))).drop("payload").dropDuplicates(MESSAGE_KEY)


def topic_backfill(
    store: VersionedStore,
    deliveries: DataFrame,
    now: dt.datetime | None = None,
    on_step: Callable[[str], None] | None = None,
) -> int:
    """Commit the whole retained topic in one run, with the versions a stream would give.

    Micro-batches are the 15-second windows of publish time, so the result does
    not depend on how the topic is read.  Rerunning changes nothing: committed
    batches are skipped.
    """
    store.init()
    return store.commit(judge_deliveries(deliveries), now, on_step)


def judge_file_records(records: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Stamped file records judged, with micro-batch = 15-second window of the file's modification time."""
    judged = Q.with_errors(records, rules)
    return judged.withColumn("batch_id", batch_of(F.col("modified_at")))


def folder_to_dataset(
    store: VersionedStore,
    stamped: DataFrame,
    now: dt.datetime | None = None,
    on_step: Callable[[str], None] | None = None,
) -> int:
    """Commit stamped file records (from ``files.ingest_records``) straight into the store."""
    if store.layout is not FOLDER_LAYOUT:
        raise ValueError("folder ingest needs a store with the folder layout")
    store.init()
    return store.commit(judge_file_records(stamped), now, on_step)


__all__ = ["TOPIC_LAYOUT", "FOLDER_LAYOUT", "judge_deliveries", "topic_backfill", "folder_to_dataset"]
