"""Remove passages that a document shares with an earlier one, line by line.

A run is a stretch of lines with just enough words for a passage.  Every shared
passage is made up of runs, so it is found by looking up, for each run of a
document, the first document that has the same run.  Documents are never
compared in pairs: a passage in a million documents gives a few rows for each.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from provenant.llm.groups import whole_groups
from provenant.llm.text import map_batches, map_stream, read_table, texts_of
from provenant.workspace import shared_root

FEWEST_WORDS = 50


def runs_of(text: str, fewest_words: int) -> list[tuple[int, int, bool, int, int]]:
    """Runs of ``text`` as (place, hash, counted, first line number, last line number).

    The runs follow each other: each adds a line at the end of the one before
    or drops its first line, and has ``fewest_words`` or more.  Together they
    cover every stretch of lines with that many words.  Lines without a word
    are passed over.

    The hash of a run's first occurrence is that of its lines.  A later one has
    two rows: one with the same hash, not ``counted``, and one whose hash
    depends on how many came before, which only texts with as many share.
    """
    numbers, hashes, words = [], [], []
    for number, line in enumerate(text.encode().split(b"\n")):
        if size := len(line.split()):
            numbers.append(number)
            hashes.append(xxh64_intdigest(line))
            words.append(size)
    if sum(words) < fewest_words:
        return []
    lines = memoryview(np.array(hashes, np.uint64).tobytes())
    found, seen = [], Counter()
    first, size, place = 0, 0, 0
    for last, more in enumerate(words):
        size += more
        while size >= fewest_words:
            run = lines[8 * first : 8 * last + 8]
            key = xxh64_intdigest(run)
            if seen[key]:
                found.append((place, key - (1 << 63), False, numbers[first], numbers[last]))
            found.append((place, xxh64_intdigest(run, seen[key]) - (1 << 63), True, numbers[first], numbers[last]))
            seen[key] += 1
            place += 1
            if size - words[first] < fewest_words:
                break
            size -= words[first]
            first += 1
    return found


def run_table(documents: DataFrame, fewest_words: int) -> DataFrame:
    """Runs of all documents; ``version`` tells texts with the same doc_id apart."""
    names = ("place", "run", "counted", "first", "last")

    def work(batch: pa.RecordBatch) -> dict:
        found = [runs_of(text, fewest_words) for text in texts_of(batch)]
        sizes = [len(runs) for runs in found]
        rows = [*zip(*(run for runs in found for run in runs))] or [()] * len(names)
        ids = {name: np.repeat(batch.column(name).to_numpy(), sizes) for name in ("doc_id", "version")}
        return ids | dict(zip(names, rows))

    source = documents.where("doc_id is not null and text is not null")
    source = source.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return map_batches(source, work, "doc_id long, version long, place int, run long, counted boolean, first int, last int")


def shared_passages(documents: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """Per text with lines to delete: doc_id, version and ``spans``, the first and last line number of each passage."""
    shared_root(documents.sparkSession)
    runs = run_table(documents, fewest_words).distinct()
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = (
        runs.join(first.where("first_id < last_id"), "run")
        .where("doc_id > first_id")
        .select("doc_id", "version", "place", "counted", "first", "last")
        .repartition("doc_id", "version")
        .sortWithinPartitions("doc_id", "version", "place")
    )

    def connect(batches):
        for table, bounds in whole_groups(batches, ["doc_id", "version"]):
            place, first, last = (table.column(c).to_numpy() for c in ("place", "first", "last"))
            # Runs that follow each other are one passage.  It stays if the text only repeats itself in it.
            turns = np.union1d(bounds[:-1], np.flatnonzero(np.diff(place) > 1) + 1)
            counted = np.logical_or.reduceat(table.column("counted").to_numpy(), turns)
            ends = np.append(turns[1:], len(place)) - 1
            spans: dict[tuple[int, int], list[dict]] = {}
            ids = zip(*(table.column(c).to_numpy()[turns[counted]].tolist() for c in ("doc_id", "version")))
            for key, a, b in zip(ids, first[turns[counted]].tolist(), last[ends[counted]].tolist()):
                spans.setdefault(key, []).append({"first": a, "last": b})
            yield {"doc_id": [k[0] for k in spans], "version": [k[1] for k in spans], "spans": [*spans.values()]}

    return map_stream(shared, connect, "doc_id long, version long, spans array<struct<first: int, last: int>>")


def delete_shared_passages(documents: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``documents`` with the passages deleted that an earlier document (one of lower doc_id) has too.

    Adds ``deleted``, the spans of line numbers, in place of any column of that name.  All rows and columns stay; a
    document that is nothing but shared passages keeps an empty text.  Passages
    under ``fewest_words`` stay, so stock phrases are left alone.  A passage
    that a document repeats is deleted as often as an earlier one has it.  Rows
    without text or doc_id are unchanged, and rows with the same doc_id never
    lose lines to each other.
    """
    spans = shared_passages(documents, fewest_words).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans")
    )
    left = F.filter(
        F.split("text", "\n", -1),
        lambda line, number: ~F.exists("_spans", lambda span: number.between(span["first"], span["last"])),
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return (
        documents.join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
        .withColumn("text", text)
        .select(*(name for name in documents.columns if name != "deleted"), F.col("_spans").alias("deleted"))
    )


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole document table without passages of 50 words or more that an earlier document has."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return delete_shared_passages(documents)
