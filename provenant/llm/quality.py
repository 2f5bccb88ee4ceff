"""Quality filter: plain counts for each text, and a likelihood ratio between trusted and raw text.

The ratio compares two multinomials over hashed byte n-grams, one of texts that
people judged to be good, one of the whole raw corpus.  Its mean over a text's
n-grams tells which of the two the text resembles.  One threshold decides about
every document, so reruns agree.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import map_batches, map_stream, read_table, texts_of
from provenant.workspace import shared_root

NGRAM_BYTES = 4
BUCKETS = 1 << 16
MOST_SENT = 1_000_000  # ids of trusted documents that are sent to all executors; for more, the texts are shuffled
TRUSTED_KEPT = 0.995  # share of the trusted texts that the threshold spares
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
_CHUNK = 1 << 20


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    inside = bytearray(len(words))
    for k, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            inside[k : k + 3] = b"\1\1\1"
    return sum(inside)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def buckets_of(text: bytes) -> np.ndarray:
    """Bucket of each run of four bytes."""
    data = np.frombuffer(text, np.uint8)
    size = max(0, len(data) - NGRAM_BYTES + 1)
    gram = np.zeros(size, np.uint64)
    for k in range(NGRAM_BYTES):
        gram = gram << np.uint64(8) | data[k : k + size]
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _chunks(text: bytes):
    """Stretches of a text that hold each of its n-grams once."""
    return (text[k : k + _CHUNK + NGRAM_BYTES - 1] for k in range(0, max(1, len(text) - NGRAM_BYTES + 1), _CHUNK))


def count_buckets(documents: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches):
        counts, waiting, size = np.zeros(BUCKETS, np.int64), [], 0
        for part in (part for batch in batches for text in texts_of(batch) for part in _chunks(text.encode())):
            waiting.append(buckets_of(part))
            size += len(part)
            if size > _CHUNK:
                counts += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                waiting, size = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield {"bucket": used, "n": counts[used]}

    counted = map_stream(documents.select("text"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.bucket.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    return counts


@dataclass
class Ratio:
    """Log-likelihood ratio of each bucket, and the least mean ratio of a text that is kept."""

    logs: np.ndarray
    threshold: float = -np.inf

    @classmethod
    def between(cls, trusted: np.ndarray, raw: np.ndarray) -> Ratio:
        smooth = lambda counts: (counts + 0.5) / (counts.sum() + 0.5 * len(counts))
        return cls(np.log(smooth(trusted) / smooth(raw)).astype(np.float32))

    def mean(self, text: str) -> float:
        """Mean ratio over the n-grams of ``text``; 0 if it is shorter than one."""
        total, size = 0.0, 0
        for part in _chunks(text.encode()):
            found = self.logs[buckets_of(part)]
            total, size = total + float(found.sum(dtype=np.float64)), size + len(found)
        return total / size if size else 0.0


def fit(trusted: DataFrame, raw: DataFrame, trusted_kept: float = TRUSTED_KEPT) -> Ratio:
    """Compare all texts of ``trusted`` with all of ``raw``; keep ``trusted_kept`` of the trusted texts.

    Without trusted texts every text is kept.
    """
    ratio = Ratio.between(count_buckets(trusted), count_buckets(raw))
    shared = raw.sparkSession.sparkContext.broadcast(ratio)
    means = map_batches(
        trusted.where("text is not null").select("text"),
        lambda batch: {"mean": [shared.value.mean(t) for t in texts_of(batch)]}, "mean double",
    )
    found = means.agg(F.percentile_approx("mean", 1 - trusted_kept, 10_000)).first()[0]
    ratio.threshold = -np.inf if found is None else float(found)
    return ratio


def judge(documents: DataFrame, ratio: Ratio) -> DataFrame:
    """Per row of ``documents``: doc_id, the counts, ``ratio``, base_failed and kept. A null text has no words.

    Texts with fewer than 50 words, or with more than half of their words in
    repeated three-word windows, fail at once; the ratio decides on the others.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ratio)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept")

    def measure(text: str) -> tuple:
        data = text.encode()
        words = data.split()
        repeated = repeated_words(words)
        failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
        mean = shared.value.mean(text)
        return (
            len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            duplicate_lines(data), repeated, mean, failed, not failed and mean >= shared.value.threshold,
        )

    def work(batch: pa.RecordBatch) -> dict:
        rows = [measure(t) for t in texts_of(batch)]
        return {"doc_id": batch.column("doc_id")} | {name: [r[k] for r in rows] for k, name in enumerate(names)}

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, base_failed boolean, kept boolean"
    )
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), work, schema)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole document table; all documents labelled as good are the trusted texts."""
    documents = read_table(spark, tables_dir, "documents")
    shared_root(spark)
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct().checkpoint()
    ids = F.broadcast(good) if good.count() <= MOST_SENT else good
    return judge(documents, fit(documents.join(ids, "doc_id", "left_semi"), documents))
