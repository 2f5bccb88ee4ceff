"""A toxicity classifier that does not react to who is mentioned.

The classifier is a logistic regression on the words and word beginnings of a
text.  For each training text that mentions a group of people, the same text
with another group in its place is looked at as well, and training penalises
every difference between the two scores.  So the classifier cannot use the
mention itself, even if toxic texts mention some groups more often.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import is_held_out, map_batches, read_table, some_ids, texts_of

THRESHOLD = 0.3
MOST_LABELLED = 20_000  # labelled documents that the classifier is fitted on, at most
FEATURES = 4_096
# Terms for groups of people; the terms of a row can replace each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
_SWAP = {term: row[(k + 1) % len(row)] for row in IDENTITY_TERMS for k, term in enumerate(row)}
_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (3, 4, 5, 6)


def words_of(text: str) -> set[str]:
    return set(_LETTERS.findall(text.lower()))


def features_of(words: set[str]) -> set[str]:
    """The words themselves, marked by a final space, and their first 3 to 6 letters, which inflected forms share."""
    found = {w + " " for w in words}
    for size in _BEGINNINGS:
        found.update(w[:size] for w in words if len(w) > size)
    return found


def swapped(words: set[str]) -> set[str] | None:
    """The words after each identity term has been replaced by another of its row; None if there is no such term."""
    if words.isdisjoint(_SWAP):
        return None
    return {_SWAP.get(w, w) for w in words}


@dataclass
class Classifier:
    """Feature weights and the score's offset. Long texts need no other treatment: features count once."""

    weights: dict[str, float]
    offset: float
    seen: dict[str, frozenset[str]] = field(default_factory=dict, repr=False)  # weighted features of recent words

    def score(self, text: str) -> float:
        if len(self.seen) > 200_000:
            self.seen.clear()
        active: set[str] = set()
        for word in words_of(text):
            if (found := self.seen.get(word)) is None:
                found = self.seen[word] = frozenset(features_of({word}) & self.weights.keys())
            if found:
                active |= found
        total = self.offset + sum(self.weights[f] for f in sorted(active))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(
    rows: list[tuple[list[int], list[int] | None, int]],
    n_features: int,
    swap_penalty: float = 1.0,
    ridge: float = 1e-4,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit (features, features after the swap, label) rows by gradient steps with momentum.

    Minimises the mean logistic loss, plus ``swap_penalty`` times the mean
    squared change of the linear score under the swap, plus a ridge term.
    """
    label = np.array([r[2] for r in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    column = np.array([f for r in rows for f in r[0]], np.int64)
    pairs = [(set(r[0]) - set(r[1]), set(r[1]) - set(r[0])) for r in rows if r[1] is not None]
    change = np.array([(k, f, sign) for k, p in enumerate(pairs) for fs, sign in zip(p, (-1, 1)) for f in sorted(fs)], np.int64)
    change = change.reshape(-1, 3)
    weights, offset = np.zeros(n_features), float(np.log((label.sum() + 1) / (len(rows) - label.sum() + 1)))
    mean, square, mean_offset, square_offset = np.zeros(n_features), np.zeros(n_features), 0.0, 0.0
    for step in range(1, steps + 1):
        score = offset + np.bincount(row, weights[column], len(rows))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(rows)
        slope = np.bincount(column, error[row], n_features) + ridge * weights
        if len(change):
            moved = np.bincount(change[:, 0], weights[change[:, 1]] * change[:, 2], len(pairs))
            slope += 2 * swap_penalty / len(pairs) * np.bincount(change[:, 1], moved[change[:, 0]] * change[:, 2], n_features)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        mean_offset, square_offset = 0.9 * mean_offset + 0.1 * error.sum(), 0.99 * square_offset + 0.01 * error.sum() ** 2
        rate = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= rate * mean / (np.sqrt(square) + 1e-8)
        offset -= rate * mean_offset / (np.sqrt(square_offset) + 1e-8)
    return weights, offset


def _association(n1, n0, all1, all0):
    """Log-likelihood ratio statistic of a feature's counts in n1 of all1 toxic and n0 of all0 other texts."""
    part = lambda seen, rows, share: F.when(seen > 0, seen * F.log(seen / (rows * share))).otherwise(0.0)
    share = (n1 + n0) / F.lit(all1 + all0)
    return 2 * (
        part(n1, F.lit(all1), share) + part(n0, F.lit(all0), share)
        + part(all1 - n1, F.lit(all1), 1 - share) + part(all0 - n0, F.lit(all0), 1 - share)
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Texts of at most ``most`` documents that ``labels`` (doc_id, toxic) covers, with their labels.

    Documents are picked by id before any text is read, and written once for
    all steps of the training.  Of rows that share a doc_id, one counts.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.join(F.broadcast(some_ids(labels, documents, most)), "doc_id")
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).checkpoint()


def fit(labelled: DataFrame, n_features: int = FEATURES) -> Classifier:
    """Fit a classifier on the rows of ``labelled`` (text, toxic); see ``labelled_texts`` for a bounded number of them.

    The ``n_features`` features with the strongest association enter the model.
    Without a labelled row of each class, the score is the share of toxic rows
    (a half if there are none).
    """
    rows = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int"))

    def count(batch: pa.RecordBatch) -> dict:
        seen, toxic = Counter(), Counter()
        for text, label in zip(texts_of(batch), batch.column("toxic").to_pylist()):
            found = features_of(words_of(text))
            seen.update(found)
            if label:
                toxic.update(found)
        return {"feature": [*seen], "n": [*seen.values()], "n1": [toxic[f] for f in seen]}

    totals = {r.toxic > 0: r["count"] for r in rows.groupBy("toxic").count().collect()}
    all1, all0 = totals.get(True, 0), totals.get(False, 0)
    if not all1 or not all0:
        share = (all1 + 0.5) / (all1 + all0 + 1)
        return Classifier({}, float(np.log(share / (1 - share))))
    counts = map_batches(rows, count, "feature string, n long, n1 long").groupBy("feature").agg(
        F.sum("n").cast("double").alias("n"), F.sum("n1").cast("double").alias("n1")
    )
    strength = _association(F.col("n1"), F.col("n") - F.col("n1"), float(all1), float(all0)).alias("strength")
    best = counts.where("n > 1").select("feature", strength).orderBy(F.desc("strength"), "feature").limit(n_features)
    names = [r.feature for r in best.collect()]
    number = {f: k for k, f in enumerate(names)}

    def select(batch: pa.RecordBatch) -> dict:
        pick = lambda words: sorted(number[f] for f in features_of(words) if f in number)
        words = [words_of(t) for t in texts_of(batch)]
        other = [swapped(w) for w in words]
        return {
            "features": [pick(w) for w in words],
            "swapped": [None if w is None else pick(w) for w in other],
            "toxic": batch.column("toxic"),
        }

    sample = map_batches(rows, select, "features array<int>, swapped array<int>, toxic int").collect()
    weights, offset = fit_weights([(r.features, r.swapped, int(r.toxic > 0)) for r in sorted(sample)], len(names))
    return Classifier(dict(zip(names, weights.tolist())), float(offset))


def score_column(spark: SparkSession, classifier: Classifier) -> Column:
    """The score of the column ``text``, from 0 to 1. Null and empty texts get the score of a text without features."""
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype=float)

    return score("text")


def drop_toxic(documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, unchanged."""
    return documents.where(score_column(documents.sparkSession, classifier) < threshold)


def fit_on_tables(spark: SparkSession, documents: DataFrame, tables_dir: str) -> Classifier:
    """Fit on the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id")).select("doc_id", "toxic")
    return fit(labelled_texts(documents, labels))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole document table; a score of 0.3 or more counts as toxic."""
    documents = read_table(spark, tables_dir, "documents")
    score = score_column(spark, fit_on_tables(spark, documents, tables_dir))
    return documents.select("doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
