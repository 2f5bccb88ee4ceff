"""Language identification with one character language model for each language.

The models are interpolated Kneser-Ney models over four characters.  Spark counts
every n-gram of the training texts and writes the counts as files sorted by key.
Each executor gets a copy of them and maps it into memory, so that the models may
grow with the corpus.  A text gets the language with the least cross-entropy per
character.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import is_held_out, map_batches, read_table, texts_of
from provenant.workspace import new_run_folder, shared_root

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
MODEL_FILES = 16
SHARPNESSES = tuple(2.0**k for k in range(8))  # how strongly a gap in entropy counts, as far as confidence goes
_BITS = 16  # for each character of a key; the few letters beyond the first 65,536 characters share their numbers
_OTHER = re.compile(r"[\W\d_]+")
_CHUNK = 1 << 20
_FIELDS = ("part", "key", "lang", "n", "kinds")


def codes(text: str) -> np.ndarray:
    """The letters of ``text`` in lower case as numbers, with one space for each stretch of other characters and at the ends."""
    letters = _OTHER.sub(" ", text.lower()).strip()
    return np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.int64) & (1 << _BITS) - 1


def keys_of(found: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-grams of a text as 64-bit keys, the first character in the highest bits."""
    size = max(0, len(found) - order + 1)
    keys = np.zeros(size, np.int64)
    for k in range(order):
        keys = keys << _BITS | found[k : k + size]
    return keys


def _last(order: int) -> int:
    """Mask for the last ``order`` characters of a key."""
    return -1 if order == ORDER else (1 << _BITS * order) - 1


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@functools.lru_cache(maxsize=1)
def _open_counts(files: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The model files as one array in mapped memory, a row for each field, and the places where its parts start.

    The first worker of an executor to come here writes the array beside the
    files.  Workers that come at the same time write equal ones.
    """
    paths = [SparkFiles.get(name) for name in files]
    joined = f"{paths[0]}.npy"
    if not os.path.exists(joined):
        own = f"{joined}.{uuid.uuid4().hex}"
        sizes = [pq.read_metadata(path).num_rows for path in paths]
        table = np.lib.format.open_memmap(own, "w+", np.int64, (len(_FIELDS), sum(sizes)))
        for path, end, size in zip(paths, np.cumsum(sizes), sizes):
            rows = pq.read_table(path)
            for k, name in enumerate(_FIELDS):
                table[k, end - size : end] = rows.column(name).to_numpy()
        table.flush()
        os.replace(own, joined)
    table = np.load(joined, mmap_mode="r")
    return table, np.searchsorted(table[0], np.arange(2 * ORDER + 1))


@dataclass
class Models:
    """Languages, the number of different letters, and the names of the files with the counts.

    The files hold two parts for each n-gram length: for each context how many
    n-grams follow it (``n``) and how many different ones (``kinds``), and for
    each n-gram its count.  Shorter n-grams count the different characters that
    come before them.
    """

    languages: list[str]
    letters: int = 1
    files: tuple[str, ...] = ()
    sharpness: float = 1.0
    worst: float = np.inf

    def entropies(self, texts: Iterable[str]) -> np.ndarray:
        """For each text the cross-entropy of each language per character, in nats; undefined for texts without a letter."""
        sums, sizes = [], []
        waiting: list[tuple[int, np.ndarray]] = []

        def settle() -> None:
            owners, pieces = [owner for owner, _ in waiting], [keys for _, keys in waiting]
            starts = np.cumsum([0, *map(len, pieces[:-1])])
            distinct, at = np.unique(np.concatenate(pieces), return_inverse=True)
            found = [np.add.reduceat(logs[at], starts) for logs in self._log_chances(distinct)]
            for owner, piece, total in zip(owners, pieces, np.stack(found, axis=1)):
                sums[owner] += total
                sizes[owner] += len(piece)
            waiting.clear()

        held = 0
        for owner, text in enumerate(texts):
            sums.append(np.zeros(len(self.languages)))
            sizes.append(0)
            for keys in self._pieces(text):
                waiting.append((owner, keys))
                held += len(keys)
                if held >= _CHUNK:
                    settle()
                    held = 0
        if waiting:
            settle()
        counts = np.array(sizes, np.float64)
        counts[counts == 0] = np.nan
        return -np.array(sums).reshape(len(sizes), len(self.languages)) / counts[:, None]

    @staticmethod
    def _pieces(text: str) -> Iterator[np.ndarray]:
        if _has_letter(text):
            found = codes(text)
            found = np.append(found, [32] * (ORDER - len(found))).astype(np.int64)  # a text of one letter
            for start in range(0, len(found) - ORDER + 1, _CHUNK):
                yield keys_of(found[start : start + _CHUNK + ORDER - 1])

    def _log_chances(self, keys: np.ndarray) -> np.ndarray:
        """For each language the log-probability of the last character of each n-gram after the ones before it."""
        chance = np.full((len(self.languages), len(keys)), 1 / self.letters)
        for order in range(1, ORDER + 1):
            grams = keys & _last(order)
            totals = np.ones_like(chance)
            at, lang, n, kinds = self._find(2 * order - 2, (grams.view(np.uint64) >> np.uint64(_BITS)).view(np.int64))
            totals[lang, at] = n
            chance[lang, at] *= DISCOUNT * kinds / n
            at, lang, n, _ = self._find(2 * order - 1, grams)
            chance[lang, at] += (n - DISCOUNT) / totals[lang, at]
        return np.log(chance)

    def _find(self, part: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stored rows with the keys in ``asked``: the place of the key there, language, n and kinds."""
        table, starts = _open_counts(self.files)
        stored = table[1, starts[part] : starts[part + 1]]
        first = np.searchsorted(stored, asked)
        size = np.searchsorted(stored, asked, "right") - first
        rows = np.repeat(starts[part] + first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.repeat(np.arange(len(asked)), size), table[2, rows], table[3, rows], table[4, rows]

    def predict(self, texts: Iterable[str]) -> Iterator[tuple[str, float, bool]]:
        """For each text its language, the confidence from 0 to 1, and whether it is like the training texts at all."""
        if not self.languages:
            yield from ((UNKNOWN, 0.0, False) for _ in texts)
            return
        for entropy in self.entropies(texts):
            if np.isnan(entropy[0]):
                yield UNKNOWN, 0.0, False
                continue
            best = int(entropy.argmin())
            odds = np.exp(-self.sharpness * (entropy - entropy[best]))
            yield self.languages[best], float(1 / odds.sum()), bool(entropy[best] <= self.worst)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Counts (lang, key, n) of all n-grams in the texts of each language."""

    def work(batch: pa.RecordBatch) -> dict:
        texts: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}
        out: list[tuple[str, np.ndarray, np.ndarray]] = []

        def settle(lang: str) -> None:
            out.append((lang, *np.unique(np.concatenate(texts.pop(lang)), return_counts=True)))

        for text, lang in zip(texts_of(batch), batch.column("lang").to_pylist()):
            keys = keys_of(codes(text))
            texts.setdefault(lang, []).append(keys)
            size[lang] = size.get(lang, 0) + len(keys)
            if size[lang] > 4 * _CHUNK:
                settle(lang)
                size[lang] = 0
        for lang in [*texts]:
            settle(lang)
        return {
            "lang": np.repeat([o[0] for o in out], [len(o[1]) for o in out]) if out else [],
            "key": np.concatenate([o[1] for o in out]) if out else [],
            "n": np.concatenate([o[2] for o in out]) if out else [],
        }

    counted = map_batches(labelled.select("text", "lang"), work, "lang string, key long, n long")
    return counted.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def ship_counts(counts: DataFrame, languages: list[str]) -> tuple[int, tuple[str, ...]]:
    """Write the counts of all n-gram lengths, sorted, and send the files to all executors.

    Returns the number of different letters and the names of the files.
    """
    spark = counts.sparkSession
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    grams = counts.select(number.alias("lang"), "key", "n")
    parts = []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            grams = grams.groupBy("lang", F.col("key").bitwiseAND(_last(order)).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        contexts = grams.groupBy("lang", F.shiftrightunsigned("key", _BITS).alias("key"))
        contexts = contexts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
        parts.append(contexts.withColumn("part", F.lit(2 * order - 2)))
        parts.append(grams.withColumns({"kinds": F.lit(0).cast("long"), "part": F.lit(2 * order - 1)}))
    table = functools.reduce(DataFrame.unionByName, parts).select(*_FIELDS)
    folder = new_run_folder(spark, "language-models")
    table.repartitionByRange(MODEL_FILES, *_FIELDS[:3]).sortWithinPartitions(*_FIELDS[:3]).write.parquet(folder)
    written = spark.read.parquet(folder)
    paths = sorted(written.inputFiles())
    for path in paths:
        spark.sparkContext.addFile(path)
    letters = written.where("part = 1").select("key").distinct().count() + 1
    return letters, tuple(map(os.path.basename, paths))


def fit(labelled: DataFrame) -> Models:
    """Fit models on ``labelled`` (doc_id, text, lang); rows without text or language are left out.

    All n-grams of all texts are counted and kept.  Confidence and rejection are
    set on all training texts too: the confidence so that it is right as often
    as it says, the rejection so that it spares 999 in 1,000.  Without a text to
    learn from, the models know no language.
    """
    shared_root(labelled.sparkSession)
    usable = labelled.where("text is not null and lang is not null")
    counts = count_ngrams(usable).checkpoint()
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not languages:
        return Models([])
    models = Models(languages, *ship_counts(counts, languages))
    number = {lang: k for k, lang in enumerate(languages)}

    def measure(batch: pa.RecordBatch) -> dict:
        """For each text with a letter its least entropy, and its loss at each sharpness."""
        entropy = models.entropies(texts_of(batch))
        right = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], np.int64)
        known = (right >= 0) & ~np.isnan(entropy[:, 0])
        entropy, right = entropy[known], right[known]
        gap = entropy - entropy[np.arange(len(right)), right][:, None]
        losses = [np.log(np.exp(np.clip(-scale * gap, -50, 50)).sum(axis=1)) for scale in SHARPNESSES]
        return {"least": entropy.min(axis=1), "losses": np.stack(losses, axis=1).tolist()}

    measured = map_batches(usable.select("text", "lang"), measure, "least double, losses array<double>").checkpoint()
    losses = [F.avg(F.col("losses")[k]) for k in range(len(SHARPNESSES))]
    worst, *losses = measured.agg(F.percentile_approx("least", 0.999, 100_000), *losses).first()
    if worst is not None:
        models.worst = worst * 1.05
        models.sharpness = SHARPNESSES[int(np.argmin(losses))]
    return models


def identify(documents: DataFrame, models: Models) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred, score and ``accepted``.

    Texts that are null or have no letter get ``und`` with score 0.  Any other
    text gets the most likely learned language; ``accepted`` is false if it is
    unlike the training texts of every language.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = [*models.predict(texts_of(batch))]
        lang, score, accepted = zip(*found) if found else ((), (), ())
        return {"doc_id": batch.column("doc_id"), "lang_pred": lang, "score": score, "accepted": accepted}

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), work, schema)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of the whole document table with models of the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    models = fit(documents.where(~is_held_out("doc_id")).select("doc_id", "text", "lang"))
    return identify(documents, models).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted"
    )
