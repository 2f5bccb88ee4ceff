"""Phrase mining: which words belong together, judged by how often they occur as a phrase and apart.

Every run of two to four frequent words is counted exactly.  Words are numbered,
a phrase is the numbers of its words, and an invertible mix of those bits turns
it into a quotient and a remainder.  A counting quotient filter keeps phrases
sorted by the two: quotients as a bit vector, remainders in full, and counters
of one byte where that is enough.  So nothing is lost, a phrase takes a few
bytes, and filters from all parts of the corpus are merged in sorted order.

Only words that are frequent enough themselves can be part of a frequent
phrase.  Their numbers are joined to each stretch of the corpus by its own
vocabulary, so no task needs the whole dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.text import map_stream, read_table
from provenant.operators.sequence import dense_sequence
from provenant.workspace import new_run_folder

LEAST_COUNT = 30
LONGEST = 4
PHRASES = 2000  # reported for each language
SCALE = 2_000_000
DOMINATED_PERCENT = 80  # a phrase that occurs this often inside a longer one is left out

STRETCH_WORDS = 1 << 20  # words that are counted together
SHARE_ENTRIES = 1 << 22  # phrases, repeats included, that are merged in one task, about
SALTS = 8  # parts that the phrases with the same first or last words are dealt into

_CUT = b"\xff"  # stands for a cut between pieces; no UTF-8 text has this byte
_PREPARE = bytes.maketrans(b"\t.,;:!?\n\v\f\r", b" " + 10 * _CUT)


def words_of(text: str) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and 0xFF where a piece ends."""
    return text.encode().lower().translate(_PREPARE).replace(_CUT, b" \xff ").split()


class Numbers(dict):
    """Numbers words 0, 1, 2, ... as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _mix(half: np.ndarray, turn: int, bits: int) -> np.ndarray:
    mixed = (half + np.uint64(0x9E3779B97F4A7C15 * (turn + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return mixed >> np.uint64(64 - bits)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread keys of two halves of ``bits`` bits evenly; ``restore`` gives them back."""
    for turn in range(4):
        left, right = right, left ^ _mix(right, turn, bits)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for turn in reversed(range(4)):
        left, right = right ^ _mix(left, turn, bits), left
    return left, right


@dataclass
class QuotientFilter:
    """Permuted keys in ascending order, each with its count. The two halves of a key have ``bits`` bits each."""

    bits: int
    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, bits: int, left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Sort the keys and add up the counts (1 each by default) of equal ones."""
        counts = np.ones(len(left), np.int64) if counts is None else counts
        one = 2 * bits <= 64  # both halves fit into one number
        order = (left << np.uint64(bits) | right).argsort() if one else np.lexsort((right, left))
        left, right, counts = left[order], right[order], counts[order]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
        return cls(bits, left[first], right[first], np.add.reduceat(counts, first) if len(first) else counts)

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        some = [*filters]
        columns = (np.concatenate([getattr(f, name) for f in some]) for name in ("left", "right", "counts"))
        return cls.count(some[0].bits, *columns)

    def shares(self, share_bits: int) -> Iterator[tuple[int, bytes]]:
        """Cut the filter into 2**share_bits ranges of quotients; yields number and bytes of those that hold a key."""
        ends = np.arange(1, (1 << share_bits) + 1, dtype=np.uint64) << np.uint64(self.bits - share_bits)
        cuts = np.append(np.searchsorted(self.left, ends[:-1]), len(self.left)).tolist()
        for share, (a, b) in enumerate(zip([0, *cuts], cuts)):
            if a < b:
                yield share, QuotientFilter(self.bits, self.left[a:b], self.right[a:b], self.counts[a:b]).to_bytes(share_bits)

    def to_bytes(self, share_bits: int = 0) -> bytes:
        """One bit for each quotient and one for each key, the rest of every key in whole bytes, and the counters."""
        n = len(self.left)
        rest_bits = max(0, self.bits - share_bits - n.bit_length())
        within = self.left & np.uint64((1 << self.bits - share_bits) - 1)
        quotient = (within >> np.uint64(rest_bits)).astype(np.int64)
        present = np.zeros(n + (1 << self.bits - share_bits - rest_bits), bool)
        present[quotient + np.arange(n)] = True
        large = self.counts >= 255
        small = np.where(large, 255, self.counts).astype(np.uint8)
        rest = within & np.uint64((1 << rest_bits) - 1)
        return b"".join([
            np.array([n, len(present), rest_bits]).tobytes(), np.packbits(present).tobytes(),
            _bytes_of(rest, rest_bits), _bytes_of(self.right, self.bits), small.tobytes(), self.counts[large].tobytes(),
        ])

    @classmethod
    def from_bytes(cls, data: bytes, bits: int, share: int = 0, share_bits: int = 0) -> QuotientFilter:
        n, slots, rest_bits = np.frombuffer(data, np.int64, 3).tolist()
        at = 24 + -(-slots // 8)
        present = np.unpackbits(np.frombuffer(data, np.uint8, at - 24, 24), count=slots)
        quotient = (np.flatnonzero(present) - np.arange(n)).astype(np.uint64)
        rest, at = _numbers_of(data, at, n, rest_bits)
        right, at = _numbers_of(data, at, n, bits)
        counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data, np.int64, -1, at + n)
        left = np.uint64(share << bits - share_bits) | quotient << np.uint64(rest_bits) | rest
        return cls(bits, left, right, counts)


def _bytes_of(numbers: np.ndarray, bits: int) -> bytes:
    """The low bytes of each number, as many as ``bits`` need."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _numbers_of(data: bytes, at: int, n: int, bits: int) -> tuple[np.ndarray, int]:
    width = -(-bits // 8)
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    return whole.view("<u8").reshape(n).astype(np.uint64), at + n * width


def phrase_keys(words: np.ndarray, bits: int, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of two to ``longest`` words. A word number of 0 is no word; each half holds two of ``bits`` bits."""
    shift = np.uint64(bits)
    left, right, whole = [], [], words != 0
    pairs = words[:-1] << shift | words[1:]
    for size in range(2, longest + 1):
        whole = whole[: len(words) - size + 1] & (words[size - 1 :] != 0)
        at = np.flatnonzero(whole)
        left.append(pairs[at])
        right.append(np.zeros(len(at), np.uint64) if size == 2 else words[at + 2] << shift if size == 3 else pairs[at + 2])
    return np.concatenate(left), np.concatenate(right)


def read_stretches(documents: DataFrame, stretch_words: int = STRETCH_WORDS) -> DataFrame:
    """Stretches of text in one language: the number of each word in the stretch's own vocabulary, and its counts.

    Number 0 is a cut between pieces.  A stretch ends with the document that fills it.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, number = TaskContext.get().partitionId(), 0
        held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        size = 0

        def flush() -> dict:
            rows = []
            for k, (lang, (numbers, parts)) in enumerate(held.items(), number):
                words = np.concatenate(parts)
                kind = "<u2" if len(numbers) <= 1 << 16 else "<u4"
                rows.append((part << 40 | k, lang, words.astype(kind).tobytes(), [w.decode() for w in numbers if w != _CUT],
                             np.bincount(words, minlength=len(numbers))[1:]))
            return dict(zip(("stretch", "lang", "numbers", "words", "counts"), map(list, zip(*rows))))

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                numbers, parts = held.setdefault(lang, (Numbers({_CUT: 0}), []))
                found = [*words_of(text.as_py() or ""), _CUT]
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
                size += len(found)
                if size >= stretch_words:
                    yield flush()
                    number += len(held)
                    held.clear()
                    size = 0
        if held:
            yield flush()

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return map_stream(rows, work, "stretch long, lang string, numbers binary, words array<string>, counts array<long>")


def count_phrases(stretches: DataFrame, known: DataFrame, bits: int, share_bits: int, least: int, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases with ``least`` occurrences or more: lang, phrase (word numbers), f.

    ``known`` (within, number, id) gives the corpus-wide ids of a stretch's frequent words.
    """

    def count(stretch: pa.Table, ids: pa.Table) -> pa.Table:
        rows = []
        if stretch.num_rows and ids.num_rows:
            lang, data, size = stretch["lang"][0].as_py(), stretch["numbers"][0].as_py(), stretch["size"][0].as_py()
            table = np.zeros(size + 1, np.uint64)
            table[ids["number"].to_numpy()] = ids["id"].to_numpy()
            words = table[np.frombuffer(data, "<u2" if size < 1 << 16 else "<u4")]
            found = QuotientFilter.count(2 * bits, *permute(*phrase_keys(words, bits, longest), 2 * bits))
            rows = [{"lang": lang, "share": share, "filter": part} for share, part in found.shares(share_bits)]
        return pa.Table.from_pylist(rows, schema=pa.schema({"lang": pa.string(), "share": pa.int64(), "filter": pa.binary()}))

    def merge(parts: pa.Table) -> pa.Table:
        share = parts["share"][0].as_py()
        merged = QuotientFilter.merge(QuotientFilter.from_bytes(p.as_py(), 2 * bits, share, share_bits) for p in parts["filter"])
        often = merged.counts >= least
        halves = restore(merged.left[often], merged.right[often], 2 * bits)
        low = np.uint64((1 << bits) - 1)
        words = np.stack([w for half in halves for w in (half >> np.uint64(bits), half & low)], axis=1).astype(np.int64)
        return pa.table({
            "lang": pa.array([parts["lang"][0].as_py()] * len(words), pa.string()),
            "phrase": pa.array([[w for w in row if w] for row in words.tolist()], pa.list_(pa.int64())),
            "f": pa.array(merged.counts[often], pa.int64()),
        })

    texts = stretches.select("stretch", "lang", "numbers", F.size("words").alias("size")).groupBy("stretch")
    filters = texts.cogroup(known.groupBy("within")).applyInArrow(count, "lang string, share long, filter binary")
    return filters.groupBy("lang", "share").applyInArrow(merge, "lang string, phrase array<long>, f long")


def score(counts: DataFrame) -> DataFrame:
    """The phrases of ``counts`` (lang, phrase, f) of two words or more: a, l, r and score of their weakest cut.

    Phrases that mostly occur inside a longer one are left out.  Very common
    words begin or end many phrases, so the counts of parts are dealt into
    ``SALTS`` copies.
    """
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("f", "a")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int").alias("salt")
    cuts = phrases.select("lang", "phrase", "a", salt, F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    part = lambda name, size: counts.select(
        "lang", F.col("phrase").alias(name), F.col("f").alias(size), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    cuts = cuts.withColumn("head", F.slice("phrase", 1, F.col("k"))).withColumn("tail", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    cuts = cuts.join(part("head", "l"), ["lang", "head", "salt"]).join(part("tail", "r"), ["lang", "tail", "salt"])
    exact = F.expr(f"cast({SCALE} * cast(a AS decimal(28, 0)) div cast(l + r AS decimal(20, 0)) AS long)")
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    scored = cuts.withColumn("score", exact).groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    sizes = F.sequence(F.lit(2), F.size("phrase") - 1)
    inside = F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - n + 1), lambda k: F.slice("phrase", k, n)
    )))
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    dominated = F.expr(f"100 * cast(longer AS decimal(20, 0)) >= {DOMINATED_PERCENT} * cast(a AS decimal(20, 0))")
    return scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~dominated).drop("longer")


def first_of_each(rows: DataFrame, group: str, order: list, most: int, ties: bool = False) -> DataFrame:
    """The first ``most`` rows of each group, with ``rank``. A large group is cut down in parts before it meets."""
    place = F.rank() if ties else F.row_number()
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(64)))
    some = dealt.withColumn("rank", place.over(Window.partitionBy(group, "part").orderBy(*order))).where(F.col("rank") <= most)
    return some.drop("part").withColumn("rank", place.over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)


def mine(documents: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES, stretch_words: int = STRETCH_WORDS) -> DataFrame:
    """The strongest ``most`` phrases of each language of ``documents`` (lang, text).

    Returns lang, rank (from 1), phrase, a (its count), l and r (counts of the
    two parts of its weakest cut), n (words in the language) and score.  Rows
    count as often as they occur, null texts hold no word, null languages are
    taken as ``und``.  A language without a phrase of ``least`` occurrences has no rows.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "phrases")
    read_stretches(documents, stretch_words).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    words = stretches.select("stretch", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "entry")).select(
        "stretch", "lang", (F.col("number") + 1).alias("number"), F.col("entry.words").alias("word"), F.col("entry.counts").alias("f")
    )
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    dictionary = dense_sequence(frequent, ["lang", "word"], "id", start=1).checkpoint()
    size, used = dictionary.agg(F.count(F.lit(1)), F.coalesce(F.sum("f"), F.lit(0))).first()
    bits = max(1, size.bit_length())
    shares = min(2 * bits, (used * (LONGEST - 1) // SHARE_ENTRIES).bit_length())
    known = words.select("stretch", "lang", "number", "word").join(dictionary.select("lang", "word", "id"), ["lang", "word"])
    phrases = count_phrases(stretches, known.select(F.col("stretch").alias("within"), "number", "id"), bits, shares, least)
    phrases.write.parquet(f"{folder}/phrases")

    counts = spark.read.parquet(f"{folder}/phrases").union(dictionary.select("lang", F.array("id"), "f"))
    strength = [F.desc("score"), F.desc("a")]
    best = first_of_each(score(counts), "lang", strength, most, ties=True).drop("rank").checkpoint()
    spelled = (
        best.select("lang", "phrase", F.posexplode("phrase").alias("k", "id"))
        .join(dictionary.select("id", "word"), "id")
        .groupBy("lang", "phrase")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "word"))), lambda w: w["word"]), " ").alias("text"))
    )
    named = best.join(spelled, ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")
    ranked = first_of_each(named, "lang", [*strength, "phrase"], most).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of the whole document table."""
    return mine(read_table(spark, tables_dir, "documents"))
