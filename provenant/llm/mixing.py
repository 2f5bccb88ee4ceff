"""Mix the documents of several sources so that each source gets its share of words.

The mix is a sequence of slots of equally many words.  Slot n takes the source
in whose stretch of the cumulative weights the n-th golden-ratio point falls.
These points are spread so evenly that every stretch of the mix, not only the
whole, follows the weights.  The r-th slot of a source reads the r-th block of
its words, with its documents in shuffled order; after the last block the
source starts over.  The last block of a pass and of the whole target may be
shorter, so that every source reaches exactly its target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.text import WORD, map_batches, map_stream, read_table
from provenant.workspace import shared_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words in the mix for each word of the input
MOST_REPEATS = 2
SLOT_WORDS = 500
_STRETCH = 1 << 16  # slots that one row of the schedule's first step stands for
_GOLDEN = 0x9E3779B97F4A7C15  # 2**64 over the golden ratio


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` words to each (source, source_size).

    Sources weigh ``weights`` in turn, in code point order with null last.  A
    source gets the level L times its weight, but at most ``most_repeats``
    times its size.  L is where all targets add up to ``share`` of all words:
    with the sources sorted by the level at which they reach their limit, it
    is the one level that fits between two neighbours.  There is one row for
    each source, so one task can sort them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)).cast("double")
    full = (most_repeats * F.col("source_size") / F.col("weight")).alias("full")
    by_level = Window.orderBy("full", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    rows = sizes.withColumn("weight", weight).select("*", full)
    limited_before = F.coalesce(
        F.sum(most_repeats * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - limited_before) / open_weight
    rows = rows.withColumn("level", level)
    fits = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everything)["level"]
    fits = F.coalesce(fits, F.max("full").over(everything))
    return rows.withColumn("target", F.least(most_repeats * F.col("source_size"), fits * F.col("weight"))).drop(
        "full", "level", "weight"
    )


def golden_points(slot: np.ndarray) -> np.ndarray:
    """A point from 0 to 1 for each slot number: its multiples of the golden ratio, without the whole part."""
    return ((slot.astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN)) / 2.0**64


def schedule(spark: SparkSession, slots: list[int], points: Callable[[np.ndarray], np.ndarray] = golden_points) -> DataFrame:
    """Which slot of the mix is the ``rank``-th one of each source, as (slot, source_no, rank).

    Source k gets ``slots[k]`` slots: the first ones whose point falls into its
    stretch of the cumulative weights.  The points give a source a few slots
    more or less than that.  The ones too many stay empty, and the missing ones
    follow the end of the schedule, with the sources in turn.

    A source can have most slots, so none is ranked as a whole: ranks count on
    from what the source has in earlier stretches of the schedule.
    """
    total = sum(slots)
    ends = np.cumsum(slots) / max(total, 1)

    def draw(stretch: int) -> tuple[np.ndarray, np.ndarray]:
        slot = np.arange(stretch * _STRETCH, min((stretch + 1) * _STRETCH, total))
        return slot, np.minimum(np.searchsorted(ends, points(slot), "right"), len(ends) - 1)

    def count(batch: pa.RecordBatch) -> dict:
        rows = [
            (stretch, source, drawn) for stretch in batch.column("id").to_pylist()
            for source, drawn in zip(*map(np.ndarray.tolist, np.unique(draw(stretch)[1], return_counts=True)))
        ]
        return dict(zip(("stretch", "source_no", "drawn"), zip(*rows) if rows else ((), (), ())))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for stretch, before in zip(*(batch.column(c).to_pylist() for c in ("stretch", "before"))):
                slot, source = draw(stretch)
                order = np.argsort(source, kind="stable")
                found, first = np.unique(source[order], return_index=True)
                skipped = {row["source_no"]: row["before"] for row in before}
                start = np.array([skipped[k] for k in found.tolist()]) - first
                ranks = np.arange(len(order)) + np.repeat(start, np.diff(np.append(first, len(order))))
                yield {"slot": slot[order], "source_no": source[order], "rank": ranks}

    stretches = spark.range(-(-total // _STRETCH))
    counts = map_batches(stretches, count, "stretch long, source_no int, drawn long").checkpoint()
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct("source_no", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)).alias("before")).alias("before")
    ranked = map_stream(
        counts.select("stretch", before).groupBy("stretch").agg(F.collect_list("before").alias("before")),
        rank, "slot long, source_no int, rank long",
    )
    wanted = F.broadcast(spark.createDataFrame([*enumerate(slots)], "source_no int, slots long"))
    drawn = counts.groupBy("source_no").agg(F.sum("drawn").alias("drawn"))
    missing = wanted.join(drawn, "source_no", "left").fillna(0, ["drawn"]).where("drawn < slots").select(
        "source_no", "drawn", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("rank")
    )
    after = (total + (F.col("rank") - F.col("drawn")) * len(slots) + F.col("source_no")).alias("slot")
    return ranked.join(wanted, "source_no").where("rank < slots").drop("slots").select("slot", "source_no", "rank").union(
        missing.select(after, "source_no", "rank")
    )


def word_positions(documents: DataFrame, total: int, seed: int) -> DataFrame:
    """Add ``start``: the words before each document in its source's shuffled order.

    A source can hold most documents, so none is sorted as a whole: documents
    fall into buckets by their shuffle key, get their position in the bucket,
    and add the words of the earlier buckets.
    """
    buckets = 1 << max(0, (total // 1_000_000).bit_length())
    keyed = documents.withColumn("key", F.xxhash64(F.coalesce("doc_id", "row"), F.lit(seed)))
    keyed = keyed.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    offsets = offsets.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket"))
    return placed.join(offsets.alias("o"), same).select("d.*", (F.col("offset") + F.col("inside")).alias("start"))


def mix(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    slot_words: int = SLOT_WORDS,
    seed: int = 0,
    keep: tuple[str, ...] = (),
    points: Callable[[np.ndarray], np.ndarray] = golden_points,
) -> DataFrame:
    """Per row of ``documents``: doc_id, source, size (words), source_size, target, and ``pieces``.

    ``pieces`` lists the stretches of words that the mix takes from the
    document, as (slot, first word, number of words), one for each pass over
    the source in which it is taken; ``taken`` is their sum.  Sorted by slot,
    the pieces of all documents are the mix.  A document that goes on in its
    source's next slots is one piece, in the slot where it begins.  Null and blank
    texts have no words and no pieces.  Rows with the same doc_id are mixed
    one by one; ``keep`` names columns of ``documents`` that the result has too,
    to tell them apart.  The number of sources must fit into the driver.
    """
    spark = documents.sparkSession
    shared_root(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size, *keep)
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats).orderBy(F.col("source").isNull(), "source").collect()
    total = sum(t.source_size for t in targets)
    numbered = []
    for k, t in enumerate(targets):
        # A target is whole passes over the source and the first ``rest`` words of another.
        passes, rest = divmod(round(t.target or 0), t.source_size) if t.source_size else (0, 0)
        blocks = -(-t.source_size // slot_words)
        numbered.append((k, t.source, t.source_size, float(t.target or 0), blocks, passes, rest, passes * blocks - (-rest // slot_words)))
    sources = spark.createDataFrame(
        numbered, "source_no int, source string, source_size long, target double, blocks long, passes long, rest long, slots long"
    )

    placed = word_positions(sized, total, seed).alias("p").join(
        F.broadcast(sources).alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
    ).select("p.*", "s.source_no", "s.source_size", "s.target")
    end = F.col("start") + F.col("size")
    blocks = placed.where("size > 0").select(
        "row", "source_no", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / slot_words), F.floor((end - 1) / slot_words))).alias("block"),
    )
    turn = F.floor(F.col("rank") / F.col("blocks"))
    drawn = schedule(spark, [n[-1] for n in numbered], points).join(F.broadcast(sources), "source_no").select(
        "source_no", "slot", (F.col("rank") % F.col("blocks")).alias("block"), turn.alias("pass"),
        F.when(turn < F.col("passes"), F.col("source_size")).otherwise(F.col("rest")).alias("stop"),
    )
    first = F.greatest("start", F.col("block") * slot_words)
    words = F.least("end", (F.col("block") + 1) * slot_words, "stop") - first
    # The blocks of a pass are taken in order, so a document's words in it are one stretch.
    pieces = (
        blocks.join(drawn, ["source_no", "block"])
        .where(words > 0)
        .groupBy("row", "pass")
        .agg(F.min("slot").alias("slot"), F.min(first - F.col("start")).alias("first"), F.sum(words).alias("words"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("slot", "first", "words"))).alias("pieces"), F.sum("words").alias("taken"))
    )
    taken = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return placed.join(pieces, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", taken, "pieces", *keep
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of the whole document table takes from each document."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
