"""Near-duplicate detection with SimHash fingerprints and anchor points.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of their upper or of their lower half.  In each half, the first 31 bits are
covered by the words of the perfect Hamming code of length 31: every value lies
within one bit of exactly one code word.  These code words are the anchors.  A
fingerprint is copied to every anchor within the covering radius (1) plus the
threshold that is left for the half (1), so two halves at most one bit apart
always meet at an anchor, where whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from provenant.llm.groups import connected_components, shared_keys_in_blocks, spanning_links, whole_groups
from provenant.llm.text import map_batches, map_stream, read_table, texts_of, with_row_hash
from provenant.workspace import shared_root

MOST_BITS = 3
HASH_SEED = 42
# Bits of a 31-bit word (from 1) whose position has bit j set; their parities form the word's syndrome.
_PARITY_MASKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, repeats counted; 0 if it has no word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: ``keys`` (whole numbers) and the fingerprint as a signed 64-bit number. A null text counts as empty."""

    def work(batch: pa.RecordBatch) -> dict:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts_of(batch)), np.uint64, batch.num_rows)
        return {key: batch.column(key) for key in keys} | {"bits": found.view(np.int64)}

    schema = ", ".join(f"{name} long" for name in (*keys, "bits"))
    return map_batches(documents.select(*(F.col(key).cast("long") for key in keys), "text"), work, schema)


def _anchors(word: Column) -> Column:
    """All code words within two bits of a 31-bit ``word``."""
    syndrome = sum(((F.bit_count(word.bitwiseAND(F.lit(m))) % 2) * (1 << j)) for j, m in enumerate(_PARITY_MASKS))
    bits = F.array(*[F.lit(v).cast("long") for v in [0, *(1 << k for k in range(31))]])
    flip = lambda p: F.get(bits, p)
    # Flipping positions p and q gives a code word if p xor q is the syndrome; p = 0 flips q alone.
    return F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: (p < p.bitwiseXOR(syndrome)) | ((p == 0) & (syndrome == 0))),
        lambda p: word.bitwiseXOR(flip(p)).bitwiseXOR(flip(p.bitwiseXOR(syndrome))),
    )


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, limit: int = 4096) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in ``most_bits`` or fewer.

    ``prints`` holds distinct ``bits``, each with an ``id``.  At most one link
    for each row of a group comes out, not every pair.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("anchors cover differences of 0 to 3 bits")
    half = lambda shift: F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit(0x7FFFFFFF))
    copies = prints.select(
        "id", "bits", F.explode(F.array(F.struct(F.lit(0).alias("half"), half(0).alias("word")), F.struct(F.lit(1).alias("half"), half(32).alias("word")))).alias("h")
    ).select("id", "bits", F.explode(_anchors(F.col("h.word"))).alias("code"), "h.half")
    copies = copies.select("id", "bits", (F.col("code") * 2 + F.col("half")).alias("anchor"))
    met = shared_keys_in_blocks(copies, ["anchor"], "id", limit).select(
        "anchor", F.col("block.a").alias("a"), F.col("block.b").alias("b"), "id", "bits"
    )

    def compare(batches):
        for table, bounds in whole_groups(batches, ["anchor", "a", "b"]):
            bits = table.column("bits").to_numpy()
            ids = table.column("id").to_numpy()
            near = lambda i, j: np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= most_bits
            row, root = spanning_links(bounds, near)
            yield {"a": ids[row], "b": ids[root]}

    return map_stream(met, compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (hex) and component_id.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; component_id is the least doc_id reachable over links.  Texts that
    are null or have no word share fingerprint zero and are linked like any
    others.  An empty table gives an empty result; other columns are ignored.
    """
    shared_root(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null")
    components = connected_components(link_fingerprints(distinct, most_bits))
    classes = distinct.join(components, distinct.id == components.node, "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group of near duplicates, unchanged: the one with the least doc_id.

    Rows without doc_id come after all others, and stay if their group has no
    other row.  Rows with the same doc_id are told apart by their contents, so
    different texts stay and of equal rows one does.
    """
    shared_root(documents.sparkSession)
    hashed = with_row_hash(documents)
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row_hash").alias("key")
    prints = fingerprints(hashed, shingle_words, ("doc_id", "row_hash"))
    firsts = prints.groupBy("bits").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), key)).alias("first"))
    # Ids rise with the order of the rows, so the least id of a component is that of the row to keep.
    firsts = firsts.orderBy("first", "bits").select(F.monotonically_increasing_id().alias("id"), "bits", "first.key").checkpoint()
    components = connected_components(link_fingerprints(firsts.select("id", "bits"), most_bits))
    later = components.where("node != component").select(F.col("node").alias("id"))
    kept = firsts.join(later, "id", "left_anti").select("key")
    return hashed.withColumn("key", key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*documents.columns)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, on shingles of three words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
