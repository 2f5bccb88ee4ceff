"""A training corpus from raw documents: filter, deduplicate, mix, and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes it as Parquet and reads it again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm import lexicon, lines, mixing, simhash, toxicity
from provenant.llm.text import WORD, read_table, with_row_hash
from provenant.workspace import new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_tables(spark, docs, tables_dir)).select(COLUMNS)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    return lines.delete_shared_passages(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id, or one without if none has any."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, most_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that the mix takes from each document, in the order of the mix, with a row for each time that it is taken."""
    docs = with_row_hash(docs.select(COLUMNS))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row_hash").alias("key")
    pieces = mixing.mix(docs, keep=("row_hash",)).where("taken > 0").select(key, F.explode("pieces").alias("piece"))
    words = F.slice(F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0)), F.col("piece.first") + 1, F.col("piece.words"))
    return (
        docs.withColumn("key", key)
        .dropDuplicates(["key"])  # equal rows have the same words, and each has its own pieces
        .join(pieces, "key")
        .withColumn("text", F.when(F.col("piece.words") == F.regexp_count("text", F.lit(WORD)), F.col("text")).otherwise(F.array_join(words, "")))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .orderBy("piece.slot", "piece.first", "key")
        .select(COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return lexicon.encode_documents(docs, vocabulary).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table; returns the encoded corpus."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
