"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from provenant.workspace import shared_root, table_path

# A word is a run of characters other than the six ASCII white-space characters.
# ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def is_held_out(doc_id: str) -> Column:
    """One document in four, by a checksum of its id, is kept away from all training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def some_ids(labels: DataFrame, documents: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the doc_ids that both tables have, the same ones on each run.

    Only ids are shuffled.  The result is small enough to be sent to all
    executors, so that a scan of the documents can pick the texts.
    """
    shared_root(documents.sparkSession)
    known = labels.select("doc_id").join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).checkpoint()


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add ``row_hash``, a hash of all columns. Rows share it, together with doc_id, only if they are copies of each other."""
    return rows.withColumn("row_hash", F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)))


def map_stream(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition; it yields columns of values for the fields of ``schema``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return rows.mapInArrow(run, schema)


def map_batches(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to each Arrow batch; it returns a column of values for every field of ``schema``."""
    return map_stream(rows, lambda batches: map(work, batches), schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of a batch one at a time, a null as the empty text."""
    return (value.as_py() or "" for value in batch.column(column))
