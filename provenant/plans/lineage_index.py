"""A lineage table laid out for lookups by run and by dataset version.

Rows lie in folders by a hash of their run, so a run lookup opens one folder,
and Bloom filters on the run id tell which parts of its files can hold the run.
Within a folder rows are written in order of version, so a version lookup skips
all parts whose range of versions lies elsewhere.  Rows that are inserted later
become files of the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators.lineage import nested_results
from provenant.schemas import LINEAGE_STORE_SCHEMA, LOOKUP_FIELDS

BUCKETS = 64
_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINEAGE_STORE_SCHEMA)


class LineageIndex:
    """Lineage rows under ``path``. The number of ``buckets`` is fixed once rows have been inserted."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _bucket(self, run_id: Column) -> Column:
        return F.pmod(F.xxhash64(run_id), F.lit(self.buckets)).cast("int")

    def init(self) -> LineageIndex:
        """Create the table if it is absent; safe to repeat."""
        self.spark.createDataFrame([], LINEAGE_STORE_SCHEMA).write.mode("ignore").parquet(f"{self.path}/bucket=-1")
        return self

    def insert(self, rows: DataFrame) -> None:
        """Add lineage rows in one write. A bucket with very many of them is split by version."""
        placed = rows.select(*LINEAGE_STORE_SCHEMA.fieldNames(), self._bucket(F.col("run_id")).alias("bucket"))
        order = ["bucket", "delta_version", "run_id"]
        writer = placed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("bucket")
        writer.option("parquet.bloom.filter.enabled#run_id", "true").parquet(self.path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_COLUMNS}, bucket int").parquet(self.path)

    def of_run(self, run_id: str) -> DataFrame:
        """Lineage rows of one run, by exact text."""
        return self.rows().where((F.col("bucket") == self._bucket(F.lit(run_id))) & (F.col("run_id") == run_id)).drop("bucket")

    def of_version(self, version: int) -> DataFrame:
        """Lineage rows of exactly one version."""
        return self.rows().where(F.col("delta_version") == version).drop("bucket")

    def answer(self, kind: str, key: str) -> DataFrame:
        """The answer to one lookup of kind ``run`` or ``version``: one row, also for an unknown key."""
        asked = self.spark.createDataFrame([(kind, key)], "kind string, lookup_key string")
        return _answers(asked, self.of_run(key) if kind == "run" else self.of_version(int(key)))

    def answers(self, lookups: DataFrame) -> DataFrame:
        """The answers to many lookups (kind, lookup_key) at once: found, and the rows found in the order of their ids."""
        return _answers(lookups, self.rows())


def _answers(lookups: DataFrame, rows: DataFrame) -> DataFrame:
    by = lambda kind, key: nested_results(rows, key).select(
        F.lit(kind).alias("kind"), F.col(key).cast("string").alias("lookup_key"), "results"
    )
    found = lookups.join(by("run", "run_id").union(by("version", "delta_version")), ["kind", "lookup_key"], "left")
    row = ", ".join(f"{name}: {LINEAGE_STORE_SCHEMA[name].dataType.simpleString()}" for name in LOOKUP_FIELDS)
    return found.select(
        "kind", "lookup_key", F.col("results").isNotNull().alias("found"),
        F.coalesce("results", F.array().cast(f"array<struct<{row}>>")).alias("results"),
    )
