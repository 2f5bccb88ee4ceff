"""A stand-alone lineage table that reads as empty from the start and refuses incomplete rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators.sequence import dense_sequence
from provenant.schemas import LINEAGE_STORE_SCHEMA

COLUMNS = [name for name in LINEAGE_STORE_SCHEMA.fieldNames() if name != "id"]


class LineageTable:
    """Lineage rows under ``path``, with ids that rise in the order of insertion. One writer is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def init(self) -> LineageTable:
        """Create the table if it is absent; safe to repeat."""
        self.spark.createDataFrame([], LINEAGE_STORE_SCHEMA).write.mode("ignore").parquet(self.path)
        return self

    def rows(self) -> DataFrame:
        return self.spark.read.schema(LINEAGE_STORE_SCHEMA).parquet(self.path)

    def append(self, rows: DataFrame) -> DataFrame:
        """Insert ``rows``; returns each with its ``id`` and ``stored``. Rows with a null in any column are refused."""
        rows = rows.select(*COLUMNS).checkpoint()
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in COLUMNS])
        top = self.rows().agg(F.max("id")).first()[0] or 0
        order = ["delta_version", "run_id", "git_sha", "batch_id", "row_count", "processed_at"]
        added = dense_sequence(rows.where(complete), order, "id", start=top + 1).checkpoint()
        added.select("id", *COLUMNS).write.mode("append").parquet(self.path)
        refused = rows.where(~complete).withColumn("id", F.lit(None).cast("long"))
        return (
            added.withColumn("stored", F.lit(True))
            .unionByName(refused.withColumn("stored", F.lit(False)))
            .select("id", *COLUMNS, "stored")
        )
