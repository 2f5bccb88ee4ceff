"""The lineage store: one row per (batch, run) insert, keyed by a rising id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provenant.schemas import LINEAGE_STORE_SCHEMA


def read_lineage_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINEAGE_STORE_SCHEMA).parquet(path)
