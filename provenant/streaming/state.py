"""State of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provenant.sources.topic import MESSAGE_KEY

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let queries that start from now on keep their state in RocksDB, as what they have seen is never forgotten."""
    spark.conf.set(_PROVIDER, _ON_DISK)


def each_message_once(deliveries: DataFrame) -> DataFrame:
    """A stream of deliveries without repeats, however late they come; the state holds the keys of all messages."""
    keep_state_on_disk(deliveries.sparkSession)
    return deliveries.dropDuplicates(MESSAGE_KEY)
