"""Dense numbering of a whole frame without a single-task window.

``row_number()`` over an unpartitioned window moves every row through one
task.  Instead the frame is range-partitioned on the ordering columns, each
row gets its position inside its partition, the per-partition row counts (one
small row per partition) are turned into offsets, and the offsets are
broadcast back.  The broadcast side holds one row per partition, so its size
is bounded by the partition count, not by the data.

The ordering columns must order the rows totally (ties would make the
numbering depend on the partitioning).  The range-partitioned frame is
checkpointed so that both uses see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.workspace import shared_root

_PARTITION_ID_SHIFT = 1 << 33


def dense_sequence(df: DataFrame, order_cols: list[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending ``order_cols`` order."""
    spark = df.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn(
            "_seq_local",
            F.monotonically_increasing_id() - F.col("_seq_part").cast("long") * F.lit(_PARTITION_ID_SHIFT),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_seq_part")
        .agg(F.count(F.lit(1)).alias("_seq_rows"))
        .withColumn("_seq_offset", F.coalesce(F.sum("_seq_rows").over(before), F.lit(0)))
        .select("_seq_part", "_seq_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, (F.lit(start) + F.col("_seq_offset") + F.col("_seq_local")).cast("long"))
        .drop("_seq_part", "_seq_local", "_seq_offset")
    )


def running_aggregate(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    name: str,
    how: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """Running sum or max of ``value_col`` in ``order_cols`` order over the whole frame.

    Like ``dense_sequence``: range-partition, aggregate inside each partition
    with a window partitioned by the partition id, then add the totals of all
    earlier partitions (one row per partition, broadcast).  With
    ``include_current=False`` the current row is left out (null before the first).
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate {how!r}")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .withColumn("_run_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upper = 0 if include_current else -1
    inside = Window.partitionBy("_run_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    earlier = Window.orderBy("_run_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy("_run_part")
        .agg(agg(value_col).alias("_run_total"))
        .withColumn("_run_before", agg("_run_total").over(earlier))
        .select("_run_part", "_run_before")
    )
    local = ranged.withColumn("_run_local", agg(value_col).over(inside)).join(F.broadcast(totals), "_run_part")
    if how == "sum":
        combined = F.coalesce(F.col("_run_before"), F.lit(0)) + F.coalesce(F.col("_run_local"), F.lit(0))
        if not include_current:
            combined = F.when(F.col("_run_before").isNull() & F.col("_run_local").isNull(), F.lit(None)).otherwise(
                combined
            )
    else:
        combined = F.greatest(F.col("_run_before"), F.col("_run_local"))
    return local.withColumn(name, combined).drop("_run_part", "_run_local", "_run_before")
