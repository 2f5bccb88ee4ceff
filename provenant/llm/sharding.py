"""Stable placement of documents on shards with a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table.
The shards take turns, each claiming its next preferred free slot, until the
table is full.  All shards get the same number of slots, give or take one, and
when a shard joins or leaves, few keys change place between the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import read_table

SHARDS = 64
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it. ``slots`` must be a prime."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names and a slot each")
    seeds = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16]) for name in shards]
    at = [seed % slots for seed in seeds]
    step = [seed // slots % (slots - 1) + 1 for seed in seeds]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Per row of ``rows``: its key, ``slot`` and ``shard``.

    Equal keys share a shard, and null keys are placed like one more value.
    The table has ``slots`` small rows, whatever the input, so it is broadcast.
    Keep the key finer than any hot value: place by document, not by source.
    """
    spark = rows.sparkSession
    table = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(str(lookup_table(shards, slots))), "array<int>")).alias("slot", "at")
    )
    names = F.array(*map(F.lit, shards))
    table = table.select("slot", F.get(names, F.col("at")).alias("shard"))
    keyed = rows.select(key, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 64 shards by its id."""
    names = [f"shard-{k:03d}" for k in range(SHARDS)]
    return place(read_table(spark, tables_dir, "documents"), "doc_id", names)
