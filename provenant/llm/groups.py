"""Find linked rows inside groups without emitting the pairs of a group.

Similarity joins first bring rows that may be alike together under a key.  A
key can hold a large share of all rows, so groups over ``limit`` rows are dealt
into blocks: the group's rows are split into k parts, and every pair of parts
meets in a block of its own.  Each block fits into a task, and each pair of
rows meets in exactly one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.workspace import shared_root


def shared_keys_in_blocks(rows: DataFrame, keys: list[str], id_col: str, limit: int) -> DataFrame:
    """Keep rows whose keys occur twice or more, sorted by block within partitions.

    Adds ``part`` (the row's part of its group) and ``block`` (the two parts
    that meet).  Groups of at most ``limit`` rows form a single block.
    """
    dealt = rows.repartition(*keys)
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    parts = F.ceil(F.col("group_rows") / F.lit(limit)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        dealt.join(sizes, keys)
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(id_col), F.col("parts")).cast("int"))
        .withColumn("other", other)
        .withColumn("block", F.struct(F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))
        .drop("group_rows", "parts", "other")
        .repartition(*keys, "block")
        .sortWithinPartitions(*keys, "block")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream sorted by ``keys`` into tables of whole groups, with the start row of each group and the end."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        bounds = starts(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
            held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


def spanning_links(
    bounds: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, root row) that connect the same rows as all linked pairs do, at most one for each row.

    ``linked`` gets two arrays of row numbers of the same group and says which
    pairs are linked.  Every pair is asked about once: step d compares each
    row with the one d places below it in its group.
    """
    sizes = np.diff(bounds)
    room = np.repeat(bounds[1:], sizes) - np.arange(bounds[-1])  # rows from here to the end of the group
    root = np.arange(bounds[-1])

    def top(row: int) -> int:
        while root[row] != row:
            root[row] = root[root[row]]
            row = root[row]
        return row

    left = np.flatnonzero(room > 1)
    step = 1
    while len(left):
        near = linked(left, left + step)
        a, b = left[near], left[near] + step
        apart = root[a] != root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = top(x), top(y)
            root[max(x, y)] = min(x, y)
        if apart.any():
            while not np.array_equal(up := root[root], root):
                root = up
        step += 1
        left = left[room[left] > step]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): ``component``, the least node reachable from it.

    Alternates two star steps.  In the first every node hands its larger
    neighbours to its least one, in the second its smaller neighbours, until
    each component is a star around its least node.  All steps are joins and
    grouped minima; each round is written to the checkpoint folder.
    """
    shared_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u != v")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())
