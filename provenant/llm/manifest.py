"""A Merkle manifest: one digest for a whole dataset, a proof for every row, and a version for every changed row.

Rows are the leaves of trees, one for each value of a column, and the trees'
roots are the leaves of a last tree.  Each node is the digest of up to eight
neighbours below it.  The trees are persistent: a changed row does not touch
them but starts a version of its own, which copies the nodes from that leaf to
the root and shares all others.

Spark works on aligned blocks of 4,096 neighbouring nodes, a group each, that
become one node of the next pass.  Then the runs of nodes above every block are
handed down again, so that a version that leaves its block goes on above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from provenant.llm.text import map_batches, read_table
from provenant.operators.sequence import dense_sequence
from provenant.workspace import shared_root

FANOUT_BITS = 3
BLOCK_LEVELS = 4  # levels of a tree that a task builds at once
MOST_BROADCAST = 100_000  # trees whose sizes may be sent to all executors

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree long, node long, digest string, height int"
_ABOVE = "above array<struct<place: int, run: array<string>>>, roots array<string>"


def join_digests(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def leaf_digest(values: Iterable[object]) -> str:
    """Digest of a row: each value with its length in bytes before it, so that no two rows read the same."""
    digest = hashlib.sha256()
    for value in values:
        data = value if isinstance(value, bytes) or value is None else str(value).encode()
        digest.update(b"-" if data is None else b"%d:" % len(data))
        digest.update(data or b"")
    return digest.hexdigest()


def levels_of(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, level by level from ``digests`` up."""
    levels, width = [digests], 1 << FANOUT_BITS
    for _ in range(height):
        below = levels[-1]
        levels.append([join_digests(below[k : k + width]) for k in range(0, len(below), width)])
    return levels


def runs_above(levels: list[list[str]], node: int) -> list[dict]:
    """For each level above a node of a block: the run that the path belongs to, and the path's place in it."""
    runs = []
    for level in levels[:-1]:
        place = node & (1 << FANOUT_BITS) - 1
        runs.append({"place": place, "run": level[node - place : node - place + (1 << FANOUT_BITS)]})
        node >>= FANOUT_BITS
    return runs


def new_version(leaf: str, runs: Iterable[dict]) -> list[str]:
    """The nodes that a version copies when ``leaf`` takes its place: itself and everything above it, root last."""
    copied = [leaf]
    for above in runs:
        place, run = above["place"], above["run"]
        copied.append(join_digests([*run[:place], copied[-1], *run[place + 1 :]]))
    return copied


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the octal digits of the last leaf's number."""
    return F.when(leaves > 1, F.length(F.conv((leaves - 1).cast("string"), 10, 8))).otherwise(0).cast("int")


class _Blocks:
    """Works on nodes (tree, node, digest, height, ...) in aligned blocks that are ``levels`` high."""

    def __init__(self, levels: int):
        self.levels = levels

    def of(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("block", F.shiftright("node", FANOUT_BITS * self.levels)).groupBy("tree", "block")

    def read(self, block: pa.Table) -> tuple[pa.Table, list[list[str]], int]:
        """The block in order, its levels, and the height of its tree above it."""
        block, height = block.sort_by("node"), block["height"][0].as_py()
        inside = min(height, self.levels)
        return block, levels_of(block["digest"].to_pylist(), inside), height - inside

    def tops(self, nodes: DataFrame) -> DataFrame:
        """The single node on top of each block."""
        schema = to_arrow_schema(StructType.fromDDL(_NODE))

        def work(block: pa.Table) -> pa.Table:
            block, levels, above = self.read(block)
            row = {"tree": block["tree"][0].as_py(), "node": block["block"][0].as_py(), "digest": levels[-1][0], "height": above}
            return pa.Table.from_pylist([row], schema=schema)

        return self.of(nodes).applyInArrow(work, _NODE)

    def hand_down(self, nodes: DataFrame, above: DataFrame, schema: str, describe: Callable[[dict, list[dict], list[str]], dict]) -> DataFrame:
        """A row for every node, made by ``describe`` from the node, the runs on its way to the root, and the roots."""
        arrow = to_arrow_schema(StructType.fromDDL(schema))
        mask = (1 << FANOUT_BITS * self.levels) - 1

        def work(block: pa.Table, over: pa.Table) -> pa.Table:
            block, levels, _ = self.read(block)
            top = over.to_pylist()[0]
            rows = (describe(n, runs_above(levels, n["node"] & mask) + top["above"], top["roots"]) for n in block.to_pylist())
            return pa.Table.from_pylist([*rows], schema=arrow)

        blocks = above.withColumnRenamed("node", "block").groupBy("tree", "block")
        return self.of(nodes).cogroup(blocks).applyInArrow(work, schema)

    def above(self, nodes: DataFrame, height: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What lies above each block of ``nodes``; ``crown`` knows it for the roots of the trees."""
        tops = self.tops(nodes).checkpoint()
        if height <= self.levels:
            return crown(tops)
        return self.hand_down(
            tops, self.above(tops, height - self.levels, crown), f"tree long, node long, {_ABOVE}",
            lambda node, runs, roots: {"tree": node["tree"], "node": node["node"], "above": runs, "roots": roots},
        )


def build(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove the rows of ``leaves`` (tree, key, leaf, changed) against one root.

    ``leaf`` is the digest of a row as it was, ``changed`` the digest of the row
    as it is now, or null if it has not been looked at again.  Leaves ascend by
    key within their tree and trees by name, nulls first; rows with equal keys
    follow by digest.  Returns key, leaf, ``subroot`` (of the leaf's tree),
    ``root``, ``siblings`` (the proof, from the lowest level up and from left to
    right) and ``version``: the nodes of the version with the changed row that
    are not shared with the original, from the leaf to its root.  The row is
    unchanged exactly if that root equals ``root``.  No rows give no rows.
    """
    blocks = _Blocks(block_levels)
    key_type = leaves.schema["key"].dataType.simpleString()
    placed = dense_sequence(leaves, ["tree", "key", "leaf"], "place")
    sizes = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = dense_sequence(sizes.withColumnRenamed("tree", "name"), ["name"], "tree").checkpoint()
    count, most = trees.agg(F.count(F.lit(1)), F.max("leaves")).first()
    nodes = placed.withColumnRenamed("tree", "name_of").join(
        F.broadcast(trees) if count <= MOST_BROADCAST else trees, F.col("name_of").eqNullSafe(F.col("name"))
    ).select(
        "tree", (F.col("place") - F.col("first")).alias("node"), F.col("leaf").alias("digest"),
        _height(F.col("leaves")).alias("height"), "key", "changed",
    )

    def top_of_all(root: DataFrame) -> DataFrame:
        nothing = F.array().cast("array<struct<place: int, run: array<string>>>")
        return root.select("tree", "node", nothing.alias("above"), F.array("digest").alias("roots"))

    def joined_trees(subroots: DataFrame) -> DataFrame:
        last = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("node"), "digest", _height(F.lit(count)).alias("height"))
        return blocks.hand_down(
            last, blocks.above(last, _levels(count), top_of_all), f"tree long, node long, {_ABOVE}",
            lambda node, runs, roots: {"tree": node["node"], "node": 0, "above": runs, "roots": [node["digest"], *roots]},
        )

    def prove(node: dict, runs: list[dict], roots: list[str]) -> dict:
        return {
            "key": node["key"], "leaf": node["digest"], "subroot": roots[0], "root": roots[1],
            "siblings": [d for above in runs for k, d in enumerate(above["run"]) if k != above["place"]],
            "version": new_version(node["changed"] or node["digest"], runs),
        }

    schema = f"key {key_type}, leaf string, subroot string, root string, siblings array<string>, version array<string>"
    return blocks.hand_down(nodes, blocks.above(nodes, _levels(most or 0), joined_trees), schema, prove)


def _levels(leaves: int) -> int:
    return -(-(leaves - 1).bit_length() // FANOUT_BITS) if leaves > 1 else 0


def leaves_of(documents: DataFrame, changed: Column) -> DataFrame:
    """The documents as leaves, in a tree for each language.

    Where ``changed`` is true, the text is read again with its capitals A-Z
    lost, as after a careless clean-up.  Null ``changed`` counts as false.
    """

    def work(batch: pa.RecordBatch) -> dict:
        columns = [batch.column(name).to_pylist() for name in FIELDS]
        rows = [(*row[:-1], None if row[-1] is None else row[-1].encode()) for row in zip(*columns)]
        touched = batch.column("touched").to_pylist()
        return {
            "tree": batch.column("lang"), "key": batch.column("doc_id"), "leaf": [leaf_digest(row) for row in rows],
            "changed": [leaf_digest((*row[:-1], row[-1] and row[-1].lower())) if t else None for row, t in zip(rows, touched)],
        }

    typed = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
        F.col("n_chars").cast("long"), F.col("text").cast("string"), changed.alias("touched"),
    )
    return map_batches(typed, work, "tree string, key long, leaf string, changed string")


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the manifest of the whole document table, damage a third of the rows, and check every row against it."""
    shared_root(spark)
    documents = read_table(spark, tables_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    proved = build(leaves_of(documents, damaged).checkpoint())
    return proved.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join("siblings", "").cast("binary"), 256).alias("proof_sha256"),
        F.element_at("version", -1).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
