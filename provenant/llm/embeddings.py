"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random directions.  Seen from a vector as the
query, another one collides on a direction if it lies in the window around the
query's projection.  Similar vectors collide on most directions; pairs with
enough collisions are verified with their cosine.

A window on one direction holds a fixed share of all vectors, so counting over
the whole table would compare all pairs.  Vectors are therefore sorted into
cells first, by the sides on which they lie of a few further directions, several
times over, and collisions are counted within cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.groups import connected_components, shared_keys_in_blocks, spanning_links, whole_groups
from provenant.llm.text import map_batches, map_stream, read_table
from provenant.workspace import shared_root

LEAST_COSINE = 0.95
RECALL = 0.97  # expected share of the pairs at exactly the least cosine that meet in a cell and pass the count
DIRECTIONS = 32


def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def cell_plan(rows: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Sides for each cell, and tables of cells: about 8 unrelated vectors share a cell at any number of rows."""
    sides = max(1, math.ceil(math.log2(max(rows, 2) / 8)))
    meet = (1 - math.acos(least_cosine) / math.pi) ** sides
    return sides, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def collision_plan(least_cosine: float, recall: float) -> tuple[float, int]:
    """Half the width of the windows, and the fewest collisions with which ``recall`` of the similar pairs pass.

    The projections of two unit vectors at distance d differ by a normal
    variable of deviation d.
    """
    width = 1.5 * math.sqrt(2 - 2 * least_cosine)
    chance = math.erf(1.5 / math.sqrt(2))
    missed, fewest = 0.0, 0
    while (missed := missed + math.comb(DIRECTIONS, fewest) * chance**fewest * (1 - chance) ** (DIRECTIONS - fewest)) < 1 - recall:
        fewest += 1
    return width, fewest


def _cells(vectors: np.ndarray, sides: int, tables: int) -> np.ndarray:
    """The cell of each vector in each table."""
    above = vectors @ directions(vectors.shape[1], sides * tables, 1) > 0
    return above.reshape(len(vectors), tables, sides) @ (1 << np.arange(sides, dtype=np.int64))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicates(
    embeddings: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL, limit: int = 4096
) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): n_links, component_id and kept.

    Two vectors are linked if the cosine between them, in double precision, is
    ``least_cosine`` or more; none below is ever linked.  component_id is the
    least vec_id reachable over links.  Vectors that are null, empty or zero,
    or that hold null, infinite or undefined components, link with nothing, and
    neither do vectors of different lengths.
    """
    shared_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size) & F.col("vec_id").isNotNull(), F.lit(False))
    # Equal vectors are compared once; each stands for its copies.
    distinct = (
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dimensions", F.size("embedding")).checkpoint()
    )
    sides, tables = cell_plan(distinct.count(), least_cosine, recall ** 0.5)
    width, fewest = collision_plan(least_cosine, recall ** 0.5)

    def deal(batches):
        for batch in batches:
            lengths = batch.column("dimensions").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                cells = _cells(_unit(_matrix(part.column("embedding"))), sides, tables)
                for table in range(tables):
                    columns = {name: part.column(name) for name in ("id", "copies", "dimensions", "embedding")}
                    yield columns | {"table": np.full(len(cells), table), "cell": cells[:, table]}

    columns = "id long, copies long, dimensions int, embedding array<double>"
    keys = ["dimensions", "table", "cell"]
    dealt = map_stream(distinct.select("id", "copies", "dimensions", "embedding"), deal, f"{columns}, table int, cell long")
    met = shared_keys_in_blocks(dealt, keys, "id", limit).select(
        *keys, F.col("block.a").alias("a"), F.col("block.b").alias("b"), "part", "id", "copies", "embedding"
    )

    def compare(batches):
        for rows, bounds in whole_groups(batches, [*keys, "a", "b"]):
            lengths = rows.column("dimensions").to_numpy()
            turns = [0, *(np.flatnonzero(lengths[1:] != lengths[:-1]) + 1).tolist(), len(lengths)]
            for start, end in zip(turns, turns[1:]):
                inside = bounds[(bounds >= start) & (bounds <= end)] - start
                yield compare_cells(rows.slice(start, end - start), inside)

    def compare_cells(rows: pa.Table, bounds: np.ndarray) -> dict:
        table, a, b, part, ids, copies = (rows.column(c).to_numpy() for c in ("table", "a", "b", "part", "id", "copies"))
        vectors = _unit(_matrix(rows.column("embedding")))
        places = (vectors @ directions(vectors.shape[1], DIRECTIONS, 2)).astype(np.float32)
        cells = _cells(vectors, sides, tables)
        links = np.zeros(len(ids), np.int64)

        def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            ask = (a[i] == b[i]) | (part[i] != part[j])
            ask[ask] = (np.abs(places[i[ask]] - places[j[ask]]) <= width).sum(axis=1) >= fewest
            x, y = i[ask], j[ask]
            near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= least_cosine
            # A pair that has met in an earlier table has been counted there.
            earlier = np.arange(tables) < table[x][:, None]
            near &= ~((cells[x] == cells[y]) & earlier).any(axis=1)
            ask[ask] = near
            np.add.at(links, i[ask], copies[j[ask]])
            np.add.at(links, j[ask], copies[i[ask]])
            return ask

        row, root = spanning_links(bounds, linked)
        roots = ids.copy()
        roots[row] = ids[root]
        found = np.flatnonzero(links)
        return {"id": ids[found], "links": links[found], "root": roots[found]}

    found = map_stream(met, compare, "id long, links long, root long").checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    known = rows.where(usable).join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of the whole embedding table."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
