"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Equal vectors form a class first.  Each class lives in the cell of its nearest
centre and visits every cell whose centre is nearly as close, so a close pair
meets in the home cell of each side.  Tasks compare one block of residents
with one block of a cell's members at a time, and return counts and the links
that hold a group together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components, join_labels
from sensorlake.llm.storage import materialize

#: Vectors per cell that are aimed at, and compared at once.
CELL, BLOCK = 1000, 2000
#: Rows that train the centres, at most.
SAMPLE = 20_000
MOST_CELLS = 4096


def fit_centres(x: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors."""
    centres = x[np.linspace(0, len(x) - 1, min(cells, len(x))).astype(int)]
    for _ in range(rounds):
        home = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), centres)
    return centres


def unit_rows(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors at length 1, as rows of ``width`` numbers or of the longest one's; zeros fill up shorter ones."""
    size = column.value_lengths().to_numpy()
    x = np.zeros((len(column), width or size.max(initial=0)))
    x[np.arange(x.shape[1]) < size[:, None]] = column.flatten().to_numpy()
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large numbers stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(centres: np.ndarray, slack: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                near = unit_rows(part.column(1), centres.shape[1]) @ centres.T
                row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - slack)
                home = near.argmax(axis=1)[row] == cell
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(cell, pa.int32()), pa.array(home)],
                    names=["id", "cell", "home"])
    return run


def _compare(least: float):
    """Task over one group of rows (task, id, n, embedding, side)."""
    def run(table: pa.Table) -> pa.Table:
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        side = table["side"].to_numpy(zero_copy_only=False)
        vectors = table["embedding"].combine_chunks()
        x, size = unit_rows(vectors), vectors.value_lengths().to_numpy()
        a, b = np.flatnonzero(side), np.flatnonzero(~side)
        found = (x[a] @ x[b].T >= least) & (ids[a][:, None] != ids[b]) & (size[a][:, None] == size[b])
        links = found @ n[b]
        u, v = join_labels(found, ids[a], ids[b])
        keep = links > 0
        return pa.table({"id": np.r_[ids[a][keep], u], "links": np.r_[links[keep], np.zeros(len(u), np.int64)],
                         "other": pa.array(np.r_[ids[a][keep], v])})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.95, slack: float = 0.2) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Two vectors are linked if their cosine is ``least`` or more.  Null, empty
    and zero vectors and those with null or non-finite parts link with
    nothing, and no vector links with one of another length.  A vector visits
    the cells whose centre's cosine is within ``slack`` of its nearest one's.
    Rows without an id link with nothing, have no component and are kept.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable &= F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    good = rows.where("embedding IS NOT NULL")
    classes = materialize(good.groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    total, width = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()
    cells = min(MOST_CELLS, 1 + total // CELL)
    centres = fit_centres(unit_rows(sample["embedding"].combine_chunks(), width), cells)
    seats = materialize(classes.select("id", "embedding").mapInArrow(
        _assign(centres, slack), "id long, cell int, home boolean"), "cells")

    # Blocks of residents (side true) meet blocks of everyone in the cell.
    counts = seats.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK).cast("int").alias("a"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("b"))
    placed = seats.join(counts.where("a > 0"), "cell").withColumn("_h", F.xxhash64("id"))
    resident = placed.where("home").select("cell", "id", F.pmod("_h", "a").alias("i"), F.explode(
        F.sequence(F.lit(0), F.col("b") - 1)).alias("j"), F.lit(True).alias("side"))
    member = placed.select("cell", "id", F.explode(F.sequence(F.lit(0), F.col("a") - 1)).alias("i"),
                           F.pmod("_h", "b").alias("j"), F.lit(False).alias("side"))
    sides = resident.select("cell", "id", F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "side")
    sides = sides.unionByName(member.select("cell", "id", F.col("i").cast("int").alias("i"),
                                            F.col("j").cast("int").alias("j"), "side"))
    found = materialize(sides.join(classes, "id").groupBy("cell", "i", "j").applyInArrow(
        _compare(least), "id long, links long, other long"), "vector-links")

    groups = connected_components(found.where("id <> other").select("id", "other"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
