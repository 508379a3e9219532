"""K-means over whole-number vectors, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve through the directions in which they
spread most, and stored in blocks with the smallest and largest value of every
component.  In each round the corners of a block's box tell which centroids can
be nearest to any of its vectors.  If one is left, the block's stored sum joins
that cluster unread; otherwise its vectors are compared with those left.  All
sums are whole numbers, so results do not depend on how the work was split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize

#: Steps per unit to which components are rounded down.
SCALE = 1024
#: Components from here on would take squared distances beyond 64 bits.
LARGEST = 2.0 ** 17
#: Vectors in a block.
BLOCK = 64
#: Directions the curve runs through, bits for each, and vectors that they are taken from at most.
DIRECTIONS, BITS, SAMPLE = 3, 16, 4096

_BLOCKS = "ids array<long>, points binary, low binary, high binary, total binary"


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has the given length and only finite components below ``LARGEST``."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return F.coalesce((F.size(vector) == length) & fine, F.lit(False))


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(SCALE * x)``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, length)


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell numbers below ``2 ** bits``."""
    axes = [a.astype(np.int64) for a in cells.T]
    for step in range(bits - 1, -1, -1):  # undo the turns of the curve, largest squares first
        below = (1 << step) - 1
        for i, axis in enumerate(axes):
            inside = (axis >> step) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(inside, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):  # Gray code of the squares
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for step in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> step) & 1 == 1, (1 << step) - 1, 0)
    position = np.zeros_like(axes[0])
    for step in range(bits - 1, -1, -1):
        for axis in axes:
            position = (position << 1) | (((axis ^ turn) >> step) & 1)
    return position


@dataclass(frozen=True)
class Curve:
    """Where the Hilbert curve runs: directions, and the range covered along each."""

    directions: np.ndarray
    low: np.ndarray
    width: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray) -> Curve:
        """Through the directions in which ``points`` spread most."""
        x = points.astype(np.float64)
        spread, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], x.shape[1]))
        axes = axes[:, np.argsort(-spread)[:DIRECTIONS]]
        along = x @ axes
        low = along.min(axis=0)
        return cls(axes, low, np.maximum(along.max(axis=0) - low, 1.0))

    def positions(self, points: np.ndarray) -> np.ndarray:
        share = (points @ self.directions - self.low) / self.width
        return hilbert_positions(np.clip(share * 2 ** BITS, 0, 2 ** BITS - 1).astype(np.int64), BITS)


def _place(curve: Curve, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column(1), length)
            packed = pa.array([p.tobytes() for p in points.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve.positions(points)), packed], names=["id", "position", "point"])
    return run


def _cut_blocks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("ids", "points", "low", "high", "total")}
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                points = np.frombuffer(b"".join(part.column(1).to_pylist()), "<i4").reshape(-1, length)
                rows["ids"].append(part.column(0).to_pylist())
                rows["points"].append(points.tobytes())
                rows["low"].append(points.min(axis=0).tobytes())
                rows["high"].append(points.max(axis=0).tobytes())
                rows["total"].append(points.sum(axis=0, dtype="<i8").tobytes())
            types = [pa.list_(pa.int64())] + [pa.binary()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], names=list(rows))
    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to a point in each box: one row per box.

    How much farther one centroid is than another grows evenly along each
    component, so it is least in a corner of the box.  A centroid that is
    farther than another even there is out.
    """
    possible = np.ones((len(low), len(centroids)), bool)
    size = (centroids ** 2).sum(axis=1)
    for j, one in enumerate(centroids):
        for k, other in enumerate(centroids):
            slope = 2 * (other - one)
            least = low @ np.maximum(slope, 0) + high @ np.minimum(slope, 0)
            possible[:, j] &= least + size[j] - size[k] <= 0
    return possible


def nearest(points: np.ndarray, possible: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point among its possible ones, and the squared distance."""
    cluster = np.zeros(len(points), np.int64)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        apart = points[rows] - centroid
        found = np.einsum("ij,ij->i", apart, apart)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = k, found[closer]
    return cluster, distance


def _numbers(column: pa.Array, kind: str, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64).reshape(-1, length)


def _assign(batch: pa.RecordBatch, chosen: np.ndarray, possible: np.ndarray, centroids: np.ndarray):
    """Cluster and distance of every vector in the chosen blocks of a batch."""
    blocks = batch.filter(pa.array(chosen))
    points = _numbers(blocks.column("points"), "<i4", centroids.shape[1])
    sizes = blocks.column("ids").value_lengths().to_numpy()
    return points, *nearest(points, np.repeat(possible[chosen], sizes, axis=0), centroids)


def _boxes(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    length = centroids.shape[1]
    return candidates(_numbers(batch.column("low"), "<i4", length), _numbers(batch.column("high"), "<i4", length),
                      centroids)


def _cluster_sums(centroids: np.ndarray):
    """Task that adds up the members of each cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            possible = _boxes(batch, centroids)
            settled = possible.sum(axis=1) == 1
            home = possible.argmax(axis=1)[settled]
            np.add.at(count, home, batch.column("ids").value_lengths().to_numpy()[settled])
            np.add.at(total, home, _numbers(batch.column("total"), "<i8", centroids.shape[1])[settled])
            if not settled.all():
                points, cluster, _ = _assign(batch, ~settled, possible, centroids)
                np.add.at(count, cluster, 1)
                np.add.at(total, cluster, points)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(count)), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])
    return run


def _members(centroids: np.ndarray):
    """Task that returns every vector's id, cluster and distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything = np.ones(batch.num_rows, bool)
            _, cluster, distance = _assign(batch, everything, _boxes(batch, centroids), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(), pa.array(cluster, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])
    return run


def _next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of each cluster, rounded down; a centroid without members stays."""
    sums = blocks.mapInArrow(_cluster_sums(centroids), "cluster int, n long, total array<long>")
    found = sums.where("n > 0").select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy(
        "cluster", "at").agg(F.sum("n").alias("n"), F.sum("part").alias("part")).collect()
    moved = centroids.copy()
    for row in found:  # one row per centroid and component
        moved[row.cluster, row.at] = row.part // row.n
    return moved


def k_means(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, seed: int = 3) -> DataFrame:
    """Clusters of the rows of ``vectors`` (``vec_id``, ``embedding``), one row per usable vector.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster
    and over all) and ``centroid_sha256`` (of the centroid's components joined
    by commas).

    Vectors are rounded down to whole ``1 / SCALE`` steps.  Those that are
    null, of another length, or hold a null, non-finite or huge component are
    left out.  The first centroids are the ``k`` vectors with the smallest
    SHA-256 of ``seed:vec_id``, rows without an id last; with fewer vectors
    there are fewer centroids.  Equal distances go to the smaller cluster
    number.  Repeated rows count and come out once each.  Other columns are
    ignored.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding"), length))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "embedding").limit(k).toArrow()
    empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], empty)
    centroids = whole_numbers(first["embedding"].combine_chunks(), length)

    sample = rows.orderBy(F.xxhash64("vec_id"), "embedding").limit(SAMPLE).select("embedding").toArrow()
    curve = Curve.fit(whole_numbers(sample["embedding"].combine_chunks(), length))
    placed = rows.mapInArrow(_place(curve, length), "id long, position long, point binary")
    # The second key spreads copies of one vector over several tasks.
    ordered = placed.repartitionByRange("position", F.xxhash64("id")).sortWithinPartitions("position")
    blocks = materialize(ordered.select("id", "point").mapInArrow(_cut_blocks(length), _BLOCKS), "vector-blocks")

    for _ in range(rounds):
        moved = _next_centroids(blocks, centroids)
        if (moved == centroids).all():
            break  # later rounds would change nothing
        centroids = moved

    members = materialize(blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = [F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest"))
               for i, d in enumerate(digests)]
    own = F.get(F.array(*figures), F.col("cluster"))
    return members.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                          F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                          own["digest"].alias("centroid_sha256"))
