"""Cluster vectors around centroids, comparing exactly only the centroids that an n-simplex projection can't rule out.

The distances from a vector to a few pivots fix its place over the simplex that
the pivots span: the apex.  Two apexes are never further apart than their
vectors; with one of them mirrored at the simplex they are never closer.  Every
vector's apex is stored once.  In each round a centroid is out for a vector as
soon as its lower bound exceeds another centroid's upper bound, and the exact
integer distance decides among the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.session import materialize

PIVOTS = 16
ROWS_AT_ONCE = 4096
LARGEST = 1 << 27  # of a component: squared distances of up to 64 of them fit 64 bits
_SLACK = 1e-5  # of the largest squared distance: more than rounding can shift a bound


def whole_vectors(rows: DataFrame, dimensions: int, scale: int, id_column: str = "vec_id",
                  column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: the vectors of ``dimensions`` finite components, as integers floor(scale * x).

    Vectors that are null, of another length, or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where((F.size(column) == dimensions) & finite)
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose ids have the smallest SHA-256 after the seed, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key, "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


class Simplex:
    """Pivots and the apexes of other vectors over them."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS) -> None:
        """Take the candidate that is furthest from the span of those taken before, until all lie close to it."""
        points = candidates.astype(np.float64)
        rest = points - points[0]
        height = (rest ** 2).sum(axis=1)
        least, chosen, axes = 1e-6 * height.max(), [0], []
        while len(chosen) < min(pivots, len(points)) and height.max() > least:
            best = int(height.argmax())
            chosen.append(best)
            axes.append(rest[best] / np.sqrt(height[best]))
            rest = rest - np.einsum("ij,j->i", rest, axes[-1])[:, None] * axes[-1]
            height = (rest ** 2).sum(axis=1)
        self.pivots = candidates[chosen]
        # The pivots' own coordinates: each lies in the span of the axes up to its own.
        self._corners = np.einsum("id,jd->ij", points[chosen[1:]] - points[0], np.reshape(axes, (-1, points.shape[1])))
        self._norms = (self._corners ** 2).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector its coordinates over the simplex, from its distances to the pivots; the last one is its height."""
        to_pivot = squared_distances(vectors, self.pivots).astype(np.float64)
        out = np.zeros(to_pivot.shape)
        for i, corner in enumerate(self._corners):  # each pivot's distance fixes one coordinate more
            product = (to_pivot[:, 0] - to_pivot[:, i + 1] + self._norms[i]) / 2
            out[:, i] = (product - (out[:, :i] * corner[:i]).sum(axis=1)) / corner[i]
        out[:, -1] = np.sqrt(np.maximum(to_pivot[:, 0] - (out ** 2).sum(axis=1), 0))
        return out


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector from every one of the few others."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per vector its nearest centroid (the first of equals) and squared distance; and how many were compared exactly."""
    norms = (apexes ** 2).sum(axis=1)[:, None] + (centroid_apexes ** 2).sum(axis=1)
    low = norms - 2 * apexes @ centroid_apexes.T
    high = low + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    likely = ((vectors - centroids[low.argmin(axis=1)]) ** 2).sum(axis=1)
    limit = np.minimum(high.min(axis=1), likely) + _SLACK * norms.max(initial=0) + 1
    row, centroid = np.nonzero(low <= limit[:, None])
    distance = np.full(low.shape, np.iinfo(np.int64).max)
    distance[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster], len(row)


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _project(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        vectors = _matrix(batch.column("vector"), np.int64)
        if np.abs(vectors).max() > LARGEST:
            raise OverflowError(f"a scaled component exceeds {LARGEST}")
        apexes = simplex.apexes(vectors).astype(np.float32)
        ends = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("vector").cast(pa.list_(pa.int32())),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(apexes.ravel()))], ["vec_id", "vector", "apex"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, apexes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        cluster, distance, _ = nearest(_matrix(batch.column("vector"), np.int64),
                                       _matrix(batch.column("apex"), np.float64), centroids, apexes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
            ["vec_id", "cluster", "distance"])


def _add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, apexes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster and component: the sum and number of the task's vectors."""
    clusters, dimensions = centroids.shape
    sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
    for batch in _slices(batches):
        vectors = _matrix(batch.column("vector"), np.int64)
        cluster, _, _ = nearest(vectors, _matrix(batch.column("apex"), np.float64), centroids, apexes)
        order = np.argsort(cluster, kind="stable")
        present, starts = np.unique(cluster[order], return_index=True)
        sums[present] += np.add.reduceat(vectors[order], starts)
        counts += np.bincount(cluster, minlength=clusters)
    number, component = np.divmod(np.arange(sums.size), dimensions)
    yield pa.RecordBatch.from_arrays(
        [pa.array(number.astype(np.int32)), pa.array(component.astype(np.int32)), pa.array(sums.ravel()),
         pa.array(np.repeat(counts, dimensions))], ["cluster", "component", "total", "n"])


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    ``vectors`` has ``vec_id`` and ``vector`` as :func:`whole_vectors` returns
    them.  Each round assigns every vector to its nearest centroid (ties: the
    smaller number) and moves each centroid to its vectors' mean, rounded down;
    a centroid without vectors stays.  Then the vectors are assigned once more.
    Distances are squared.  Repeated rows count each time and are returned each
    time; without vectors the result is empty.  Tasks hand over sums per
    cluster, so only ``len(centroids)`` rows ever reach the driver.
    """
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], result)
    simplex = Simplex(centroids)
    placed = materialize(vectors.select("vec_id", "vector").mapInArrow(
        partial(_project, simplex=simplex), "vec_id long, vector array<int>, apex array<float>"), "vector-apexes")
    for _ in range(rounds):
        add_up = partial(_add_up, centroids=centroids, apexes=simplex.apexes(centroids))
        totals = (placed.select("vector", "apex").mapInArrow(add_up, "cluster int, component int, total long, n long")
                  .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                  .where("n > 0").collect())
        centroids = centroids.copy()
        for row in totals:
            centroids[row.cluster, row.component] = row.total // row.n
    assign = partial(_assign, centroids=centroids, apexes=simplex.apexes(centroids))
    assigned = materialize(placed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                               "inertia", "centroid_sha256")
