"""Clustering of vectors around centroids, exact in whole numbers.

Which of two centroids is nearer to a vector is the side of their bisecting
plane that it lies on: the sign of one inner product with a whole-numbered
normal, against a whole-numbered threshold.  Both are computed once a round for
every pair of centroids.  A vector then finds its nearest of k centroids by a
tournament of k - 1 such tests, and only the winner's distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import whole_numbers

_SUMS = pa.schema([("cluster", pa.int32()), ("place", pa.int32()), ("total", pa.decimal128(38)), ("rows", pa.int64())])


@dataclass(frozen=True)
class Clusters:
    """``rows``: vec_id, cluster and distance (squared); ``centroids``: their whole-numbered components."""

    rows: DataFrame
    centroids: list[list[int]]


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: list[list[int]]) -> None:
        whole = np.array(centroids, dtype=object)
        squares = (whole * whole).sum(axis=1)
        normals = 2 * (whole[None, :] - whole[:, None])
        thresholds = squares[None, :] - squares[:, None]
        # 64-bit numbers where whole_numbers would choose them too.
        small = 8 * whole.shape[1] * int(np.abs(whole).max()) ** 2 < 2 ** 62
        kind = np.int64 if small else object
        self.centroids, self.normals, self.thresholds = (x.astype(kind) for x in (whole, normals, thresholds))

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The nearest centroid of each point; between equals, the smaller number."""
        best = np.zeros(len(points), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = (points * self.normals[best, rival]).sum(axis=1) - self.thresholds[best, rival]
            best[(side > 0).astype(bool)] = rival
        return best

    def distances(self, points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[nearest]) ** 2).sum(axis=1)


def _points(vectors: pa.Array, dimensions: int, scale: float) -> np.ndarray:
    return whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale)


def _moved(rows: DataFrame, centroids: list[list[int]], scale: float) -> list[list[int]]:
    """The centroids after one round: the floored means of their vectors, or as they were."""
    k, dimensions = len(centroids), len(centroids[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        totals, counts = np.zeros((k, dimensions), dtype=object), np.zeros(k, dtype=np.int64)
        for batch in batches:
            points = _points(batch.column("vector"), dimensions, scale)
            nearest = planes.nearest(points)
            counts += np.bincount(nearest, minlength=k)
            for j in np.unique(nearest).tolist():
                totals[j] += points[nearest == j].sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pylist(
            [{"cluster": j, "place": i, "total": Decimal(int(totals[j, i])), "rows": int(counts[j])}
             for j in np.flatnonzero(counts).tolist() for i in range(dimensions)], schema=_SUMS)

    sums = rows.select("vector").mapInArrow(add_up, "cluster int, place int, total decimal(38,0), rows long")
    moved = [list(c) for c in centroids]
    # One row for each component of each centroid.
    for j, i, total, count in sums.groupBy("cluster", "place").agg(F.sum("total"), F.sum("rows")).collect():
        moved[j][i] = int(total) // count
    return moved


def cluster_vectors(table: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: float = 64.0,
                    seed: int = 1) -> Clusters:
    """Assign every vector to the nearest of k centroids, after ``rounds`` rounds of moving them.

    ``table`` has vec_id and embedding.  A component x counts as the whole number
    floor(scale * x).  The first centroids are the vectors whose vec_id, with the
    seed before it, has the smallest SHA-256 hashes.  Distances are squared
    Euclidean and exact; ties go to the smaller cluster number, and a centroid
    without vectors stays where it is.

    Vectors that are null, have another number of components, or hold a null, NaN
    or infinite one take no part.  Rows that repeat a vec_id are vectors of their
    own.  Rows without a vec_id are clustered but come last as first centroids.
    With fewer than k vectors there are as many centroids as vectors; an empty
    table gives none.  A distance beyond 64 bits is an error.
    """
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where((F.size("vector") == dimensions) & ~broken).checkpoint()

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not first:
        return Clusters(rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = whole_numbers(np.array([r[0] for r in first]), scale).tolist()
    for _ in range(rounds):
        centroids = _moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            points = _points(batch.column("vector"), dimensions, scale)
            nearest = planes.nearest(points)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(nearest, pa.int32()),
                 pa.array(planes.distances(points, nearest).tolist(), pa.int64())], ["vec_id", "cluster", "distance"])

    return Clusters(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids)
