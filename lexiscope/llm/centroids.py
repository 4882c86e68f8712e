"""Clusters of vectors around centroids, in whole numbers.

Each vector finds its nearest centroid by a tournament.  The points nearer to
one of two centroids than to the other lie on one side of a plane, so each pair
of centroids gets an integer normal and a threshold, and the sign of one linear
form tells which of the two is out.  After one test fewer than there are
centroids, one is left; only its distance is computed.

Everything is exact: tasks sum their vectors per cluster, Spark adds these sums
as decimals, and the driver holds nothing but the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.sources.stores import stored


SCALE = 1024
# Components up to this size keep every sum of the tournament within 64 bits.
LARGEST_COMPONENT = 1 << 17

Centroids = list[list[int]]


def whole_points(vectors: DataFrame, dimensions: int) -> DataFrame:
    """(vec_id, point): vectors with ``dimensions`` finite components, each as floor(1024 * x).

    Other vectors, null ones included, take no part.  A component beyond
    ``LARGEST_COMPONENT`` is an error.
    """
    x = F.col("embedding")
    infinite = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    large = F.exists(x, lambda c: F.abs(c) > LARGEST_COMPONENT)
    point = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    checked = F.when(large, F.raise_error(F.lit(f"a component exceeds {LARGEST_COMPONENT}"))).otherwise(point)
    return vectors.where((F.size(x) == dimensions) & ~infinite).select("vec_id", checked.alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    """The ``k`` points whose ids have the smallest SHA-256; fewer if there are fewer points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.select(order.alias("order"), "point").orderBy("order", "point").limit(k)
    return [list(r.point) for r in chosen.collect()]


class Tournament:
    """Nearest of some centroids, by the planes half-way between each two."""

    def __init__(self, centroids: Centroids):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids**2).sum(1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Number of each point's nearest centroid; of equally near ones, the smallest."""
        winner = np.zeros(len(points), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[winner, other]) - self.thresholds[winner, other]
            winner[side > 0] = other
        return winner

    def distances(self, points: np.ndarray, winner: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[winner]) ** 2).sum(1)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def moved_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid as the rounded-down mean of the points nearest to it; without any, it stays."""
    k, dimensions = len(centroids), len(centroids[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, total, n = Tournament(centroids), np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            own = _matrix(batch, dimensions)
            winner = nearest(own)
            n += np.bincount(winner, minlength=k)
            for c in range(k):
                total[c] += own[winner == c].sum(0)
        columns = [pa.array(range(k), pa.int32()), pa.array(n), pa.array(total.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = points.mapInArrow(sums, "cluster int, n long, total array<long>")
    added = (
        parts.select("cluster", "n", F.posexplode("total").alias("axis", "x"))
        .groupBy("cluster", "axis")
        .agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
        .where("n > 0")
    )
    moved = [list(c) for c in centroids]
    for r in added.collect():
        moved[r.cluster][r.axis] = int(r.x) // r.n
    return moved


def digest(centroid: list[int]) -> str:
    return sha256(",".join(map(str, centroid)).encode()).hexdigest()


def clusters(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of ``vectors`` (vec_id, embedding).

    ``distance`` is the squared distance to the centroid of the cluster; the
    inertias add it up over the cluster and over all vectors.  One row for each
    vector of :func:`whole_points`, repeated ones included; without any, none.
    """
    schema = "vec_id long, cluster int, distance long"
    points = stored(whole_points(vectors, dimensions), "points")
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Tournament(centroids)
        for batch in batches:
            own = _matrix(batch, dimensions)
            winner = nearest(own)
            columns = [batch.column("vec_id"), pa.array(winner.astype(np.int32)),
                       pa.array(nearest.distances(own, winner))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    if not centroids:
        empty = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        assigned, inertias = empty, {}
    else:
        ids = points.withColumn("vec_id", F.col("vec_id").cast("long"))
        assigned = stored(ids.mapInArrow(assign, schema), "assigned")
        by_cluster = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d"))
        inertias = {r.cluster: int(r.d) for r in by_cluster.collect()}
    # One entry for each centroid, so the figures travel inside the plan.
    facts = F.create_map(*(
        x for c, d in inertias.items()
        for x in (F.lit(c), F.struct(F.lit(d).cast("long").alias("d"), F.lit(digest(centroids[c])).alias("sha")))
    )) if inertias else F.lit(None).cast("map<int, struct<d: bigint, sha: string>>")
    own = facts[F.col("cluster")]
    return assigned.select(
        "vec_id", "cluster", "distance", own["d"].alias("cluster_inertia"),
        F.lit(sum(inertias.values())).cast("long").alias("inertia"), own["sha"].alias("centroid_sha256"),
    )
