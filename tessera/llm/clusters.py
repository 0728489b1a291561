"""k-means whose searches use the distances between centroids (Orchard's method).

Every centroid has a list of all centroids, nearest first. A search walks the
list of the best centroid so far, jumps to the list of a better one as soon as
it meets it, never measures a centroid twice, and ends where the list gets
further away than twice the best distance: nothing beyond can be nearer.

Components are whole numbers, so that distances, sums and ties are exact and do
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEN_CELLS = 1 << 22  # rows times centroids that one search marks at a time


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point (ties: the smaller number) and the squared distance to it."""
    gaps = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    near = ((points - centroids[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    step = np.zeros(len(points), np.int64)
    live = np.arange(len(points))
    while len(live := live[step[live] < len(centroids)]):
        other = lists[best[live], step[live]]
        inside = gaps[best[live], other] <= 4 * near[live]
        live, other = live[inside], other[inside]
        step[live] += 1
        new = ~seen[live, other]
        rows, other = live[new], other[new]
        seen[rows, other] = True
        found = ((points[rows] - centroids[other]) ** 2).sum(axis=1)
        better = (found < near[rows]) | ((found == near[rows]) & (other < best[rows]))
        rows, other = rows[better], other[better]
        best[rows], near[rows], step[rows] = other, found[better], 0
    return best, near


def whole_vectors(vectors: pa.Array, dim: int, scale: int) -> np.ndarray:
    """floor(scale * x) of a list column, one row per vector."""
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(flat) and 16.0 * dim * np.abs(flat).max() ** 2 >= 2.0**63:
        raise ValueError("components are too large for exact distances in 64 bits; choose a smaller scale")
    return flat.astype(np.int64).reshape(-1, dim)


def blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, SEEN_CELLS // max(k, 1))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every vector after some rounds of k-means, and the last centroids.

    ``vectors`` has vec_id and embedding; no other column is read. Only vectors
    of ``dim`` components, none null or non-finite, take part; a component x counts as
    floor(scale * x). The first centroids are those with the smallest hash of
    vec_id, all of them if there are fewer than ``k``. Repeated rows count each
    time. An empty cluster keeps its centroid. ``distance`` is squared.

    A round reads the vectors once and shuffles one row of sums per task and cluster.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter((F.size("embedding") == dim) & finite)
    first = kept.orderBy(F.sha2(F.concat_ws(":", F.lit("1"), "vec_id"), 256), "embedding").limit(k).collect()
    centroids = whole_vectors(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), dim, scale)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for part in blocks(batches, len(centroids)):
            points = whole_vectors(part.column("embedding"), dim, scale)
            cluster, _ = nearest_centroids(points, centroids)
            np.add.at(total, cluster, points)
            rows += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(rows[used], pa.int64()),
                                          pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "rows", "total"])

    for _ in range(rounds):
        parts = kept.select("embedding").mapInArrow(sums, "cluster int, rows long, total array<long>")
        added = parts.groupBy("cluster").agg(F.sum("rows").alias("rows"), *[F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(dim)])
        moved = centroids.copy()
        for cluster, rows, *total in added.collect():
            moved[cluster] = [x // rows for x in total]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, len(centroids)):
            cluster, distance = nearest_centroids(whole_vectors(part.column("embedding"), dim, scale), centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids.tolist()


def centroid_digest(centroid: list[int]) -> str:
    """SHA-256 of a centroid's components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
