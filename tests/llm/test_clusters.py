"""k-means with Orchard searches against distances to all centroids."""

import hashlib

import numpy as np
import pytest

from tessera.llm import clusters


def plain(rows, k, rounds, dim, scale):
    kept = [(i, np.floor(scale * np.array(v, float)).astype(int)) for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and np.isfinite(x) for x in v)]
    x = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest(), rows.index(rows[i])))
    centroids = x[first[:k]].copy()
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        for c in set(near) if step < rounds else ():
            centroids[c] = x[near == c].sum(axis=0) // (near == c).sum()
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(kept, near, distance.min(axis=1), strict=True)), centroids.tolist()


@pytest.mark.parametrize("k", [1, 5, 40])
def test_clusters_equal_full_search(spark, k):
    rng = np.random.default_rng(k)
    rows = [(i, (rng.integers(0, 4, 3) + rng.normal(0, 0.1, 3)).tolist()) for i in range(300)]
    rows += [(300 + i, [1.0, 2.0, 3.0]) for i in range(150)]  # one vector many times
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]),
             (905, [1.0, float("-inf"), 2.0]), (906, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found, centroids = clusters.cluster_vectors(table, k, 3, 3, 8)
    want, want_centroids = plain(rows, k, 3, 3, 8)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids == want_centroids


def test_search_with_ties_and_equal_centroids():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(0, 4, (2000, 2)), rng.integers(0, 4, (12, 2))
    near, distance = clusters.nearest_centroids(points, centroids)
    full = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (near == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_repeated_rows_few_rows_none_and_too_large(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(table([(1, [1.0, 1.0])] * 3 + [(None, [5.0, 5.0])]), 16, 2, 2)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (1, 0)] and len(centroids) == 4
    found, centroids = clusters.cluster_vectors(table([]), 16, 2, 2)
    assert found.count() == 0 and centroids == []
    with pytest.raises(Exception, match="too large for exact distances"):
        clusters.cluster_vectors(table([(1, [1e30, 1.0])]), 16, 1, 2)
