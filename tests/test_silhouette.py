"""Silhouettes against all pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from tessera.operators.silhouette import silhouette


def plain(x, cluster):
    far = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    found = []
    for i, own in enumerate(cluster):
        inside = cluster == own
        if inside.sum() > 1:
            a = far[i, inside].sum() / (inside.sum() - 1)
            b = min(far[i, cluster == c].mean() for c in set(cluster) - {own})
            found.append((b - a) / max(a, b))
    return sum(found) / len(x)


@pytest.mark.parametrize("apart", [0.5, 4])
def test_within_a_thousandth_of_all_pairs_on_5000_rows(spark, apart):
    rng = np.random.default_rng(6)
    cluster = rng.choice(4, 5000, p=[0.6, 0.2, 0.15, 0.05])
    x = rng.normal(size=(5000, 3)) + apart * np.eye(4)[cluster][:, :3]
    x[:1500] = x[0]  # one place with a third of the rows
    x[:, 0] = np.round(x[:, 0])
    table = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]).assign(cluster=cluster))
    got, bound = silhouette(table, ["a", "b", "c"], "cluster")
    want = plain(x, cluster)
    assert abs(got - want) < min(0.001, bound)
    assert bound < 0.05


def test_rows_alone_one_cluster_and_none(spark):
    table = lambda rows: spark.createDataFrame(rows, "x double, cluster string")
    got, bound = silhouette(table([(0.0, "a"), (1.0, "a"), (10.0, "b")]), ["x"], "cluster")
    assert abs(got - (0.9 + 8 / 9) / 3) <= max(bound, 1e-12)
    assert silhouette(table([(0.0, "a"), (1.0, "a")]), ["x"], "cluster") == silhouette(table([]), ["x"], "cluster") == (0.0, 0.0)
