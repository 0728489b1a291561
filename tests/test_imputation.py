"""Nearest-donor imputation of many rows against all distances."""

import numpy as np
import pytest

from tessera.plans.imputation import knn_impute

COLS = list("abcd")


def plain(keys, x, k):
    filled = x.copy()
    for i in np.flatnonzero(np.isnan(x).any(axis=1)):
        both = ~np.isnan(x[i]) & ~np.isnan(x)
        used = both.sum(axis=1)
        far = np.sqrt(4 / np.maximum(used, 1) * (np.where(both, x - x[i], 0) ** 2).sum(axis=1))
        for c in np.flatnonzero(np.isnan(x[i])):
            donors = np.flatnonzero((used > 0) & ~np.isnan(x[:, c]))
            best = donors[np.lexsort((keys[donors], far[donors]))[:k]]
            filled[i, c] = x[best, c].mean() if len(best) else np.nan
    return filled


@pytest.mark.parametrize("spread", [4, 2000])
def test_equals_all_distances_on_5000_rows(spark, spread):
    rng = np.random.default_rng(spread)  # a small spread has many ties and equal rows
    x = rng.integers(0, spread, (5000, 4)).astype(float)
    x[1000:2500] = [1, 2, 3, 3]  # one place with a third of the donors
    x[rng.random(x.shape) < 0.03] = np.nan
    x[:20], x[20:40, 1:] = np.nan, np.nan
    keys = np.array([f"p{i:05d}" for i in rng.permutation(5000)])
    rows = [(key, *[None if np.isnan(v) else float(v) for v in row], "x") for key, row in zip(keys, x, strict=True)]
    table = spark.createDataFrame(rows, "id string, a double, b double, c double, d double, query string").repartition(5)
    got = knn_impute(table, "id", COLS, cell_rows=300).toPandas().set_index("id").loc[keys]
    assert list(got.columns) == [*COLS, "query"]
    assert np.allclose(got[COLS].to_numpy(float), plain(keys, x, 5), equal_nan=True)


def test_few_donors_none_and_nothing_missing(spark):
    table = lambda rows: spark.createDataFrame(rows, "id string, a double, b double")
    fill = lambda rows: sorted((r["id"], r["a"], r["b"]) for r in knn_impute(table(rows), "id", ["a", "b"]).collect())
    assert fill([("1", 1.0, None), ("2", 2.0, 4.0), ("3", 9.0, 8.0)]) == [("1", 1.0, 6.0), ("2", 2.0, 4.0), ("3", 9.0, 8.0)]
    assert fill([("1", 1.0, None), ("2", 2.0, None)]) == [("1", 1.0, None), ("2", 2.0, None)]
    assert fill([("1", 1.0, 2.0)]) == [("1", 1.0, 2.0)]
    assert fill([]) == []
