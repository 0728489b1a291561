import math

import numpy as np
import pandas as pd
import pytest
from tessera.plans.imputation import knn_impute


def brute_knn(rows, k=5):
    cols = range(4)
    out = []
    for i, (key, *x) in enumerate(rows):
        x = np.array(x, float)
        filled = x.copy()
        for c in cols:
            if not np.isnan(x[c]):
                continue
            cands = []
            for j, (dkey, *d) in enumerate(rows):
                d = np.array(d, float)
                if np.isnan(d[c]):
                    continue
                both = ~np.isnan(x) & ~np.isnan(d)
                if both.sum() == 0:
                    continue
                dist = math.sqrt(4 / both.sum() * ((x[both] - d[both]) ** 2).sum())
                cands.append((dist, dkey, d[c]))
            cands.sort()
            if cands:
                filled[c] = np.mean([v for _, _, v in cands[:k]])
        out.append((key, *filled))
    return out


def test_knn_imputation_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(60):
        v = [float(t) for t in rng.integers(1, 20, 4)]
        for c in range(4):
            if rng.random() < 0.15:
                v[c] = float("nan")
        rows.append((f"p{i:03d}", *v))
    rows.append(("p999", float("nan"), float("nan"), float("nan"), float("nan")))
    df = spark.createDataFrame(rows, "product_id string, a double, b double, c double, d double") \
        .replace(float("nan"), None)
    got = knn_impute(df, "product_id", ["a", "b", "c", "d"], cell_rows=7).toPandas() \
        .sort_values("product_id")
    want = pd.DataFrame(brute_knn(rows), columns=["product_id", "a", "b", "c", "d"]).sort_values("product_id")
    assert np.allclose(got[["a", "b", "c", "d"]].to_numpy(float), want[["a", "b", "c", "d"]].to_numpy(float),
                       equal_nan=True)


def least_loss_gap(x, y, a, b, q):
    """How steeply the pinball loss falls from the line in the best direction, as a share of the loss."""
    r = y - a - b * x
    on = np.abs(r) < 1e-7
    side = np.where(on, 0.0, q - (r < 0))
    scale = np.sum(r * (q - (r < 0)))
    falls = []
    for turn in [*x[on], None]:
        for sign in (1, -1):
            step = sign * (np.ones_like(x) if turn is None else x - turn)
            falls.append(side @ step - np.sum(np.where(step[on] > 0, 1 - q, -q) * step[on]))
    return max(falls) / scale
