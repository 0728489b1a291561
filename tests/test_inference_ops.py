import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.kendall import inversions, kendall_tau_b
from tessera.operators.running import auc_table, midranks


def brute_tau_b(x, y):
    s = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        s += np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
    n0 = len(x) * (len(x) - 1) / 2
    tx = sum(c * (c - 1) / 2 for c in np.unique(x, return_counts=True)[1])
    ty = sum(c * (c - 1) / 2 for c in np.unique(y, return_counts=True)[1])
    return s / math.sqrt((n0 - tx) * (n0 - ty))


def test_kendall_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, 400).astype(float)
    y = (x * 0.3 + rng.integers(0, 20, 400)).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "a double, b double")
    for slices in (1, 3, 8):
        assert abs(kendall_tau_b(df, "a", "b", slices) - brute_tau_b(x, y)) < 1e-12


def test_kendall_with_one_value_on_half_of_the_rows(spark):
    rng = np.random.default_rng(4)
    x = np.where(rng.random(1500) < 0.5, 7, rng.integers(0, 40, 1500)).astype(float)
    y = np.where(rng.random(1500) < 0.3, 50.0, np.round(x + rng.normal(0, 20, 1500), 1))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (1.0, None)], "a double, b double")
    for slices in (1, 7):
        assert abs(kendall_tau_b(df, "a", "b", slices) - brute_tau_b(x, y)) < 1e-12
    assert math.isnan(kendall_tau_b(df.withColumn("b", F.lit(1.0)), "a", "b")) and math.isnan(kendall_tau_b(df.filter("false"), "a", "b"))


def test_weighted_inversions():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 5, 64, 101):
        place, weight = rng.permutation(n), rng.integers(1, 9, n).astype(float)
        assert inversions(place, weight) == sum(weight[i] * weight[j] for i in range(n) for j in range(i + 1, n) if place[i] > place[j])


def test_midranks_and_auc(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.95), (0, 0.2)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = auc_table(df, "label", "score").first()["auc"]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12
    r = {row.score: row.midrank for row in midranks(df, "score").collect()}
    assert r[0.9] == 5.5 and r[0.1] == 1.0 and r[0.95] == 7.0
