import math

import numpy as np
import pytest
from tessera.plans.survival import cox_curves, cox_ph_1d, fit_cox, kaplan_meier


def test_kaplan_meier_and_greenwood_band(spark):
    rng = np.random.default_rng(12)
    d = rng.integers(1, 15, 200).astype(float)
    e = (rng.random(200) < 0.7).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(d, e)], "duration double, event int")
    got = kaplan_meier(df, "duration", "event", with_band=True).orderBy("duration").toPandas()
    s, gw = 1.0, 0.0
    for _, r in got.iterrows():
        at_risk = int((d >= r.duration).sum())
        events = int(((d == r.duration) & (e == 1)).sum())
        assert r.at_risk == at_risk and r.events == events
        s *= 1 - events / at_risk
        if at_risk > events:
            gw += events / (at_risk * (at_risk - events))
        assert abs(r.survival - s) < 1e-12
        if 0 < s < 1:
            sigma = math.sqrt(gw / math.log(s) ** 2)
            lo = math.exp(-math.exp(math.log(-math.log(s)) + 1.959964 * sigma))
            assert abs(r.ci_low - lo) < 1e-9


def test_cox_recovers_planted_hazard_ratio(spark):
    rng = np.random.default_rng(13)
    x = rng.normal(size=3000)
    t = rng.exponential(1 / np.exp(0.5 * x))
    c = rng.exponential(2.0, size=3000)
    dur = np.ceil(np.minimum(t, c) * 20)
    ev = (t <= c).astype(int)
    df = spark.createDataFrame([(float(a), int(b), float(v)) for a, b, v in zip(dur, ev, x)],
                               "duration double, event int, x double")
    r = cox_ph_1d(df, "duration", "event", "x").first()
    assert abs(r.coef - 0.5) < 0.08


@pytest.fixture(scope="module")
def tied(spark):
    """Few distinct durations, so many tied events."""
    rng = np.random.default_rng(14)
    x = np.round(rng.normal(5, 1, 500), 2)
    t = np.ceil(rng.exponential(4 / np.exp(0.4 * (x - 5)))).clip(max=9).astype(int)
    event = (rng.random(500) < 0.8).astype(int)
    rows = [(int(a), int(b), float(c)) for a, b, c in zip(t, event, x, strict=True)]
    return t, event, x, spark.createDataFrame([*rows, (3, 1, None), (None, 1, 2.0)], "t int, e int, x double")


def test_cox_maximises_the_efron_likelihood(tied):
    t, event, x, df = tied

    def likelihood(b):
        total = 0.0
        for at in set(t[event == 1]):
            dead, risk = (t == at) & (event == 1), np.exp(b * x[t >= at]).sum()
            total += b * x[dead].sum() - sum(math.log(risk - i / dead.sum() * np.exp(b * x[dead]).sum()) for i in range(dead.sum()))
        return total

    fit = fit_cox(df, "t", "e", "x")
    step = 1e-3
    low, mid, high = (likelihood(fit.coef + s) for s in (-step, 0, step))
    assert abs((high - low) / (2 * step)) < 0.01 and mid > max(low, high)
    assert math.isclose(fit.std_err, 1 / math.sqrt((2 * mid - low - high) / step**2), rel_tol=1e-3)


def test_cox_curves_follow_their_formula(tied):
    t, event, x, df = tied
    b = fit_cox(df, "t", "e", "x").coef
    got = cox_curves(df, "t", "e", "x", [10, 50, 90]).collect()
    assert len(got) == 3 * len(set(t))
    for r in got:
        hazard = sum(((t == d) & (event == 1)).sum() / np.exp(b * x[t >= d]).sum() for d in set(t) if d <= r["t"])
        level = np.quantile(x, r["level"] / 100)
        assert math.isclose(r["x"], level, rel_tol=1e-12) and math.isclose(r["survival"], math.exp(-hazard * math.exp(b * level)), rel_tol=1e-9)


def test_cox_without_events_or_spread_is_an_error(spark):
    for rows in ([(1, 0, 1.0), (2, 0, 2.0)], [(1, 1, 1.0), (2, 1, 1.0)]):
        with pytest.raises(ValueError):
            fit_cox(spark.createDataFrame(rows, "t int, e int, x double"), "t", "e", "x")
