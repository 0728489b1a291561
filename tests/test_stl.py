"""Decomposition of series with a known trend and pattern."""

import numpy as np
import pytest

from tessera.operators.stl import loess, stl


@pytest.fixture
def series():
    """A bent trend and a weekly pattern whose strength doubles over the series."""
    t = np.arange(7 * 60)
    trend = 50 + 0.1 * t + 8 * np.sin(t / 70)
    pattern = np.array([5, 3, 0, -1, -2, -6, 1.0])
    return trend, pattern[t % 7] * (1 + t / len(t))


def test_changing_weekly_pattern_is_recovered(series):
    trend, season = series
    noise = np.random.default_rng(1).normal(0, 0.3, len(trend))
    found_trend, found_season, rest = stl(trend + season + noise)
    assert np.abs(found_season - season)[7:-7].max() < 1
    assert np.abs(found_trend - trend)[7:-7].max() < 1
    assert np.allclose(found_trend + found_season + rest, trend + season + noise)
    fixed = np.array([season[i::7].mean() for i in range(7)])[np.arange(len(season)) % 7]
    assert np.abs(found_season - season).mean() < 0.2 * np.abs(fixed - season).mean()


def test_one_spike_stays_in_the_remainder(series):
    y = sum(series) + np.random.default_rng(2).normal(0, 0.3, len(series[0]))
    spiked = y.copy()
    spiked[200] += 500
    for clean, other in zip(stl(y)[:2], stl(spiked)[:2], strict=True):
        assert np.abs(clean - other).max() < 1
    assert np.abs(stl(y, outer=0)[1] - stl(spiked, outer=0)[1]).max() > 50  # without robustness weights it does not


def test_local_lines_equal_weighted_least_squares():
    rng = np.random.default_rng(3)
    y, weight = rng.normal(size=30), rng.random(30)
    for q in (5, 9, 45):
        at = np.array([-1.0, 0, 3, 17, 29, 30])
        for x, got in zip(at, loess(y, weight, q, at), strict=True):
            near = np.sort(np.argsort(np.abs(np.arange(30) - x), kind="stable")[:q])
            reach = np.abs(near - x).max() + max(q - 30, 0) / 2
            w = weight[near] * np.clip(1 - (np.abs(near - x) / reach) ** 3, 0, None) ** 3
            line = np.polyfit(near - x, y[near], 1, w=np.sqrt(w))
            assert np.isclose(got, line[1])


@pytest.mark.parametrize("y", [np.zeros(40), np.full(21, 3.0), np.arange(14.0), np.arange(3.0), np.zeros(0)])
def test_flat_and_short_series(y):
    trend, season, rest = stl(y)
    assert np.allclose(trend, y, atol=1e-6) and np.allclose(season, 0, atol=1e-6) and np.allclose(rest, 0, atol=1e-6)
