"""Seasonal-trend decomposition by local regression (STL; Cleveland, Cleveland, McRae and Terpenning, 1990)."""

from __future__ import annotations

import math

import numpy as np


def loess(y: np.ndarray, weight: np.ndarray, q: int, at: np.ndarray) -> np.ndarray:
    """Lines fitted around each position ``at`` of the series ``y``, with tricube weights over its q nearest points.

    ``weight`` is each point's own weight. Positions may lie outside the series.
    With q beyond its length, the whole series counts and the weights widen accordingly.
    """
    n = len(y)
    size = min(q, n)
    first = np.clip(np.rint(at - (size - 1) / 2), 0, n - size).astype(int)
    window = first[:, None] + np.arange(size)
    away = window - at[:, None]
    reach = np.abs(away).max(axis=1) + max(q - n, 0) / 2
    near = np.clip(1 - (np.abs(away) / np.maximum(reach, 0.5)[:, None]) ** 3, 0, None) ** 3
    w = near * weight[window]
    w = np.where(w.sum(axis=1, keepdims=True) > 1e-12, w, near)  # no trusted point near: use them all
    s0, s1, s2 = w.sum(axis=1), (w * away).sum(axis=1), (w * away**2).sum(axis=1)
    t0, t1 = (w * y[window]).sum(axis=1), (w * away * y[window]).sum(axis=1)
    spread = s0 * s2 - s1**2
    line = spread > 1e-9 * s0**2
    return np.where(line, s2 * t0 - s1 * t1, t0) / np.where(line, spread, s0)


def moving_average(y: np.ndarray, size: int) -> np.ndarray:
    return np.convolve(y, np.ones(size) / size, "valid")


def next_odd(x: float) -> int:
    return 2 * math.ceil((x - 1) / 2) + 1


def stl(y: np.ndarray, period: int = 7, seasonal: int = 7, inner: int = 2, outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season and remainder of a series without gaps; they add up to it.

    Each phase of the period (each weekday) is smoothed on its own over
    ``seasonal`` periods, so the pattern may change with time. After each of
    ``outer`` passes, points with a large remainder lose weight, so that spikes
    stay in the remainder; 0 is the plain, non-robust form. A series shorter than two
    periods is all trend.
    """
    n = len(y)
    if n < 2 * period:
        return y.astype(float), np.zeros(n), np.zeros(n)
    places, full = np.arange(n, dtype=float), np.ones(n)
    trend_size = next_odd(1.5 * period / (1 - 1.5 / seasonal))
    trend, season, weight = np.zeros(n), np.zeros(n), full
    for _ in range(outer + 1):
        for _ in range(inner):
            cycle = np.empty(n + 2 * period)  # one more period on either side
            for phase in range(period):
                own = slice(phase, n, period)
                length = len(range(n)[own])
                cycle[phase::period] = loess((y - trend)[own], weight[own], seasonal, np.arange(-1.0, length + 1))
            level = moving_average(moving_average(moving_average(cycle, period), period), 3)
            season = cycle[period:period + n] - loess(level, full, next_odd(period), places)
            trend = loess(y - season, weight, trend_size, places)
        rest = np.abs(y - trend - season)
        limit = 6 * np.median(rest)
        weight = np.clip(1 - (rest / limit) ** 2, 0, None) ** 2 if limit > 0 else full
    return trend, season, y - trend - season
