"""Word shingles of many documents at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.buffers import text_bytes

BASE = 0x9E3779B97F4A7C15
#: Random value of each byte; A-Z count as a-z.
BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
BYTES[65:91] = BYTES[97:123]
BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1), modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, ascending.

    Words are runs of characters other than space and ASCII line and tab
    breaks. A text of fewer words is one shingle, and one without words none.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    inside = ~BREAK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    at = offsets[:-1][offsets[:-1] < n]
    starts[at] = inside[at]
    at = offsets[1:][offsets[1:] > 0] - 1
    ends[at] = inside[at]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, n), out=sums[1:])
    words = mix((sums[last + 1] - sums[first]) * powers(pow(BASE, -1, 1 << 64), n)[first])
    place = powers(0xD1342543DE82EF95, width + 1)[1:]
    full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        full += words[i:i + len(full)] * place[i]
    full = mix(full)
    sets = []
    bounds = np.searchsorted(first, offsets)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(full[a:b - width + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * place[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(full[:0])
    return sets
