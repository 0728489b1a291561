"""Mean silhouette of a clustering by true Euclidean distances, without comparing all pairs.

A silhouette needs the sum of the distances from a point to all rows of each
cluster. Rows are gathered into cells, and the rows of one cluster in a cell count through
their number, mean and covariance. A place with as many equal rows as a cell should hold is a
cell of its own, and exact. What the others can be wrong by is known from
their extent, so the result comes with a bound on its error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.nearest import cut_space, own_cell
from tessera.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Heaps:
    """Rows of one cluster in one cell, one entry each; entries are in order of their cluster."""

    first: np.ndarray  # where each cluster begins
    rows: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    reach: np.ndarray  # no row is further from the mean

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the distances from each point to all rows of each cluster, and how wrong it can be."""
        away = points[:, None] - self.mean
        squares = (away**2).sum(axis=2)
        far = np.sqrt(squares)
        variance = np.trace(self.covariance, axis1=1, axis2=2)
        along = np.einsum("pha,hab,phb->ph", away, self.covariance, away) / np.maximum(squares, 1e-300)
        # From afar, a distance is its second-order expansion around the mean; 0.2 bounds a sixth of its third derivative
        # times the squared distance. Close by, the mean distance lies below the root mean square by at most variance / around,
        # and about as far as the spread of the squared distances (here that of a normal distribution) tells.
        apart = far > 2 * self.reach
        around = np.sqrt(squares + variance)
        spread = 4 * along * squares + 2 * (self.covariance**2).sum(axis=(1, 2))
        close = around - spread / np.maximum(8 * around**3, 1e-300)
        value = np.where(apart, far + (variance - along) / (2 * np.maximum(far, 1e-300)), close)
        error = np.where(apart, 0.2 * self.reach**3 / np.maximum(far - self.reach, 1e-300) ** 2,
                         np.minimum(variance / np.maximum(around, 1e-300), around))
        return np.add.reduceat(value * self.rows, self.first, axis=1), np.add.reduceat(error * self.rows, self.first, axis=1)


def silhouette(rows: DataFrame, cols: list[str], cluster: str, depth: int = 11) -> tuple[float, float]:
    """Mean silhouette and a bound on its error. Rows alone in their cluster count as 0, and so does a single cluster.

    There are up to 2 ** ``depth`` cells, cut from a sample of about 32 rows per cell, and at most as many places of
    their own. Each distinct row meets every cell once, so the work grows with the number of rows. ``cols`` should be of similar scale and have no nulls.
    """
    data = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)], F.col(cluster).alias("cluster"))
    names, m = data.columns[:-1], len(cols)
    ensure_checkpoint_dir(rows.sparkSession)
    n, *centre = data.agg(F.count("*"), *map(F.avg, names)).first()
    if not n:
        return 0.0, 0.0
    centre = np.array(centre)
    depth = max(0, min(depth, math.ceil(math.log2(n / 4))))
    spare = lambda t: np.column_stack([t[names].to_numpy(float) - centre, np.full(len(t), 0.5)])
    cuts = cut_space(spare(data.sample(min(1.0, 32 * 2**depth / n), seed=1).toPandas()), depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in batches:
            yield t.assign(cell=own_cell(spare(t), *cuts), **{c: t[c] - centre[i] for i, c in enumerate(names)})

    distinct = data.groupBy(*data.columns).agg(F.count("*").alias("rows")).checkpoint()
    kind = ", ".join([*[f"{c} double" for c in names], f"cluster {data.schema['cluster'].dataType.simpleString()}", "rows long", "cell long"])
    products = [(i, j) for i in range(m) for j in range(i, m)]
    crowded = F.when(F.col("rows") >= n / 2**depth, F.struct(*names))
    heaps = distinct.mapInPandas(place, kind).groupBy("cluster", "cell", crowded.alias("place")).agg(
        F.sum("rows").alias("rows"), *[(F.sum(F.col(c) * F.col("rows")) / F.sum("rows")).alias(f"mean_{c}") for c in names],
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in names],
        *[(F.sum(F.col(names[i]) * F.col(names[j]) * F.col("rows")) / F.sum("rows")).alias(f"c{i}_{j}") for i, j in products]
    ).drop("place").toPandas().sort_values("cluster", ignore_index=True)
    mean, low, high = (heaps[[f"{f}_{c}" for c in names]].to_numpy(float) for f in ("mean", "min", "max"))
    spread = (low < high).any(axis=1)  # without it, what the products leave is rounding
    mean[~spread] = low[~spread]
    covariance = np.empty((len(heaps), m, m))
    for i, j in products:
        covariance[:, i, j] = covariance[:, j, i] = (heaps[f"c{i}_{j}"] - mean[:, i] * mean[:, j]) * spread
    clusters, first = np.unique(heaps["cluster"], return_index=True)
    sizes = np.add.reduceat(heaps["rows"].to_numpy(), first)
    if len(clusters) < 2:
        return 0.0, 0.0
    shared = rows.sparkSession.sparkContext.broadcast(
        Heaps(first, heaps["rows"].to_numpy(float), mean, covariance, np.sqrt((np.maximum(high - mean, mean - low) ** 2).sum(axis=1))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = wrong = 0.0
        for t in batches:
            for at in range(0, len(t), 128):
                part = t.iloc[at:at + 128]
                sums, errors = shared.value.distances(part[names].to_numpy(float) - centre)
                line, own = np.arange(len(part)), np.searchsorted(clusters, part["cluster"])
                counted = np.tile(sizes.astype(float), (len(part), 1))
                counted[line, own] -= 1
                alone = counted[line, own] == 0
                counted[alone, own[alone]] = 1
                means, errors = sums / counted, errors / counted
                inside, error = means[line, own], errors[line, own]
                means[line, own] = np.inf
                other = means.argmin(axis=1)
                outside = means[line, other]
                errors[line, own] = 0
                greater = np.maximum(np.maximum(inside, outside), 1e-300)
                weight = np.where(alone, 0, part["rows"])
                total += (weight * (outside - inside) / greater).sum()
                wrong += (weight * np.minimum(2, 1.1 * (error + errors.max(axis=1)) / greater)).sum()
        yield pd.DataFrame({"total": [total], "wrong": [wrong]})

    found = distinct.mapInPandas(score, "total double, wrong double").agg(F.sum("total"), F.sum("wrong")).first()
    return found[0] / n, found[1] / n
