"""Exact nearest neighbours among the rows of a table, without comparing all pairs.

A tree of cuts, made from a sample, divides space into cells of about equally
many rows. Each row is compared with the rows of its own cell. Only if its k-th
neighbour there is further away than a border is it also compared with the rows
of the cells behind.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import uniform01
from tessera.session import ensure_checkpoint_dir


def cut_space(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and place of each cut of a complete binary tree; the children of cut i are 2 i + 1 and 2 i + 2.

    A cut halves its points along the widest dimension that allows a fair
    division. The last column is random and divides points that are all equal.
    """
    dims, places = np.full(2 ** depth - 1, points.shape[1] - 1), np.full(2 ** depth - 1, 0.5)
    held = {0: points}
    for i in range(len(dims)):
        p = held.pop(i)
        if len(p) > 1:
            middle = np.median(p, axis=0)
            share = np.minimum((p < middle).mean(axis=0), (p >= middle).mean(axis=0))
            width = np.ptp(p[:, :-1], axis=0)
            fair = np.flatnonzero(share[:-1] >= 0.25)
            dims[i] = fair[np.argmax(width[fair])] if len(fair) else p.shape[1] - 1
            places[i] = middle[dims[i]]
        left = p[:, dims[i]] < places[i]
        held[2 * i + 1], held[2 * i + 2] = p[left], p[~left]
    return dims, places


def own_cell(points: np.ndarray, dims: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The cell of each point."""
    at = np.zeros(len(points), np.int64)
    while len(at) and at[0] < len(dims):
        at = 2 * at + 1 + (points[np.arange(len(at)), dims[at]] >= places[at])
    return at - len(dims)


def cells_within(points: np.ndarray, radius: np.ndarray, dims: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, cell) of all cells nearer to a point than its radius, its own cell left out."""
    rows, cells = [], []
    todo = [(0, np.arange(len(points)), np.zeros((len(points), points.shape[1] - 1)), np.ones(len(points), bool))]
    while todo:
        i, row, gap, own = todo.pop()
        if i >= len(dims):
            rows.append(row[~own])
            cells.append(np.full((~own).sum(), i - len(dims)))
            continue
        beyond = points[row, dims[i]] - places[i]
        for child, inside in ((2 * i + 1, beyond < 0), (2 * i + 2, beyond >= 0)):
            away = gap.copy()
            if dims[i] < gap.shape[1]:
                away[:, dims[i]] = np.where(inside, away[:, dims[i]], np.maximum(away[:, dims[i]], np.abs(beyond)))
            near = (own & inside) | ((away ** 2).sum(axis=1) < radius[row] ** 2)
            if near.any():
                todo.append((child, row[near], away[near], (own & inside)[near]))
    return np.concatenate(rows), np.concatenate(cells)


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, key: str, k: int) -> list[list[dict]]:
    """The k nearest other rows of each query by distance, then key."""
    rows = rows.sort_values(key, ignore_index=True)
    keys, points = rows[key].to_numpy(), np.array(rows["point"].tolist(), float)
    found = []
    for name, point in zip(queries[key], queries["point"], strict=True):
        far = np.sqrt(((points - point) ** 2).sum(axis=1))
        far[keys == name] = math.inf
        some = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1]) if len(far) > k else np.arange(len(far))
        best = some[np.argsort(far[some], kind="stable")][:k]
        found.append([{"far": float(far[j]), "key": keys[j], "point": points[j]} for j in best if far[j] < math.inf])
    return found


def nearest_rows(rows: DataFrame, key: str, cols: list[str], k: int, cell_rows: int = 1000, max_depth: int = 12) -> DataFrame:
    """``key`` (a unique string), ``point`` (the columns as an array) and ``near``, the k nearest other rows.

    ``near`` has far, key and point of each, nearest first. Of rows at the same
    distance as the k-th, those in the row's own cell come first. Cells depend
    on the rows alone, not on how they are partitioned. They hold about ``cell_rows`` rows, and more beyond
    2 ** ``max_depth`` cells; the driver cuts them from a sample of 64 rows per cell.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    data = rows.select(F.col(key).cast("string").alias(key), F.array(*[F.col(c).cast("double") for c in cols]).alias("point"),
                       uniform01(0, key).alias("draw"))
    n = data.count()
    depth = min(max_depth, max(0, math.ceil(math.log2(max(n, 1) / cell_rows))))
    sample = data.filter(F.col("draw") < 64 * 2 ** depth / max(n, 1)).orderBy(key).toPandas() if depth else None
    spread = (lambda t: np.column_stack([np.array(t["point"].tolist(), float).reshape(len(t), len(cols)),
                                         t["draw"].to_numpy(float) * 2.0 ** 8 % 1]))
    dims, places = cut_space(spread(sample), depth) if depth else (np.empty(0, int), np.empty(0))
    near = "near array<struct<far:double,key:string,point:array<double>>>"
    fields = f"{key} string, point array<double>"

    def place(batches):
        for t in batches:
            yield t.assign(cell=own_cell(spread(t), dims, places))

    def search(t: pd.DataFrame) -> pd.DataFrame:
        found = _closest(t, t, key, k)
        radius = np.array([f[-1]["far"] if len(f) == k else math.inf for f in found])
        row, cell = cells_within(spread(t), radius, dims, places)
        others = pd.Series(cell).groupby(row).agg(list).reindex(range(len(t)))
        return pd.DataFrame({key: t[key].to_numpy(), "point": t["point"].to_numpy(), "cell": t["cell"].to_numpy(), "near": found,
                             "others": [c if isinstance(c, list) else [] for c in others]})

    def visit(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        found = _closest(guests, hosts, key, k) if len(guests) and len(hosts) else [[] for _ in range(len(guests))]
        return pd.DataFrame({key: guests[key], "point": guests["point"], "near": found})

    placed = data.mapInPandas(place, f"{fields}, draw double, cell long")
    own = placed.groupBy("cell").applyInPandas(search, f"{fields}, cell long, {near}, others array<long>").checkpoint()
    if not depth:
        return own.select(key, "point", "near")
    guests = own.select(key, "point", F.explode("others").alias("cell"))
    more = guests.groupBy("cell").cogroup(own.select(key, "point", "cell").groupBy("cell")).applyInPandas(visit, f"{fields}, {near}")
    crossing = own.filter(F.size("others") > 0).select(key, "point", "near").unionByName(more)
    merged = crossing.groupBy(key).agg(F.first("point").alias("point"),
                                       F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return own.filter(F.size("others") == 0).select(key, "point", "near").unionByName(merged)
