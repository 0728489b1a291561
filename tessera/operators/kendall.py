"""Exact Kendall tau-b without an all-pairs join.

Rows are first counted by distinct (x, y). In the order of (x, y), a pair is
discordant when the order of (y, x) has it the other way round, an inversion; ties
in x or y never are. Both orders are cut into slices, so that a value of x or y with half
of all rows still spreads over many tasks. Inversions inside a slice of either
order are counted by merging, those between slices from a small table of rows per pair of slices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def inversions(place: np.ndarray, weight: np.ndarray) -> float:
    """Sum of the weight products of all pairs in which the former element has the greater place; places are distinct.

    As in a merge sort, halves of blocks meet in the order of their places, but all blocks of a size at once.
    """
    at = np.argsort(place)  # positions, from the smallest place on
    total = 0.0
    for bit in range(max(len(at) - 1, 0).bit_length()):
        block = at >> (bit + 1)
        order = np.argsort(block, kind="stable")
        right, block, w = (at[order] >> bit) & 1 == 1, block[order], weight[at[order]]
        left = np.cumsum(np.where(right, 0.0, w))
        last = np.searchsorted(block, block, "right") - 1
        total += (w * (left[last] - left))[right].sum()
    return float(total)


def kendall_tau_b(df: DataFrame, x: str, y: str, slices: int | None = None) -> float:
    """Tau-b of two columns; rows with a null do not count. NaN if either column has only one value."""
    spark = df.sparkSession
    slices = slices or min(512, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cells = (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
             .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
             .agg(F.count(F.lit(1)).cast("double").alias("n")))
    ensure_checkpoint_dir(spark)
    # Slice numbers come from sampled range bounds; checkpointing fixes them for every later pass.
    cells = (cells.repartitionByRange(slices, "x", "y").withColumn("xs", F.spark_partition_id())
             .repartitionByRange(slices, "y", "x").withColumn("ys", F.spark_partition_id()).checkpoint())

    def count(order: list[str]):
        def run(t: pd.DataFrame) -> pd.DataFrame:
            t = t.sort_values(order, ignore_index=True)
            place = np.empty(len(t), np.int64)
            place[np.lexsort((t["x"], t["y"]))] = np.arange(len(t))
            return pd.DataFrame({"found": [inversions(place, t["n"].to_numpy())]})
        return run

    inside = cells.groupBy("xs").applyInPandas(count(["x", "y"]), "found double").unionByName(
        cells.groupBy("ys").applyInPandas(count(["xs", "y", "x"]), "found double")).agg(F.sum("found")).first()[0] or 0.0
    table = np.zeros((slices, slices))
    for xs, ys, n in cells.groupBy("xs", "ys").agg(F.sum("n")).collect():
        table[xs, ys] = n
    beyond = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table  # in the same slice of x, at a later slice of y
    earlier = beyond.cumsum(axis=0) - beyond
    discordant = inside + (table * earlier).sum()

    pairs = F.sum(F.col("n") * (F.col("n") - 1) / 2)
    n = table.sum()
    all_pairs, same = n * (n - 1) / 2, cells.agg(pairs).first()[0] or 0.0
    same_x, same_y = (cells.groupBy(c).agg(F.sum("n").alias("n")).agg(pairs).first()[0] or 0.0 for c in ("x", "y"))
    if all_pairs in (same_x, same_y):
        return float("nan")
    return float((all_pairs - same_x - same_y + same - 2 * discordant) / math.sqrt((all_pairs - same_x) * (all_pairs - same_y)))
