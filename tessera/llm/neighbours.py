"""Exact nearest neighbours as a block matrix join.

Vectors are packed into tiles. A tile of queries meets every tile of
candidates, and the product of their int8 forms gives all distances of the pair
of tiles with a known bound on the quantisation error. Only candidates that may
still be among the nearest are recomputed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = "dim int, rows binary, ids binary, vectors binary"


def tiles(vectors: DataFrame, rows_per_tile: int) -> DataFrame:
    """Pack (row, id, vector) into tiles of one dimension each: numbers as little-endian binary."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for dim, part in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(part), rows_per_tile):
                    cut = part.iloc[at:at + rows_per_tile]
                    out.append((dim, cut["row"].to_numpy("<i8").tobytes(), cut["id"].to_numpy("<i8").tobytes(),
                                np.stack(cut["vector"].tolist()).astype("<f8").tobytes()))
            yield pd.DataFrame(out, columns=["dim", "rows", "ids", "vectors"])

    return vectors.mapInPandas(pack, TILE)


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, scale of each vector, and the exact length of what rounding took away."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_tile(queries: np.ndarray, query_rows: np.ndarray, points: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                    k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, positions of its k nearest points (by distance, then id) and their distances."""
    (a, sa, ea), (b, sb, eb) = quantise(queries), quantise(points)
    # Products of int8 codes and their sums are whole numbers; doubles hold them exactly at any usual dimension.
    product = (a.astype(np.float64) @ b.astype(np.float64).T) * sa[:, None] * sb
    squares = ((a * sa[:, None]) ** 2).sum(axis=1)[:, None] + ((b * sb[:, None]) ** 2).sum(axis=1)
    near = np.sqrt(np.maximum(squares - 2 * product, 0))
    slack = (ea[:, None] + eb) * (1 + 1e-9) + 1e-7 * np.sqrt(squares)
    most = near + slack
    most[query_rows[:, None] == rows] = np.inf
    kth = np.partition(most, min(k, most.shape[1]) - 1, axis=1)[:, min(k, most.shape[1]) - 1]
    maybe = near - slack <= kth[:, None]
    for i, query in enumerate(queries):
        at = np.flatnonzero(maybe[i] & (rows != query_rows[i]))
        exact = np.sqrt(((points[at] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], exact))[:k]
        yield i, at[order], exact[order]


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, rows_per_tile: int = 2048) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of the k nearest rows of every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them.
    A row is never its own neighbour, but a repeated row is. Ties go to the
    smaller vec_id. Null and zero vectors, and those with null or non-finite
    components, take no part; vectors of different dimension never meet.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select("vec_id", "embedding", F.monotonically_increasing_id().alias("row"), F.expr(is_query).alias("asks"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0))
            .select("row", F.col("vec_id").alias("id"), parts.alias("vector"), "asks"))
    points = tiles(rows.drop("asks"), rows_per_tile)
    queries = tiles(rows.filter("asks").drop("asks"), rows_per_tile).toDF(*[f"q_{c}" for c in ("dim", "rows", "ids", "vectors")])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                q_rows, q_ids, rows_, ids = (np.frombuffer(x, "<i8") for x in (t.q_rows, t.q_ids, t.rows, t.ids))
                q, p = (np.frombuffer(x, "<f8").reshape(-1, t.dim) for x in (t.q_vectors, t.vectors))
                found = [(np.full(len(at), q_rows[i]), np.full(len(at), q_ids[i]), ids[at], rows_[at], score)
                         for i, at, score in nearest_in_tile(q, q_rows, p, rows_, ids, k)]
                yield pd.DataFrame(dict(zip(("q_row", "query_id", "vec_id", "row", "score"),
                                            map(np.concatenate, zip(*found, strict=True)), strict=True)))

    # Tiles of all rows are dealt over as many shares as a shuffle has, and a copy of each tile of queries goes to every
    # share. A tile holds thousands of rows, so this join has few rows, each a dense block of work.
    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = points.withColumn("share", F.pmod(F.xxhash64("rows"), F.lit(shares)))
    copies = queries.withColumn("q_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    met = dealt.join(copies, (F.col("share") == F.col("q_share")) & (F.col("dim") == F.col("q_dim"))).drop("share", "q_share")
    found = met.mapInPandas(search, "q_row long, query_id long, vec_id long, row long, score double")
    best = Window.partitionBy("q_row").orderBy("score", "vec_id", "row")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
