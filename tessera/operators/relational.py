"""Relational helpers: scalar attachment, keyed first rows, exact samples, top groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import seeded_md5_int


def attach(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast, no shuffle of ``df``)."""
    return df.join(F.broadcast(scalars), how="cross")


def first_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the values of ``keep`` from the row smallest in ``order`` (then in ``keep``).

    A grouped ``min`` over a struct aggregates partially before the shuffle,
    so a key holding a large share of the rows costs no more than any other.
    """
    fields = list(dict.fromkeys(order + keep))
    return (df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in keep]))


def sample_n(df: DataFrame, key: str, n: int, seed: int, extra: list[str] | None = None) -> DataFrame:
    """Exactly n rows (or all) with the smallest md5(seed|key) hash, ties by key.

    The hash makes the draw repeatable and independent of partitioning; the
    top-n runs as a per-partition take followed by one small merge.
    """
    h = seeded_md5_int(seed, key)
    ranked = df.withColumn("h", h)
    return ranked.orderBy("h", key).limit(n).select(key, *(extra or []), "h")


def top_groups(df: DataFrame, col: str, k: int, weight: str | None = None) -> DataFrame:
    """The k most frequent (or heaviest) values of ``col``, ties by value: (col, size, rank)."""
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(agg.alias("size"))
    w = Window.orderBy(F.col("size").desc(), F.col(col))
    return counts.orderBy(F.col("size").desc(), F.col(col)).limit(k).withColumn("rank", F.row_number().over(w))


def keep_top_groups(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is one of the k most frequent values (a broadcast semi-join)."""
    return df.join(F.broadcast(top_groups(df, col, k).select(col)), col, "left_semi")
