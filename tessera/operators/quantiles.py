"""Exact ranks and interpolated quantiles without gathering a group in one task.

Values are first collapsed to (group, value, count); ``running.prefix_sums``
then gives each distinct value its global rank from range slices, so a group
holding a third of all rows is spread over many tasks instead of being sorted
or buffered by one. Quantile lookups touch only the rows holding the target ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null matches null (group keys may be null), keeping one copy of each key."""
    if not keys:
        return left.join(right, how="cross")
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def ranked_values(df: DataFrame, value: str, by: list[str] | None = None,
                  slices: int | None = None) -> DataFrame:
    """One row per (group, distinct value): cnt, start (rows below it) and n (group size).

    Rows with a null value are ignored. The rows of a value occupy 0-based
    ranks start .. start + cnt - 1 in the group's ascending order.
    """
    from tessera.operators.running import prefix_sums
    by = list(by or [])
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt")))
    run = prefix_sums(counts, value, ["cnt"], by, inclusive=False, slices=slices)
    return run.select(*by, value, "cnt", F.col("cum_cnt").alias("start"), F.col("tot_cnt").alias("n"))


def values_at_ranks(ranked: DataFrame, value: str, targets: DataFrame, by: list[str] | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """Look up the value at each target rank (targets: by + rank_col + any tags).

    Target ranks are attached to their group as an array and each ranked row
    keeps only the ranks that fall inside its own span, so no range join is needed.
    """
    by = list(by or [])
    tag_cols = [c for c in targets.columns if c not in by]
    packed = targets.groupBy(*by).agg(F.collect_list(F.struct(*tag_cols)).alias("_t"))
    hit = (null_safe_join(ranked, packed, by)
           .select(*by, value, F.explode(F.filter(
               "_t", lambda t: (t[rank_col] >= F.col("start")) & (t[rank_col] < F.col("start") + F.col("cnt"))))
               .alias("_hit")))
    return hit.select(*by, value, *[F.col(f"_hit.{c}").alias(c) for c in tag_cols])


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
              ranked: DataFrame | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles: (by..., p, n, q) per group and probability.

    Matches the usual definition: h = (n - 1) p, q = x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).
    """
    by = list(by or [])
    if not by:
        base = ranked if ranked is not None else ranked_values(df, value, [])
        out = quantiles(df, value, probs, ["_g"], base.withColumn("_g", F.lit(0)))
        return out.drop("_g")
    ranked = ranked if ranked is not None else ranked_values(df, value, by)
    sizes = ranked.select(*by, "n").distinct()
    grid = sizes.select(*by, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")) \
                .withColumn("_h", (F.col("n") - 1) * F.col("p"))
    lo = grid.select(*by, "p", "n", "_h", F.floor("_h").cast("long").alias("rank"), F.lit(0).alias("_side"))
    hi = grid.select(*by, "p", "n", "_h", F.ceil("_h").cast("long").alias("rank"), F.lit(1).alias("_side"))
    found = values_at_ranks(ranked, value, lo.unionByName(hi), by)
    pivot = (found.groupBy(*by, "p", "n", "_h")
             .agg(F.min(F.when(F.col("_side") == 0, F.col(value))).alias("_vlo"),
                  F.min(F.when(F.col("_side") == 1, F.col(value))).alias("_vhi")))
    return pivot.select(*by, "p", "n",
                        (F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo")))
                        .alias("q"))


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None,
                     ranked: DataFrame | None = None) -> DataFrame:
    """Quantiles as named columns, one row per group: by..., n, name1, name2, ..."""
    by = list(by or [])
    q = quantiles(df, value, list(probs.values()), by, ranked)
    aggs = [F.first(F.when(F.col("p") == float(p), F.col("q")), ignorenulls=True).alias(name)
            for name, p in probs.items()]
    return q.groupBy(*by).agg(F.first("n").alias("n"), *aggs)


def approx_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketch quantiles with rank error about 1 / accuracy; fixed memory per group."""
    by = list(by or [])
    agg = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_qs"))
    return agg.select(*by, "n", F.posexplode("_qs").alias("_i", "q")) \
              .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)) \
              .drop("_i")
