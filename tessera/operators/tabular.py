"""Bins of values and of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import quantile_columns
from tessera.operators.relational import attach
from tessera.operators.timeseries import dense_calendar, week_ending_sunday


def resample(df: DataFrame, ts: str, freq: str, value: str | None = None, agg: str = "sum",
             keys: list[str] | None = None) -> DataFrame:
    """Day, week (ending and labelled Sunday) or month buckets; empty buckets are 0."""
    keys = keys or []
    t = F.col(ts)
    bucket = {"day": F.to_date(t), "week": week_ending_sunday(t), "month": F.trunc(F.to_date(t), "month")}[freq]
    fn = {"sum": F.sum, "mean": F.avg, "count": F.count}[agg]
    g = df.groupBy(*keys, bucket.alias("period")).agg((fn(value) if value else F.count(F.lit(1))).alias("value"))
    return dense_calendar(g, "period", freq, keys, fill={"value": 0})


def quantile_bins(df: DataFrame, col: str, q: int, out: str = "bin") -> DataFrame:
    """Right-closed bins on interpolated quantile edges (the first bin includes the minimum); ties stay together."""
    edges = quantile_columns(df, col, {f"_e{i}": i / q for i in range(1, q)}).drop("n")
    expr = F.lit(q)
    for i in range(q - 1, 0, -1):
        expr = F.when(F.col(col) <= F.col(f"_e{i}"), F.lit(i)).otherwise(expr)
    return attach(df, edges).withColumn(out, expr).drop(*[f"_e{i}" for i in range(1, q)])
