"""Calendar and time-series operators on long (key, period, value) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}


def dense_calendar(df: DataFrame, period: str, unit: str, keys: list[str] | None = None,
                   fill: dict | None = None) -> DataFrame:
    """Every period from each key's first to last one, with missing values filled.

    The calendar is built from per-key bounds with ``sequence``, so its size
    is the time span times the number of keys, never the number of fact rows.
    """
    keys = keys or []
    bounds = df.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    cal = bounds.select(*keys, F.explode(F.expr(f"sequence(_lo, _hi, {_STEP[unit]})")).alias(period))
    out = cal.join(df, keys + [period], "left")
    if fill:
        out = out.fillna(fill)
    return out


def week_ending_sunday(ts) -> F.Column:
    """Label of the Monday-to-Sunday week holding ts: its Sunday."""
    return F.date_add(F.date_trunc("week", ts).cast("date"), 6)


def week_starting_monday(ts) -> F.Column:
    return F.date_trunc("week", ts).cast("date")


def lag_diff(df: DataFrame, value: str, order: str, keys: list[str] | None = None, lag: int = 1) -> DataFrame:
    w = Window.partitionBy(*(keys or [])).orderBy(order)
    prev = F.lag(value, lag).over(w)
    return df.withColumn(f"{value}_prev", prev).withColumn(f"{value}_diff", F.col(value) - prev)


def rolling_mean(df: DataFrame, value: str, order: str, n: int = 3, keys: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(keys or [])).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(f"{value}_rolling", F.when(F.count(value).over(w) >= n, F.avg(value).over(w)))


def cumulative(df: DataFrame, value: str, order: str, fn: str = "sum", keys: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(keys or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[fn]
    return df.withColumn(f"{value}_cum{fn}", agg(value).over(w))
