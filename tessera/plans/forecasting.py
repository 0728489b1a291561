"""Forecasting many series: weekly decomposition and ARIMA, per-state STL and additive forecasts, ARIMAX.

Spark aggregates the orders to one short series per key (weeks or days);
each key's series is modelled in its own ``applyInPandas`` group, so the
work spreads over keys and no group grows with the number of orders.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.arima import additive_decompose, adf_test, fit_arima111, forecast_arima111
from tessera.operators.stl import stl
from tessera.operators.timeseries import dense_calendar, week_ending_sunday
from tessera.sources.sinks import write_outputs
from tessera.sources.tables import Tables


def weekly_orders(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).purchases.filter(F.col("order_purchase_timestamp").isNotNull())
    w = p.groupBy(week_ending_sunday(F.col("order_purchase_timestamp")).alias("week")).agg(
        F.count(F.lit(1)).alias("orders"))
    return dense_calendar(w, "week", "week", fill={"orders": 0})


def weekly_orders_decompose_arima(spark: SparkSession, root: str, h: int = 8, out_dir: str | None = None
                                  ) -> DataFrame:
    """Weekly orders: additive decomposition (period 4) and an ARIMA(1,1,1) eight-week forecast.

    Also writes the augmented Dickey-Fuller tests of levels and differences (``adf``).
    """
    write_outputs(spark, "weekly_orders_decompose_arima", {"adf": weekly_orders_adf(spark, root)}, out_dir)
    schema = ("week date, orders bigint, trend double, seasonal double, resid double, forecast double, "
              "lower double, upper double")

    def model(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        y = pdf["orders"].to_numpy(float)
        trend, seas, resid = additive_decompose(y, 4)
        out = pd.DataFrame({"week": pdf["week"].to_numpy(), "orders": pdf["orders"].astype("int64").to_numpy(),
                            "trend": trend, "seasonal": seas, "resid": resid, "forecast": np.nan, "lower": np.nan,
                            "upper": np.nan})
        fit = fit_arima111(y)
        fc, lo, hi = forecast_arima111(y, fit, h)
        last = pd.Timestamp(pdf["week"].iloc[-1])
        fut = pd.DataFrame({"week": [(last + pd.Timedelta(days=7 * (i + 1))).date() for i in range(h)],
                            "orders": pd.array([None] * h, dtype="Int64"), "trend": np.nan, "seasonal": np.nan,
                            "resid": np.nan, "forecast": fc, "lower": lo, "upper": hi})
        return pd.concat([out, fut], ignore_index=True)

    w = weekly_orders(spark, root).withColumn("_k", F.lit(0))
    return w.groupBy("_k").applyInPandas(lambda p: model(p.drop(columns="_k")), schema)


def weekly_orders_adf(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic and p-value of weekly orders, in levels and first differences."""
    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("week")["orders"].to_numpy(float)
        rows = []
        for name, s in (("levels", y), ("differences", np.diff(y))):
            tau, p, lags = adf_test(s)
            rows.append({"series": name, "adf_stat": tau, "p_value": p, "lags": lags})
        return pd.DataFrame(rows)

    w = weekly_orders(spark, root).withColumn("_k", F.lit(0))
    return w.groupBy("_k").applyInPandas(lambda p: test(p.drop(columns="_k")),
                                         "series string, adf_stat double, p_value double, lags int")


# ---------------------------------------------------------------- per-state STL and additive forecast

def holidays(years: range) -> list[dt.date]:
    """National fixed-date holidays and the late-November promotion Friday of each year."""
    # Fixed-date national holidays (month, day): New Year, Tiradentes, Labour Day, Independence,
    # Our Lady of Aparecida, All Souls, Republic, Christmas.
    fixed = [(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)]
    out = []
    for y in years:
        out += [dt.date(y, m, d) for m, d in fixed]
        nov1 = dt.date(y, 11, 1)
        thursdays = [nov1 + dt.timedelta(days=i) for i in range(30) if (nov1 + dt.timedelta(days=i)).weekday() == 3]
        out.append(thursdays[3] + dt.timedelta(days=1))
    return out


def additive_design(days: pd.Series, t0: pd.Timestamp, span: float, hol: set, knots: np.ndarray) -> np.ndarray:
    t = (pd.to_datetime(days) - t0).dt.days.to_numpy(float) / span
    cols = [np.ones(len(t)), t] + [np.maximum(0.0, t - k) for k in knots]
    dow = pd.to_datetime(days).dt.dayofweek.to_numpy(float)
    doy = pd.to_datetime(days).dt.dayofyear.to_numpy(float)
    for k in range(1, 4):
        cols += [np.sin(2 * np.pi * k * dow / 7), np.cos(2 * np.pi * k * dow / 7)]
    for k in range(1, 11):
        cols += [np.sin(2 * np.pi * k * doy / 365.25), np.cos(2 * np.pi * k * doy / 365.25)]
    cols.append(np.array([1.0 if d in hol else 0.0 for d in pd.to_datetime(days).dt.date]))
    return np.column_stack(cols)


def daily_orders_per_state_forecast(spark: SparkSession, root: str, h: int = 30, ridge: float = 1.0) -> DataFrame:
    """Per state: robust weekly STL of daily orders and a 30-day forecast with trend, seasons and holidays."""
    t = Tables(spark, root)
    o = t.purchases.select("customer_id", "order_purchase_timestamp").join(
        t.customers.select("customer_id", "customer_state"), "customer_id").filter(F.col("customer_state").isNotNull())
    daily = o.groupBy("customer_state", F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"))
    dense = dense_calendar(daily, "day", "day", ["customer_state"], fill={"orders": 0})
    schema = ("customer_state string, day date, orders bigint, trend double, seasonal double, resid double, "
              "forecast double")

    def model(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["orders"].to_numpy(float)
        state = pdf["customer_state"].iloc[0]
        trend, seas, resid = stl(y)
        days = pd.to_datetime(pdf["day"])
        t0 = days.iloc[0]
        span = max((days.iloc[-1] - t0).days, 1)
        years = range(t0.year, days.iloc[-1].year + 2)
        hol = set(holidays(years))
        knots = np.linspace(0, 0.8, 10)[1:]
        X = additive_design(days, t0, span, hol, knots)
        reg = ridge * np.eye(X.shape[1])
        reg[0, 0] = 0.0
        beta = np.linalg.solve(X.T @ X + reg, X.T @ y)
        fut_days = pd.Series([days.iloc[-1] + pd.Timedelta(days=i + 1) for i in range(h)])
        fc = additive_design(fut_days, t0, span, hol, knots) @ beta
        hist = pd.DataFrame({"customer_state": state, "day": days.dt.date, "orders": pdf["orders"].astype("int64"),
                             "trend": trend, "seasonal": seas, "resid": resid, "forecast": X @ beta})
        fut = pd.DataFrame({"customer_state": state, "day": fut_days.dt.date,
                            "orders": pd.array([None] * h, dtype="Int64"), "trend": np.nan, "seasonal": np.nan,
                            "resid": np.nan, "forecast": fc})
        return pd.concat([hist, fut], ignore_index=True)

    return dense.groupBy("customer_state").applyInPandas(model, schema)


# ---------------------------------------------------------------- ARIMAX with a promotion-week flag

def promo_flag(day: F.Column) -> F.Column:
    """1 for the Monday-to-Sunday week holding the Friday after the fourth Thursday of November."""
    nov1 = F.make_date(F.year(day), F.lit(11), F.lit(1))
    first_thu = F.date_add(nov1, ((F.lit(5) - F.dayofweek(nov1) + 7) % 7).cast("int"))
    friday = F.date_add(first_thu, 22)
    start = F.date_trunc("week", friday).cast("date")
    return ((day >= start) & (day < F.date_add(start, 7))).cast("double")


def promo_week_arimax(spark: SparkSession, root: str, holdout: int = 45) -> DataFrame:
    """Daily revenue on a promotion-week flag with ARIMA(1,1,1) errors; 45-day holdout forecast.

    A flag that is constant over the training days carries no information and is dropped.
    """
    t = Tables(spark, root)
    rev = (t.order_payments.select("order_id", "payment_value")
           .join(t.purchases.select("order_id", "order_purchase_timestamp"), "order_id")
           .groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(F.sum("payment_value").alias("revenue")))
    dense = dense_calendar(rev.filter(F.col("day").isNotNull()), "day", "day", fill={"revenue": 0.0}) \
        .withColumn("promo", promo_flag(F.col("day")))
    schema = ("day date, revenue double, promo double, holdout boolean, forecast double, lower double, upper double, "
              "promo_effect double")

    def model(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day").reset_index(drop=True)
        n = len(pdf)
        cut = max(n - holdout, 3)
        y = pdf["revenue"].to_numpy(float)
        x = pdf[["promo"]].to_numpy(float)
        use_x = np.ptp(x[:cut, 0]) > 0
        fit = fit_arima111(y[:cut], x[:cut] if use_x else None)
        fc, lo, hi = forecast_arima111(y[:cut], fit, n - cut, x[cut:] if use_x else None, x[cut - 1] if use_x else None)
        out = pdf.copy()
        out["holdout"] = np.arange(n) >= cut
        out["forecast"] = np.r_[np.full(cut, np.nan), fc]
        out["lower"] = np.r_[np.full(cut, np.nan), lo]
        out["upper"] = np.r_[np.full(cut, np.nan), hi]
        out["promo_effect"] = float(fit["beta"][0]) if use_x else np.nan
        return out[["day", "revenue", "promo", "holdout", "forecast", "lower", "upper", "promo_effect"]]

    return dense.withColumn("_k", F.lit(0)).groupBy("_k").applyInPandas(lambda p: model(p.drop(columns="_k")), schema)
