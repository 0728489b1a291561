"""Data profiling, outliers, transforms, robust means and distribution fits."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import distributions as dist
from tessera.functions.stat_udfs import norm_ppf_vec
from tessera.operators.quantiles import approx_quantiles, null_safe_join, quantile_columns, ranked_values
from tessera.operators.relational import attach
from tessera.plans.views import first_payment_type, order_dates, order_value
from tessera.sources.sinks import write_outputs
from tessera.sources.tables import Tables

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


# ---------------------------------------------------------------- payment value profile

def describe_with_box(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Row and null counts, moments, interpolated quartiles, 1.5 IQR whiskers and outlier count."""
    base = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count_if(F.col(value).isNull()).alias("n_null"),
                               F.avg(value).alias("mean"), F.var_samp(value).alias("var_samp"))
    qs = quantile_columns(df, value, QUARTILES, by).drop("n")
    fences = qs.select(*by, "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    box = (null_safe_join(df.filter(F.col(value).isNotNull()), fences, by)
           .groupBy(*by).agg(F.min(F.when(F.col(value) >= lo, F.col(value))).alias("whisker_low"),
                             F.max(F.when(F.col(value) <= hi, F.col(value))).alias("whisker_high"),
                             F.count_if((F.col(value) < lo) | (F.col(value) > hi)).alias("n_outliers")))
    return (null_safe_join(null_safe_join(base, fences, by, "left"), box, by, "left")
            .withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0)).cast("bigint")))


def payment_value_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Payment value profile per payment type and over all rows (payment_type null).

    Also writes the 50-bin equal-width histogram of payment_value (``histogram``).
    """
    write_outputs(spark, "payment_value_profile", {"histogram": payment_value_histogram(spark, root)}, out_dir)
    pay = Tables(spark, root).order_payments.select("payment_type", "payment_value")
    both = (pay.filter(F.col("payment_type").isNotNull()).withColumn("_all", F.lit(False))
            .unionByName(pay.withColumn("_all", F.lit(True)).withColumn("payment_type", F.lit(None).cast("string"))))
    out = describe_with_box(both, "payment_value", ["_all", "payment_type"])
    return out.select("payment_type", "n_rows", "n_null", "mean", "median", "var_samp", "q1", "q3", "iqr",
                      "whisker_low", "whisker_high", "n_outliers")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50, by: list[str] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each group's min and max (max in the last bin)."""
    by = list(by or [])
    v = df.filter(F.col(value).isNotNull())
    keyed = v if by else v.withColumn("_g", F.lit(0))
    keys = by or ["_g"]
    rng = keyed.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1))
    out = (keyed.join(F.broadcast(rng), keys).groupBy(*keys, "lo", "hi", b.alias("bin")).count()
           .select(*keys, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                   (F.col("lo") + F.col("bin") * width).alias("bin_high"), F.col("count").alias("n")))
    return out if by else out.drop("_g")


def payment_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return equal_width_histogram(Tables(spark, root).order_payments, "payment_value", 50)


PAYMENT_VALUE_PROFILE_SQL = """
WITH g AS (SELECT payment_type AS k, payment_value AS v FROM order_payments WHERE payment_type IS NOT NULL
           UNION ALL SELECT NULL, payment_value FROM order_payments),
s AS (SELECT k, count(*) AS n_rows, count(*) - count(v) AS n_null, avg(v) AS mean,
             quantile_cont(v, 0.5) AS median, var_samp(v) AS var_samp,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM g GROUP BY k)
SELECT s.k AS payment_type, n_rows, n_null, mean, median, var_samp, q1, q3, q3 - q1 AS iqr,
  (SELECT min(v) FROM g WHERE g.k IS NOT DISTINCT FROM s.k AND v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(v) FROM g WHERE g.k IS NOT DISTINCT FROM s.k AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM g WHERE g.k IS NOT DISTINCT FROM s.k
      AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))) AS n_outliers
FROM s
"""


# ---------------------------------------------------------------- outlier flags

def outlier_fences(long: DataFrame, value: str = "value", by: str = "column_name",
                   k_iqr: float = 1.5, z: float = 3.0, mad_t: float = 3.5) -> DataFrame:
    """Fences of the IQR, z-score and MAD rules per column: (by, method, lower, upper, ...)."""
    mom = long.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                               F.stddev_pop(value).alias("sd"))
    qs = quantile_columns(long, value, QUARTILES, [by]).drop("n")
    dev = long.join(qs.select(by, "median"), by).select(by, F.abs(F.col(value) - F.col("median")).alias("dev"))
    mad = quantile_columns(dev, "dev", {"mad": 0.5}, [by]).drop("n")
    f = mom.join(qs, by).join(mad, by)
    iqr = F.col("q3") - F.col("q1")
    rows = [
        F.struct(F.lit("iqr").alias("method"), (F.col("q1") - k_iqr * iqr).alias("lower"),
                 (F.col("q3") + k_iqr * iqr).alias("upper")),
        F.struct(F.lit("z").alias("method"), (F.col("mean") - z * F.col("sd")).alias("lower"),
                 (F.col("mean") + z * F.col("sd")).alias("upper")),
        F.struct(F.lit("mad").alias("method"), (F.col("median") - mad_t * F.col("mad") / 0.6745).alias("lower"),
                 (F.col("median") + mad_t * F.col("mad") / 0.6745).alias("upper")),
    ]
    return f.select(by, "n", "mean", "sd", "median", "mad", F.explode(F.array(*rows)).alias("r")) \
            .select(by, "n", "mean", "sd", "median", "mad", "r.*")


def _flag(v: F.Column, fence: Callable[[str], F.Column], z: float = 3.0, mad_t: float = 3.5) -> F.Column:
    """Whether a value is an outlier by the rule whose fields ``fence`` gives by name."""
    return (F.when(fence("method") == "iqr", (v < fence("lower")) | (v > fence("upper")))
            .when(fence("method") == "z", F.try_divide(F.abs(v - fence("mean")), fence("sd")) > z)
            .otherwise(F.when(fence("mad") == 0, F.lit(False))
                       .otherwise(F.abs(F.lit(0.6745) * (v - fence("median")) / fence("mad")) > mad_t)))


def _line_values(spark, root):
    items = Tables(spark, root).order_items.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    return items.select("order_id", "order_item_id", "price", "freight_value")


def line_outlier_flags(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outlier counts and fences for line price and freight by IQR, z-score and MAD rules.

    Also writes the per-line flags (``line_flags``).
    """
    write_outputs(spark, "line_outlier_flags", {"line_flags": line_outlier_row_flags(spark, root)}, out_dir)
    long = _line_values(spark, root).unpivot(["order_id", "order_item_id"], ["price", "freight_value"],
                                             "column_name", "value")
    fences = outlier_fences(long)
    flagged = long.join(F.broadcast(fences.select("column_name", "method", "lower", "upper", "mean", "sd",
                                                  "median", "mad")), "column_name")
    counts = flagged.groupBy("column_name", "method").agg(F.count_if(_flag(F.col("value"), F.col)).alias("n_flagged"))
    return (counts.join(fences.select("column_name", "method", "n", "lower", "upper"), ["column_name", "method"])
            .select("column_name", "method", "n_flagged", "n", (F.col("n_flagged") / F.col("n")).alias("share"),
                    "lower", "upper"))


def line_outlier_row_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per-line flags: one boolean per column and rule. Repeated lines each keep their row."""
    lines = _line_values(spark, root)
    columns = ["price", "freight_value"]
    fences = outlier_fences(lines.unpivot(["order_id", "order_item_id"], columns, "column_name", "value"))
    rules = ["iqr", "z", "mad"]
    named = fences.agg(*[F.first(F.when((F.col("column_name") == c) & (F.col("method") == m), F.struct(*fences.columns)),
                                 ignorenulls=True).alias(f"{c}_{m}_fence") for c in columns for m in rules])
    flags = [_flag(F.col(c), F.col(f"{c}_{m}_fence").getField).alias(f"{c}_{m}") for c in columns for m in rules]
    return attach(lines, named).select("order_id", "order_item_id", *flags)


LINE_OUTLIER_FLAGS_SQL = """
WITH l AS (SELECT 'price' AS column_name, price AS v FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL
           UNION ALL SELECT 'freight_value', freight_value FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL),
s AS (SELECT column_name, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS sd, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1),
m AS (SELECT l.column_name, quantile_cont(abs(v - med), 0.5) AS mad FROM l JOIN s USING (column_name) GROUP BY 1),
f AS (SELECT s.*, m.mad FROM s JOIN m USING (column_name)),
r AS (
  SELECT column_name, 'iqr' AS method, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n FROM f
  UNION ALL SELECT column_name, 'z', mean - 3 * sd, mean + 3 * sd, n FROM f
  UNION ALL SELECT column_name, 'mad', med - 3.5 * mad / 0.6745, med + 3.5 * mad / 0.6745, n FROM f)
SELECT column_name, method, n_flagged, n, n_flagged / n AS share, lower, upper FROM (
SELECT r.column_name, r.method,
  (SELECT count(*) FROM l JOIN f USING (column_name) WHERE l.column_name = r.column_name AND
     CASE r.method WHEN 'iqr' THEN v < r.lower OR v > r.upper
                   WHEN 'z' THEN abs(v - f.mean) / f.sd > 3
                   ELSE CASE WHEN f.mad = 0 THEN false ELSE abs(0.6745 * (v - f.med) / f.mad) > 3.5 END END) AS n_flagged,
  r.n, r.lower, r.upper
FROM r)
"""


# ---------------------------------------------------------------- Box-Cox, log1p, robust scaling

def _boxcox_grid_loglik(df: DataFrame, x: str, lambdas: list[float]) -> DataFrame:
    """Profile log-likelihood of each lambda in one pass over the data."""
    lx = F.log(F.col(x))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(lx).alias("sum_log")]
    for i, lam in enumerate(lambdas):
        y = lx if abs(lam) < 1e-12 else (F.pow(F.col(x), F.lit(lam)) - 1) / lam
        aggs.append(F.var_pop(y).alias(f"v{i}"))
    return df.agg(*aggs)


def boxcox_lambda(df: DataFrame, x: str, lo: float = -5.0, hi: float = 5.0, tol: float = 5e-5) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda by successively finer grids (one aggregate pass each).

    Returns a one-row DataFrame with column ``lambda``.
    """
    spark = df.sparkSession
    pos = df.filter(F.col(x) > 0).select(x).cache()
    grid_n = 41
    best = None
    a, b = lo, hi
    while True:
        lambdas = list(np.linspace(a, b, grid_n))
        row = _boxcox_grid_loglik(pos, x, lambdas).first()
        n, sl = row["n"], row["sum_log"]
        ll = [(-n / 2.0 * math.log(row[f"v{i}"]) + (lam - 1) * sl) if row[f"v{i}"] and row[f"v{i}"] > 0
              else -math.inf for i, lam in enumerate(lambdas)]
        j = int(np.argmax(ll))
        best = lambdas[j]
        step = (b - a) / (grid_n - 1)
        if step < tol:
            break
        a, b = max(lo, best - step), min(hi, best + step)
    pos.unpersist()
    return spark.createDataFrame([(float(best),)], "lambda double")


def price_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Box-Cox (maximum-likelihood lambda), log1p and median/IQR scaling of positive line prices."""
    lines = Tables(spark, root).order_items.filter(F.col("price") > 0).select("order_id", "order_item_id", "price")
    lam = boxcox_lambda(lines, "price")
    qs = quantile_columns(lines, "price", QUARTILES).drop("n")
    lam_c = F.col("lambda")
    boxcox = F.when(F.abs(lam_c) < 1e-12, F.log("price")).otherwise((F.pow(F.col("price"), lam_c) - 1) / lam_c)
    return (attach(lines, attach(lam, qs))
            .select("order_id", "order_item_id", "price", boxcox.alias("boxcox"), F.log1p("price").alias("log1p"),
                    ((F.col("price") - F.col("median")) / (F.col("q3") - F.col("q1"))).alias("robust"), "lambda"))


# ---------------------------------------------------------------- robust means

def robust_means(df: DataFrame, value: str, cut: float = 0.05) -> DataFrame:
    """n, mean, median, trimmed and winsorized means (floor(cut n) per tail), geometric mean, skewness."""
    ranked = ranked_values(df, value).withColumn("_g", F.lit(0))
    g = F.floor(F.col("n") * cut).cast("long")
    lo_r, hi_r = g, F.col("n") - g
    overlap = F.greatest(F.lit(0), F.least(F.col("start") + F.col("cnt"), hi_r) - F.greatest(F.col("start"), lo_r))
    at_lo = (F.col("start") <= g) & (g < F.col("start") + F.col("cnt"))
    at_hi = (F.col("start") <= hi_r - 1) & (hi_r - 1 < F.col("start") + F.col("cnt"))
    trim = ranked.groupBy("_g").agg(
        F.first("n").alias("n"), F.first(g).alias("g"),
        F.sum(F.col(value) * overlap).alias("kept_sum"),
        F.max(F.when(at_lo, F.col(value))).alias("v_lo"), F.max(F.when(at_hi, F.col(value))).alias("v_hi"))
    mom = df.filter(F.col(value).isNotNull()).agg(
        F.avg(value).alias("mean"), F.exp(F.avg(F.log(value))).alias("geometric_mean"),
        F.skewness(value).alias("skewness")).withColumn("_g", F.lit(0))
    med = quantile_columns(df, value, {"median": 0.5}).drop("n").withColumn("_g", F.lit(0))
    return (trim.join(mom, "_g").join(med, "_g")
            .select("n", "mean", "median",
                    (F.col("kept_sum") / (F.col("n") - 2 * F.col("g"))).alias("trimmed_mean"),
                    ((F.col("kept_sum") + F.col("g") * (F.col("v_lo") + F.col("v_hi"))) / F.col("n"))
                    .alias("winsorized_mean"),
                    "geometric_mean", "skewness"))


def customer_spend_robust_means(spark: SparkSession, root: str) -> DataFrame:
    """Robust central tendency of spend per person (customer_unique_id)."""
    t = Tables(spark, root)
    spend = (t.order_payments.select("order_id", "payment_value")
             .join(t.purchases.select("order_id", "customer_id"), "order_id")
             .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
             .groupBy("customer_unique_id").agg(F.sum("payment_value").alias("spend"))
             .filter(F.col("spend") > 0))
    return robust_means(spend, "spend")


CUSTOMER_SPEND_ROBUST_MEANS_SQL = """
WITH s AS (SELECT c.customer_unique_id, sum(payment_value) AS v FROM order_payments
           JOIN purchases USING (order_id) JOIN customers c USING (customer_id) GROUP BY 1 HAVING sum(payment_value) > 0),
r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM s),
g AS (SELECT CAST(floor(0.05 * count(*)) AS BIGINT) AS g FROM s),
lim AS (SELECT (SELECT v FROM r, g WHERE i = g.g) AS v_lo, (SELECT v FROM r, g WHERE i = r.n - g.g - 1) AS v_hi),
mo AS (SELECT avg(v) AS m, avg(power(v - (SELECT avg(v) FROM s), 2)) AS m2,
              avg(power(v - (SELECT avg(v) FROM s), 3)) AS m3 FROM s)
SELECT count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
  (SELECT avg(v) FROM r, g WHERE i >= g.g AND i < r.n - g.g) AS trimmed_mean,
  (SELECT avg(CASE WHEN i < g.g THEN lim.v_lo WHEN i >= r.n - g.g THEN lim.v_hi ELSE v END) FROM r, g, lim) AS winsorized_mean,
  exp(avg(ln(v))) AS geometric_mean,
  (SELECT m3 / power(m2, 1.5) FROM mo) AS skewness
FROM s
"""


# ---------------------------------------------------------------- skew and density per payment type

def skew_profile(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Per group: n, mean, median, population skewness, share at or below the mean, MAE around mean and median."""
    mom = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                              F.skewness(value).alias("skewness"))
    med = quantile_columns(df, value, {"median": 0.5}, by).drop("n")
    centres = mom.join(med, by)
    err = (df.join(F.broadcast(centres.select(*by, "mean", "median")), by)
           .groupBy(*by).agg(F.avg((F.col(value) <= F.col("mean")).cast("double")).alias("share_below_mean"),
                             F.avg(F.abs(F.col(value) - F.col("mean"))).alias("mae_mean"),
                             F.avg(F.abs(F.col(value) - F.col("median"))).alias("mae_median")))
    return centres.join(err, by)


def _typed_order_values(spark, root):
    pay = Tables(spark, root).order_payments
    return (order_value(pay, "value").join(first_payment_type(pay), "order_id")
            .filter(F.col("value").isNotNull()))


def order_value_skew_kde(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Skewness and the mean-versus-median comparison of order value per first payment type.

    Also writes the Gaussian density curve per payment type (``density``).
    """
    write_outputs(spark, "order_value_skew_kde", {"density": order_value_density(spark, root)}, out_dir)
    v = _typed_order_values(spark, root)
    return skew_profile(v, "value", ["payment_type"]).select(
        "payment_type", "n", "mean", "median", "skewness", "share_below_mean", "mae_mean", "mae_median")


def gaussian_kde(df: DataFrame, value: str, by: list[str], points: int = 1000) -> DataFrame:
    """Gaussian density on ``points`` equally spaced points from min to max, bandwidth sd n^(-1/5).

    Values are collapsed to (group, value, count) first; each task adds its
    share of the density on the grid with numpy and the partial curves are summed.
    """
    params = df.groupBy(*by).agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"),
                                 F.stddev_samp(value).alias("sd")) \
               .withColumn("bw", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    joined = counts.join(F.broadcast(params), by).select(*by, F.col(value).alias("x"), "cnt", "n", "lo", "hi", "bw")
    key_fields = ", ".join(f"{k} string" for k in by)

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for keys, grp in pdf.groupby(by, dropna=False):
                keys = keys if isinstance(keys, tuple) else (keys,)
                lo, hi, bw, n = grp["lo"].iloc[0], grp["hi"].iloc[0], grp["bw"].iloc[0], grp["n"].iloc[0]
                grid = np.linspace(lo, hi, points)
                if not bw or not np.isfinite(bw) or bw <= 0:
                    continue
                dens = np.zeros(points)
                xs, ws = grp["x"].to_numpy(float), grp["cnt"].to_numpy(float)
                for s in range(0, len(xs), 2048):
                    z = (grid[:, None] - xs[None, s:s + 2048]) / bw
                    dens += (np.exp(-0.5 * z * z) * ws[None, s:s + 2048]).sum(axis=1)
                dens /= (n * bw * math.sqrt(2 * math.pi))
                out = {k: [v] * points for k, v in zip(by, keys)}
                out.update({"point": np.arange(points, dtype="int32"), "x": grid, "density": dens})
                yield pd.DataFrame(out)

    parts = joined.mapInPandas(partial, f"{key_fields}, point int, x double, density double")
    return parts.groupBy(*by, "point").agg(F.first("x").alias("x"), F.sum("density").alias("density"))


def order_value_density(spark: SparkSession, root: str) -> DataFrame:
    return gaussian_kde(_typed_order_values(spark, root), "value", ["payment_type"])


ORDER_VALUE_SKEW_KDE_SQL = """
WITH v AS (SELECT order_id, sum(payment_value) AS value FROM order_payments GROUP BY order_id),
t AS (SELECT order_id, arg_min(payment_type, (payment_sequential, payment_type)) AS payment_type
      FROM order_payments GROUP BY order_id),
x AS (SELECT payment_type, value FROM v JOIN t USING (order_id) WHERE value IS NOT NULL),
c AS (SELECT payment_type, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             avg(power(value - (SELECT avg(value) FROM x x2 WHERE x2.payment_type = x.payment_type), 2)) AS m2,
             avg(power(value - (SELECT avg(value) FROM x x2 WHERE x2.payment_type = x.payment_type), 3)) AS m3
      FROM x GROUP BY payment_type)
SELECT c.payment_type, n, mean, median, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
  avg(CASE WHEN value <= mean THEN 1.0 ELSE 0.0 END) AS share_below_mean,
  avg(abs(value - mean)) AS mae_mean, avg(abs(value - median)) AS mae_median
FROM x JOIN c USING (payment_type) GROUP BY c.payment_type, n, mean, median, m2, m3
"""


# ---------------------------------------------------------------- delivery time distributions

def _delivery_days(spark, root):
    d = order_dates(Tables(spark, root).purchases)
    return d.filter((F.col("delivery_days") > 0) & (F.col("delivery_days") <= 60)).select("order_id", "delivery_days")


def fit_distributions(df: DataFrame, x: str) -> DataFrame:
    """Maximum-likelihood normal, lognormal and gamma (location 0) fits with AIC and p50/p90/p95."""
    lx = F.log(F.col(x))
    mom = df.filter(F.col(x) > 0).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"),
                                      F.stddev_pop(x).alias("sd"), F.sum(x).alias("sum_x"),
                                      F.avg(lx).alias("mean_log"), F.stddev_pop(lx).alias("sd_log"),
                                      F.sum(lx).alias("sum_log"))
    schema = ("family string, param1 double, param2 double, log_likelihood double, aic double, "
              "p50 double, p90 double, p95 double, n bigint")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n = int(r["n"])
        if n == 0:
            return pd.DataFrame(columns=schema_cols)
        mean, sd, ml, sl, sum_log, sum_x = (float(r[c]) for c in ("mean", "sd", "mean_log", "sd_log",
                                                                   "sum_log", "sum_x"))
        rows = []
        z = [dist.norm_ppf(p) for p in (0.5, 0.9, 0.95)]
        ll_n = -n / 2 * math.log(2 * math.pi * sd * sd) - n / 2
        rows.append(("normal", mean, sd, ll_n, [mean + sd * q for q in z]))
        ll_ln = -sum_log - n * math.log(sl) - n / 2 * math.log(2 * math.pi) - n / 2
        rows.append(("lognormal", ml, sl, ll_ln, [math.exp(ml + sl * q) for q in z]))
        s = math.log(mean) - ml
        k = (3 - s + math.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
        for _ in range(100):
            step = (math.log(k) - dist.digamma(k) - s) / (1 / k - dist.trigamma(k))
            k -= step
            if abs(step) < 1e-14 * k:
                break
        theta = mean / k
        ll_g = (k - 1) * sum_log - sum_x / theta - n * k * math.log(theta) - n * math.lgamma(k)
        rows.append(("gamma", k, theta, ll_g, [dist.gamma_ppf(p, k, theta) for p in (0.5, 0.9, 0.95)]))
        return pd.DataFrame([{"family": f, "param1": a, "param2": b, "log_likelihood": ll, "aic": 4 - 2 * ll,
                              "p50": q[0], "p90": q[1], "p95": q[2], "n": n} for f, a, b, ll, q in rows])

    schema_cols = [c.split()[0] for c in schema.split(", ")]
    return mom.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(fit, schema)


def delivery_time_distribution_fit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Normal, lognormal and gamma fits to delivery days in (0, 60]; also writes the lognormal QQ table (``qq``)."""
    fits = fit_distributions(_delivery_days(spark, root), "delivery_days")
    write_outputs(spark, "delivery_time_distribution_fit", {"qq": _qq_table(spark, root, fits)}, out_dir)
    return fits


def delivery_time_qq(spark: SparkSession, root: str) -> DataFrame:
    """Ordered delivery days against fitted lognormal quantiles at (i - 0.5) / n."""
    return _qq_table(spark, root, fit_distributions(_delivery_days(spark, root), "delivery_days"))


def _qq_table(spark, root, fits: DataFrame) -> DataFrame:
    d = _delivery_days(spark, root)
    fit = fits.filter(F.col("family") == "lognormal").select("param1", "param2")
    ranked = ranked_values(d, "delivery_days")
    rows = ranked.select("delivery_days", "n", F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("cnt")))
                         .alias("i"))
    return (attach(rows, fit)
            .withColumn("theoretical", F.exp(F.col("param1") + F.col("param2") *
                                             norm_ppf_vec((F.col("i") - 0.5) / F.col("n"))))
            .select("i", F.col("delivery_days").alias("observed"), "theoretical"))


# ---------------------------------------------------------------- simple imputation

DIM_COLS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def impute_simple(df: DataFrame, numeric: list[str], categorical: str) -> DataFrame:
    """Nulls of numeric columns become the column median, of the category the most frequent value."""
    long = df.select(*[F.col(c).alias(c) for c in numeric]).unpivot([], numeric, "column", "value")
    med = quantile_columns(long, "value", {"median": 0.5}, ["column"])
    med_row = med.groupBy().pivot("column", numeric).agg(F.first("median"))
    mode = (df.filter(F.col(categorical).isNotNull()).groupBy(categorical).count()
            .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(categorical).alias("v"))).alias("m"))
            .select(F.col("m.v").alias("_mode")))
    fills = attach(med_row, mode) if numeric else mode
    for c in numeric:
        fills = fills.withColumnRenamed(c, f"_fill_{c}") if c in fills.columns else \
            fills.withColumn(f"_fill_{c}", F.lit(None).cast("double"))
    joined = attach(df, fills)
    filled = [F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) for c in numeric]
    count = sum(((F.col(c).isNull() & F.col(f"_fill_{c}").isNotNull()).cast("int") for c in numeric),
                (F.col(categorical).isNull() & F.col("_mode").isNotNull()).cast("int"))
    others = [c for c in df.columns if c not in numeric and c != categorical]
    return joined.select(*others, F.coalesce(F.col(categorical), F.col("_mode")).alias(categorical), *filled,
                         count.alias("imputed_count"))


def product_dims_impute_simple(spark: SparkSession, root: str) -> DataFrame:
    """Median fill of product weight and dimensions, most-frequent fill of the category."""
    p = Tables(spark, root).products.select("product_id", "product_category_name", *DIM_COLS)
    return impute_simple(p, DIM_COLS, "product_category_name").select(
        "product_id", "product_category_name", *DIM_COLS, "imputed_count")


PRODUCT_DIMS_IMPUTE_SIMPLE_SQL = """
WITH m AS (SELECT quantile_cont(product_weight_g, 0.5) AS w, quantile_cont(product_length_cm, 0.5) AS l,
                  quantile_cont(product_height_cm, 0.5) AS h, quantile_cont(product_width_cm, 0.5) AS d FROM products),
c AS (SELECT product_category_name AS mode FROM products WHERE product_category_name IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, product_category_name LIMIT 1)
SELECT product_id, coalesce(product_category_name, (SELECT mode FROM c)) AS product_category_name,
  coalesce(product_weight_g, m.w) AS product_weight_g, coalesce(product_length_cm, m.l) AS product_length_cm,
  coalesce(product_height_cm, m.h) AS product_height_cm, coalesce(product_width_cm, m.d) AS product_width_cm,
  CAST((product_weight_g IS NULL AND m.w IS NOT NULL)::INT + (product_length_cm IS NULL AND m.l IS NOT NULL)::INT
     + (product_height_cm IS NULL AND m.h IS NOT NULL)::INT + (product_width_cm IS NULL AND m.d IS NOT NULL)::INT
     + (product_category_name IS NULL AND (SELECT mode FROM c) IS NOT NULL)::INT AS INTEGER) AS imputed_count
FROM products, m
"""


# ---------------------------------------------------------------- approximate percentiles per state

def state_order_value_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Percentiles 1..99 of order value per customer state from a fixed-size quantile sketch.

    The sketch's rank error is about n / accuracy, well inside 0.001 n, and its
    memory per state does not grow with the number of orders.
    """
    t = Tables(spark, root)
    v = (order_value(t.order_payments, "value")
         .join(t.purchases.select("order_id", "customer_id"), "order_id")
         .join(t.customers.select("customer_id", "customer_state"), "customer_id")
         .filter(F.col("value").isNotNull() & F.col("customer_state").isNotNull()))
    q = approx_quantiles(v, "value", [p / 100 for p in range(1, 100)], ["customer_state"], accuracy)
    return q.select("customer_state", F.round(F.col("p") * 100).cast("int").alias("p"), "n",
                    F.col("q").alias("value"))
