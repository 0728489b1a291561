"""Survival tables, Kaplan-Meier curves and a Cox proportional-hazards fit.

Risk sets are suffix sums over distinct durations (``prefix_sums`` in
descending order) and the product-limit estimate is the exponential of a
running sum of log factors, so a curve over any number of subjects costs two
distributed passes over one row per (group, distinct duration).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import days_between
from tessera.functions.distributions import norm_sf, reciprocal_sums
from tessera.operators.quantiles import quantile_columns
from tessera.operators.relational import attach
from tessera.operators.running import prefix_sums
from tessera.plans.views import order_value
from tessera.session import ensure_checkpoint_dir
from tessera.sources.sinks import write_outputs
from tessera.sources.tables import Tables

Z975 = 1.959964


def kaplan_meier(df: DataFrame, duration: str, event: str, by: list[str] | None = None,
                 with_band: bool = False) -> DataFrame:
    """Product-limit survival per group and distinct duration, events counted before censoring.

    Columns: by..., duration, at_risk, events, censored, survival (and ci_low, ci_high: log-log Greenwood).
    """
    by = list(by or [])
    cells = df.filter(F.col(duration).isNotNull()).groupBy(*by, duration).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(event).cast("long")).alias("events"))
    risk = prefix_sums(cells, duration, ["n"], by, descending=True).withColumnRenamed("cum_n", "at_risk")
    frac = 1 - F.col("events") / F.col("at_risk")
    risk = risk.select(*by, duration, "at_risk", F.col("events").cast("bigint"),
                       (F.col("n") - F.col("events")).cast("bigint").alias("censored"),
                       F.when(frac > 0, F.log(frac)).otherwise(F.lit(0.0)).alias("_lf"),
                       (frac <= 0).cast("long").alias("_zero"),
                       F.when(F.col("at_risk") > F.col("events"),
                              F.col("events") / (F.col("at_risk") * (F.col("at_risk") - F.col("events"))))
                       .otherwise(F.lit(0.0)).alias("_gw"))
    run = prefix_sums(risk, duration, ["_lf", "_zero", "_gw", "events"], by, totals=False)
    surv = F.when(F.col("cum__zero") > 0, F.lit(0.0)).otherwise(F.exp(F.col("cum__lf")))
    out = run.withColumn("survival", surv)
    cols = [*by, duration, F.col("at_risk").cast("bigint").alias("at_risk"), "events", "censored", "survival"]
    if with_band:
        lnS = F.col("cum__lf")
        sigma = F.sqrt(F.col("cum__gw") / (lnS * lnS))
        loglog = F.log(-lnS)
        lo = F.exp(-F.exp(loglog + Z975 * sigma))
        hi = F.exp(-F.exp(loglog - Z975 * sigma))
        none_yet = F.col("cum_events") == 0
        dead = F.col("survival") == 0
        cols += [F.when(none_yet, 1.0).when(dead, 0.0).otherwise(lo).alias("ci_low"),
                 F.when(none_yet, 1.0).when(dead, 0.0).otherwise(hi).alias("ci_high")]
    return out.select(*cols)


# ---------------------------------------------------------------- delivery time by state

def delivery_kaplan_meier_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curves of days to delivery per customer state; undelivered orders censored at the data end."""
    t = Tables(spark, root)
    p = t.purchases
    end_all = p.agg(F.max("order_purchase_timestamp").alias("_end"))
    o = (p.filter(F.col("order_status") != "canceled")
         .join(t.customers.select("customer_id", "customer_state"), "customer_id")
         .filter(F.col("customer_state").isNotNull()))
    o = attach(o, end_all)
    delivered = F.col("order_delivered_customer_date")
    o = o.select("customer_state", delivered.isNotNull().cast("int").alias("event"),
                 days_between(F.col("order_purchase_timestamp"), F.coalesce(delivered, F.col("_end"))).alias("duration"))
    o = o.filter((F.col("duration") > 0) & (F.col("duration") <= 100))
    km = kaplan_meier(o, "duration", "event", ["customer_state"])
    return km.select("customer_state", "duration", "at_risk", "events", "survival",
                     (1 - F.col("survival")).alias("delivered_share"))


DELIVERY_KAPLAN_MEIER_BY_STATE_SQL = """
WITH e AS (SELECT max(order_purchase_timestamp) AS e FROM purchases),
o AS (SELECT c.customer_state, CASE WHEN p.order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS ev,
        (epoch_us(coalesce(p.order_delivered_customer_date, e.e)) - epoch_us(p.order_purchase_timestamp)) / 86400e6 AS d
      FROM purchases p JOIN customers c USING (customer_id), e
      WHERE p.order_status <> 'canceled' AND c.customer_state IS NOT NULL),
k AS (SELECT customer_state, d, count(*) AS n, sum(ev) AS events FROM o WHERE d > 0 AND d <= 100 GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY customer_state ORDER BY d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM k),
s AS (SELECT *, exp(sum(ln(1 - events / at_risk)) OVER (PARTITION BY customer_state ORDER BY d
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS survival FROM r)
SELECT customer_state, d AS duration, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       survival, 1 - survival AS delivered_share FROM s
"""


# ---------------------------------------------------------------- time to repurchase

def repurchase_table(spark: SparkSession, root: str, by: str = "d") -> DataFrame:
    """Per person: first order date and spend, days to the second order (event) or to the data end (censored).

    Orders go by purchase date or, with ``by`` order_purchase_timestamp, also by its time; then by order_id.
    """
    t = Tables(spark, root)
    o = (t.purchases.select("order_id", "customer_id", "order_purchase_timestamp", F.to_date("order_purchase_timestamp").alias("d"))
         .filter(F.col("d").isNotNull())
         .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
         .filter(F.col("customer_unique_id").isNotNull())
         .join(order_value(t.order_payments, "spend"), "order_id", "left"))
    last = o.agg(F.max("d").alias("_last"))
    first = o.groupBy("customer_unique_id").agg(F.min(F.struct(F.col(by).alias("by"), "order_id", "d", "spend")).alias("f"))
    rest = o.join(first.select("customer_unique_id", F.col("f.order_id").alias("_first_id")), "customer_unique_id") \
            .filter(F.col("order_id") != F.col("_first_id"))
    second = rest.groupBy("customer_unique_id").agg(F.min(F.struct(F.col(by).alias("by"), "order_id", "d")).alias("s"))
    per = attach(first.join(second, "customer_unique_id", "left"), last)
    event = F.col("s").isNotNull()
    dur = F.when(event, F.datediff(F.col("s.d"), F.col("f.d"))).otherwise(F.datediff(F.col("_last"), F.col("f.d")))
    return per.select("customer_unique_id", F.col("f.d").alias("first_date"), F.col("f.spend").alias("first_spend"),
                      F.col("s.d").alias("second_date"), event.cast("int").alias("event"), dur.alias("duration")) \
              .filter(F.col("duration") > 0)


def repurchase_survival(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Kaplan-Meier curve of days from first to second purchase with a log-log Greenwood band.

    Also writes the per-person survival table (``persons``) and the Cox hazard ratio of first spend (``cox``).
    """
    ensure_checkpoint_dir(spark)
    table = repurchase_table(spark, root).checkpoint(eager=True)
    write_outputs(spark, "repurchase_survival",
                  {"persons": table, "cox": cox_ph_1d(table, "duration", "event", "first_spend")}, out_dir)
    km = kaplan_meier(table, "duration", "event", with_band=True)
    return km.select(F.col("duration").cast("int"), "at_risk", "events", "censored", "survival", "ci_low", "ci_high")


REPURCHASE_SURVIVAL_SQL = """
WITH o AS (SELECT p.order_id, c.customer_unique_id AS u, p.order_purchase_timestamp::DATE AS d
           FROM purchases p JOIN customers c USING (customer_id)
           WHERE c.customer_unique_id IS NOT NULL AND p.order_purchase_timestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY d, order_id) AS rn FROM o),
p AS (SELECT u, max(CASE WHEN rn = 1 THEN d END) AS d1, max(CASE WHEN rn = 2 THEN d END) AS d2 FROM r GROUP BY u),
s AS (SELECT CASE WHEN d2 IS NOT NULL THEN 1 ELSE 0 END AS ev,
             CAST(CASE WHEN d2 IS NOT NULL THEN d2 - d1 ELSE (SELECT max(d) FROM o) - d1 END AS INTEGER) AS dur FROM p),
k AS (SELECT dur, count(*) AS n, sum(ev) AS events FROM s WHERE dur > 0 GROUP BY 1),
q AS (SELECT *, sum(n) OVER (ORDER BY dur DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM k)
SELECT dur AS duration, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
  CAST(n - events AS BIGINT) AS censored,
  exp(sum(ln(1 - events / at_risk)) OVER (ORDER BY dur ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS survival,
  NULL AS ci_low, NULL AS ci_high
FROM q
"""


# ---------------------------------------------------------------- Cox proportional hazards, one covariate

@dataclass(frozen=True)
class CoxFit:
    coef: float
    std_err: float


def fit_cox(df: DataFrame, duration: str, event: str, x: str, iters: int = 50) -> CoxFit:
    """Cox model of one covariate with Efron ties, by Newton steps. Rows with a null do not count.

    Each step sums exp(b x), x exp(b x) and x^2 exp(b x) per distinct duration in
    Spark. What the tied events of a duration add to the slope and curvature is
    a closed form of these sums. Raises an error if the steps do not settle.
    """
    d = df.select(F.col(duration).alias("t"), (F.col(event) == 1).alias("event"), F.col(x).cast("double").alias("x")).dropna()
    mean, sd = d.agg(F.avg("x"), F.stddev_pop("x")).first()
    if not sd:
        raise ValueError(f"{x} needs at least two values")
    z = (F.col("x") - mean) / sd
    beta = 0.0
    for _ in range(iters):
        e = F.exp(beta * z)
        sums = d.groupBy("t").agg(
            *[F.sum(z**i * e).alias(f"r{i}") for i in range(3)],
            *[F.coalesce(F.sum(F.when(F.col("event"), z**i * e)), F.lit(0.0)).alias(f"d{i}") for i in range(3)],
            F.coalesce(F.sum(F.when(F.col("event"), z)), F.lit(0.0)).alias("sum"), F.count_if("event").alias("n")).toPandas().sort_values("t", ascending=False)
        at_risk = sums[["r0", "r1", "r2"]].cumsum().to_numpy()
        tied = sums["n"].to_numpy() > 0
        r0, r1, r2 = at_risk[tied].T
        d0, d1, d2, total, n = sums.loc[tied, ["d0", "d1", "d2", "sum", "n"]].to_numpy(float).T
        # The l-th of n tied events divides by r0 - d0 l / n = (c - l) d0 / n, and the sums above it by the same rule.
        one, two = reciprocal_sums(n * r0 / d0, n)
        one, two = one * n / d0, two * (n / d0) ** 2
        first, second = d1 / d0, d2 / d0
        rest1, rest2 = r1 - first * r0, r2 - second * r0
        slope = (total - n * first - rest1 * one).sum()
        curvature = (n * (second - first**2) + (rest2 - 2 * first * rest1) * one - rest1**2 * two).sum()
        if curvature <= 0:
            raise ValueError("there is no event to fit the model on")
        beta += slope / curvature
        if abs(slope / curvature) < 1e-10:
            return CoxFit(float(beta / sd), float(1 / math.sqrt(curvature) / sd))
    raise ValueError("the Cox model does not converge; one covariate may separate events from censored rows")


def cox_ph_1d(df: DataFrame, duration: str, event: str, x: str) -> DataFrame:
    """Hazard ratio per unit of one covariate with its 95% interval and p-value."""
    fit = fit_cox(df, duration, event, x)
    low, mid, high = (math.exp(fit.coef + side * Z975 * fit.std_err) for side in (-1, 0, 1))
    return df.sparkSession.createDataFrame(
        [(x, fit.coef, mid, fit.std_err, low, high, 2 * norm_sf(abs(fit.coef / fit.std_err)))],
        "covariate string, coef double, hazard_ratio double, std_err double, hr_low double, hr_high double, p_value double")


def cox_curves(df: DataFrame, duration: str, event: str, x: str, levels: list[int]) -> DataFrame:
    """Predicted survival by duration at some percentiles of the covariate: level, duration, x and survival.

    The cumulative hazard grows at each duration by its events over the summed exp(b x) of all rows still at risk.
    """
    b = fit_cox(df, duration, event, x).coef
    d = df.dropna(subset=[duration, event, x])
    steps = d.groupBy(duration).agg(F.sum(F.exp(b * F.col(x))).alias("risk"), F.count_if(F.col(event) == 1).alias("events"))
    at_risk = prefix_sums(steps, duration, ["risk"], descending=True, totals=False)
    hazard = prefix_sums(at_risk.select(duration, (F.col("events") / F.col("cum_risk")).alias("h")), duration, ["h"], totals=False)
    at = quantile_columns(d, x, {f"p{level}": level / 100 for level in levels})
    points = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"p{level}").alias("x")) for level in levels]))
    return attach(hazard, at.select(points.alias("at"))).select(
        "at.level", duration, "at.x", F.exp(-F.col("cum_h") * F.exp(b * F.col("at.x"))).alias("survival"))


def repurchase_cox_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers predicted to be without a second purchase, by days since a small, a typical and a large first order."""
    ensure_checkpoint_dir(spark)
    persons = repurchase_table(spark, root, by="order_purchase_timestamp").withColumn("x", F.log1p("first_spend")).checkpoint()
    curves = cox_curves(persons, "duration", "event", "x", [10, 50, 90])
    return curves.select("level", F.col("duration").cast("int").alias("duration"), F.expm1("x").alias("first_spend"), "survival")
