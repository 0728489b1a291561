"""Splits, exact samples, hash-assigned experiments and seasonal-naive scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import stat_udfs as su
from tessera.functions.columns import md5_int
from tessera.operators.relational import first_per_key, sample_n
from tessera.operators.running import prefix_sums
from tessera.operators.timeseries import dense_calendar, week_starting_monday
from tessera.plans.views import order_dates
from tessera.sources.tables import Tables


# ---------------------------------------------------------------- exact sample

def order_sample_exact(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly n distinct orders with the smallest md5(seed|order_id) prefix, ties by order_id."""
    p = Tables(spark, root).purchases.filter(F.col("order_id").isNotNull())
    one = first_per_key(p, ["order_id"], ["order_purchase_timestamp"], ["order_purchase_timestamp"])
    return sample_n(one, "order_id", n, seed, ["order_purchase_timestamp"])


ORDER_SAMPLE_EXACT_SQL = """
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS order_purchase_timestamp FROM purchases
           WHERE order_id IS NOT NULL GROUP BY 1),
h AS (SELECT order_id, order_purchase_timestamp,
             CAST(('0x' || substr(md5('42|' || order_id), 1, 8))::UBIGINT AS BIGINT) AS h FROM o)
SELECT * FROM h ORDER BY h, order_id LIMIT 3000
"""


# ---------------------------------------------------------------- holdout splits

def _global_rank(df: DataFrame, order_cols: list[str], by: list[str] | None = None) -> DataFrame:
    """0-based rank of each row in (order_cols) order within ``by`` groups; order_cols must be unique."""
    keyed = df.withColumn("_o", F.struct(*order_cols)).withColumn("_one", F.lit(1))
    r = prefix_sums(keyed, "_o", ["_one"], by, inclusive=False)
    return r.withColumnRenamed("cum__one", "rank").withColumnRenamed("tot__one", "n_group").drop("_o", "_one")


def late_holdout_splits(spark: SparkSession, root: str, test_share: float = 0.1, folds: int = 4) -> DataFrame:
    """Random and stratified 10% holdouts by md5 rank, and expanding chronological folds."""
    d = order_dates(Tables(spark, root).purchases).filter(
        F.col("purchase_ts").isNotNull() & F.col("delivered_ts").isNotNull() & F.col("estimated_ts").isNotNull())
    d = d.select("order_id", "purchase_ts", "is_late", md5_int("order_id").alias("h"))
    r = _global_rank(d, ["h", "order_id"]).withColumnRenamed("rank", "r_rand").withColumnRenamed("n_group", "n")
    r = _global_rank(r, ["h", "order_id"], ["is_late"]).withColumnRenamed("rank", "r_strat") \
        .withColumnRenamed("n_group", "n_label")
    r = _global_rank(r, ["purchase_ts", "order_id"]).withColumnRenamed("rank", "r_time").drop("n_group")
    b = F.floor(F.col("n") / (folds + 1))
    tags = [F.struct(F.lit("random").alias("scheme"),
                     F.when(F.col("r_rand") < F.ceil(test_share * F.col("n")), "test").otherwise("train").alias("part")),
            F.struct(F.lit("stratified").alias("scheme"),
                     F.when(F.col("r_strat") < F.ceil(test_share * F.col("n_label")), "test")
                     .otherwise("train").alias("part"))]
    for i in range(1, folds + 1):
        part = (F.when(F.col("r_time") < i * b, "train")
                .when(F.col("r_time") < (i + 1) * b, "test"))
        tags.append(F.struct(F.lit(f"fold_{i}").alias("scheme"), part.alias("part")))
    long = r.select("purchase_ts", "is_late", F.explode(F.array(*tags)).alias("t")) \
            .filter(F.col("t.part").isNotNull())
    return long.groupBy(F.col("t.scheme").alias("scheme"), F.col("t.part").alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_late").alias("late_rate"),
        F.min("purchase_ts").alias("first_ts"), F.max("purchase_ts").alias("last_ts"))


LATE_HOLDOUT_SPLITS_SQL = """
WITH d AS (SELECT order_id, order_purchase_timestamp AS ts,
             CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late,
             CAST(('0x' || substr(md5(order_id), 1, 8))::UBIGINT AS BIGINT) AS h
           FROM purchases WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY h, order_id) - 1 AS rr,
             row_number() OVER (PARTITION BY late ORDER BY h, order_id) - 1 AS rs,
             row_number() OVER (ORDER BY ts, order_id) - 1 AS rt,
             count(*) OVER () AS n, count(*) OVER (PARTITION BY late) AS nl FROM d),
t AS (
  SELECT 'random' AS scheme, CASE WHEN rr < ceil(0.1 * n) THEN 'test' ELSE 'train' END AS part, ts, late FROM r
  UNION ALL SELECT 'stratified', CASE WHEN rs < ceil(0.1 * nl) THEN 'test' ELSE 'train' END, ts, late FROM r
  UNION ALL SELECT 'fold_' || i, CASE WHEN rt < i * floor(n / 5) THEN 'train' WHEN rt < (i + 1) * floor(n / 5) THEN 'test' END, ts, late
  FROM r, range(1, 5) f(i))
SELECT scheme, part, count(*) AS n, avg(late) AS late_rate, min(ts) AS first_ts, max(ts) AS last_ts
FROM t WHERE part IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- sequential A/B monitor

def assign_arm(order_id) -> F.Column:
    """Arm 'B' when the md5 prefix of the key is odd, else 'A'."""
    return F.when(md5_int(order_id) % 2 == 1, "B").otherwise("A")


def order_conversions(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per order: purchase day, hash arm and whether any payment was by credit card."""
    conv = payments.groupBy("order_id").agg(F.max((F.col("payment_type") == "credit_card").cast("int")).alias("conv"))
    p = first_per_key(purchases.filter(F.col("order_purchase_timestamp").isNotNull()), ["order_id"],
                      ["order_purchase_timestamp"], ["order_purchase_timestamp"])
    return (p.join(conv, "order_id", "left")
            .select("order_id", F.to_date("order_purchase_timestamp").alias("day"), assign_arm("order_id").alias("arm"),
                    F.coalesce("conv", F.lit(0)).alias("conv")))


def sequential_z(daily: DataFrame) -> DataFrame:
    """Cumulative two-arm counts per day with a pooled z-test (B minus A) and the first day p < 0.05."""
    w = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    c = daily.select("day", *[F.sum(c).over(w).cast("bigint").alias(c) for c in ("n_a", "conv_a", "n_b", "conv_b")])
    ra, rb = F.col("conv_a") / F.col("n_a"), F.col("conv_b") / F.col("n_b")
    pp = (F.col("conv_a") + F.col("conv_b")) / (F.col("n_a") + F.col("n_b"))
    se = F.sqrt(pp * (1 - pp) * (1 / F.col("n_a") + 1 / F.col("n_b")))
    c = c.select("*", F.try_divide(F.col("conv_a"), F.col("n_a")).alias("rate_a"),
                 F.try_divide(F.col("conv_b"), F.col("n_b")).alias("rate_b"),
                 F.when((F.col("n_a") > 0) & (F.col("n_b") > 0) & (se > 0), (rb - ra) / se).alias("z"))
    c = c.withColumn("p_value", su.norm_sf_two_sided(F.col("z")))
    first = F.min(F.when(F.col("p_value") < 0.05, F.col("day"))).over(Window.partitionBy(F.lit(0)))
    return c.withColumn("first_signif_day", first)


def daily_arm_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("day").agg(
        F.count_if(F.col("arm") == "A").alias("n_a"), F.sum(F.when(F.col("arm") == "A", F.col("conv"))).alias("conv_a"),
        F.count_if(F.col("arm") == "B").alias("n_b"), F.sum(F.when(F.col("arm") == "B", F.col("conv"))).alias("conv_b")) \
        .fillna({"conv_a": 0, "conv_b": 0})


def sequential_ab_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Daily cumulative conversion of two hash-assigned arms with an uncorrected z-test each day."""
    t = Tables(spark, root)
    return sequential_z(daily_arm_counts(order_conversions(t.order_payments, t.purchases)))


SEQUENTIAL_AB_MONITOR_SQL = """
WITH p AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
c AS (SELECT order_id, max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END) AS conv FROM order_payments GROUP BY 1),
o AS (SELECT p.ts::DATE AS day,
        CASE WHEN CAST(('0x' || substr(md5(p.order_id), 1, 8))::UBIGINT AS BIGINT) % 2 = 1 THEN 'B' ELSE 'A' END AS arm,
        coalesce(c.conv, 0) AS conv FROM p LEFT JOIN c USING (order_id)),
d AS (SELECT day, sum(CASE WHEN arm = 'A' THEN 1 ELSE 0 END) AS na, sum(CASE WHEN arm = 'A' THEN conv ELSE 0 END) AS ca,
             sum(CASE WHEN arm = 'B' THEN 1 ELSE 0 END) AS nb, sum(CASE WHEN arm = 'B' THEN conv ELSE 0 END) AS cb FROM o GROUP BY 1),
s AS (SELECT day, CAST(sum(na) OVER w AS BIGINT) AS n_a, CAST(sum(ca) OVER w AS BIGINT) AS conv_a,
             CAST(sum(nb) OVER w AS BIGINT) AS n_b, CAST(sum(cb) OVER w AS BIGINT) AS conv_b FROM d
      WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
z AS (SELECT *, conv_a / n_a AS rate_a, conv_b / n_b AS rate_b,
             (conv_b / n_b - conv_a / n_a) / sqrt(((conv_a + conv_b) / (n_a + n_b)) * (1 - (conv_a + conv_b) / (n_a + n_b))
               * (1.0 / n_a + 1.0 / n_b)) AS z FROM s)
SELECT day, n_a, conv_a, n_b, conv_b, rate_a, rate_b, z FROM z
"""


# ---------------------------------------------------------------- seasonal-naive forecast errors

def forecast_errors(df: DataFrame, actual: str, forecast: str, by: list[str]) -> DataFrame:
    """MAE, RMSE, MAPE (over actual > 0) and sMAPE (0-200, over a positive denominator) per group."""
    a, f = F.col(actual), F.col(forecast)
    den = F.abs(a) + F.abs(f)
    return df.groupBy(*by).agg(
        F.avg(F.abs(a - f)).alias("mae"), F.sqrt(F.avg(F.pow(a - f, 2))).alias("rmse"),
        F.avg(F.when(a > 0, 100 * F.abs(a - f) / a)).alias("mape"),
        F.avg(F.when(den > 0, 200 * F.abs(a - f) / den)).alias("smape"),
        F.count(F.lit(1)).alias("n_weeks"))


def weekly_state_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    o = t.purchases.select("customer_id", "order_purchase_timestamp").join(
        t.customers.select("customer_id", "customer_state"), "customer_id").filter(F.col("customer_state").isNotNull())
    weekly = o.groupBy("customer_state", week_starting_monday(F.col("order_purchase_timestamp")).alias("week")) \
              .agg(F.count(F.lit(1)).alias("orders"))
    return dense_calendar(weekly, "week", "week", ["customer_state"], fill={"orders": 0})


def seasonal_naive_weekly(spark: SparkSession, root: str, season: int = 52) -> DataFrame:
    """Per state and week: actual orders and the stand-in forecast, the count ``season`` weeks earlier."""
    s = weekly_state_orders(spark, root)
    w = Window.partitionBy("customer_state").orderBy("week")
    return s.withColumn("forecast", F.lag("orders", season).over(w)).filter(F.col("forecast").isNotNull())


def order_forecast_weekly_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error of the seasonal-naive order forecast in each week and state, to see which weeks drive the totals."""
    off = F.abs(F.col("orders") - F.col("forecast"))
    both = F.col("orders") + F.col("forecast")
    return seasonal_naive_weekly(spark, root).select(
        "customer_state", "week", "orders", "forecast", off.alias("abs_error"), (off * off).alias("squared_error"),
        F.when(F.col("orders") > 0, 100 * off / F.col("orders")).alias("ape"), F.when(both > 0, 200 * off / both).alias("sape"))


ORDER_FORECAST_WEEKLY_ERRORS_SQL = """
WITH o AS (SELECT customer_state, date_trunc('week', order_purchase_timestamp)::DATE AS week, count(*) AS n
           FROM purchases JOIN customers USING (customer_id) GROUP BY ALL),
s AS (SELECT customer_state, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM o GROUP BY 1),
d AS (SELECT customer_state, week, coalesce(n, 0) AS n FROM s LEFT JOIN o USING (customer_state, week))
SELECT a.customer_state, a.week, a.n AS orders, b.n AS forecast, abs(a.n - b.n) AS abs_error, (a.n - b.n) ** 2 AS squared_error,
  CASE WHEN a.n > 0 THEN 100 * abs(a.n - b.n) / a.n END AS ape,
  CASE WHEN a.n + b.n > 0 THEN 200 * abs(a.n - b.n) / (a.n + b.n) END AS sape
FROM d a JOIN d b ON a.customer_state = b.customer_state AND b.week = a.week - 364
"""


def order_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, MAPE and sMAPE of a 52-week seasonal-naive forecast of weekly orders per state."""
    return forecast_errors(seasonal_naive_weekly(spark, root), "orders", "forecast", ["customer_state"])


ORDER_FORECAST_ERRORS_SQL = """
WITH o AS (SELECT c.customer_state, date_trunc('week', p.order_purchase_timestamp)::DATE AS week, count(*) AS n
           FROM purchases p JOIN customers c USING (customer_id) WHERE c.customer_state IS NOT NULL GROUP BY 1, 2),
b AS (SELECT customer_state, min(week) AS lo, max(week) AS hi FROM o GROUP BY 1),
cal AS (SELECT customer_state, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
s AS (SELECT cal.customer_state, cal.week, coalesce(o.n, 0) AS a FROM cal LEFT JOIN o USING (customer_state, week)),
f AS (SELECT *, lag(a, 52) OVER (PARTITION BY customer_state ORDER BY week) AS f FROM s)
SELECT customer_state, avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
  avg(CASE WHEN a > 0 THEN 100.0 * abs(a - f) / a END) AS mape,
  avg(CASE WHEN abs(a) + abs(f) > 0 THEN 200.0 * abs(a - f) / (abs(a) + abs(f)) END) AS smape, count(*) AS n_weeks
FROM f WHERE f IS NOT NULL GROUP BY 1
"""
