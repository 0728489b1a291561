"""Customer cohorts, revenue growth and monthly buyer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.timeseries import dense_calendar
from tessera.plans.views import order_value
from tessera.sources.tables import Tables


def cohort_retention_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Monthly acquisition cohorts: retention share and cumulative revenue per customer.

    A person's cohort is the month of their first delivered order. Each
    (cohort, months-since-first) cell reports distinct active persons, their
    share of the cohort and the running revenue per cohort member.
    """
    t = Tables(spark, root)
    orders = (t.purchases.filter(F.col("order_status") == "delivered")
              .select("order_id", "customer_id", "order_purchase_timestamp")
              .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
              .filter(F.col("customer_unique_id").isNotNull())
              .join(order_value(t.order_payments), "order_id")
              .select(F.col("customer_unique_id").alias("person"), "order_value",
                      F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")))
    return cohort_table(orders, "person", "month", "order_value")


def cohort_table(orders: DataFrame, person: str, month: str, value: str) -> DataFrame:
    """Cohort grid from (person, month, value) rows; see ``cohort_retention_ltv``.

    Every person orders in their cohort month, so the cohort size is the
    month-0 cell's distinct count: the order rows are read twice (first month
    per person, then the cells), not three times.
    """
    firsts = orders.groupBy(person).agg(F.min(month).alias("cohort_month"))
    cells = (orders.join(firsts, person)
             .withColumn("month_index", (F.months_between(F.col(month), F.col("cohort_month"))).cast("int"))
             .groupBy("cohort_month", "month_index")
             .agg(F.countDistinct(person).alias("customers"), F.sum(value).alias("revenue")))
    cohort = Window.partitionBy("cohort_month")
    w = cohort.orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    size = F.max(F.when(F.col("month_index") == 0, F.col("customers"))).over(cohort)
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "month_index", "customers", "cohort_size",
                    (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention_pct"),
                    "revenue",
                    (F.sum("revenue").over(w) / F.col("cohort_size")).alias("cumulative_ltv")))


COHORT_RETENTION_LTV_SQL = """
WITH o AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', p.order_purchase_timestamp)::DATE AS month,
         v.value
  FROM purchases p JOIN customers c USING (customer_id)
  JOIN (SELECT order_id, sum(payment_value) AS value FROM order_payments GROUP BY order_id) v USING (order_id)
  WHERE p.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL),
f AS (SELECT person, min(month) AS cohort_month FROM o GROUP BY person),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
cells AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, o.month) AS INTEGER) AS month_index,
         count(DISTINCT o.person) AS customers, sum(o.value) AS revenue
  FROM o JOIN f USING (person) GROUP BY 1, 2)
SELECT cells.cohort_month, month_index, customers, cohort_size,
       100.0 * customers / cohort_size AS retention_pct, revenue,
       sum(revenue) OVER (PARTITION BY cells.cohort_month ORDER BY month_index) / cohort_size AS cumulative_ltv
FROM cells JOIN s USING (cohort_month)
"""


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with month-on-month growth, log return, 3-month mean and CAGR."""
    t = Tables(spark, root)
    pay = (t.order_payments.select("order_id", "payment_value")
           .join(t.purchases.select("order_id", "order_purchase_timestamp")
                 .filter(F.col("order_purchase_timestamp").isNotNull()), "order_id")
           .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
           .agg(F.sum("payment_value").alias("revenue")))
    return growth_table(pay, "month", "revenue")


def growth_table(monthly: DataFrame, month: str, revenue: str) -> DataFrame:
    """Growth metrics over a monthly (month, revenue) series; gaps are filled with 0."""
    series = dense_calendar(monthly, month, "month", fill={revenue: 0.0})
    w = Window.orderBy(month)
    prev = F.lag(revenue).over(w)
    ratio = F.try_divide(F.col(revenue), prev)
    valid = prev.isNotNull() & (prev != 0) & (F.col(revenue) != 0) & (ratio > 0)
    roll = F.avg(revenue).over(w.rowsBetween(-2, 0))
    nrow = F.row_number().over(w)
    first = F.first(revenue).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = F.last(revenue).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    months = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cagr = F.when((months > 1) & (first != 0),
                  F.pow(F.try_divide(last, first), F.lit(12.0) / (months - 1)) - 1)
    return series.select(
        month, F.col(revenue).cast("double").alias("revenue"),
        F.when(valid, ratio - 1).alias("mom_growth"),
        F.when(valid, F.log(ratio)).alias("log_return"),
        F.when(nrow >= 3, roll).alias("rolling_3m"),
        cagr.alias("cagr"))


MONTHLY_REVENUE_GROWTH_SQL = """
WITH m AS (
  SELECT date_trunc('month', p.order_purchase_timestamp)::DATE AS month, sum(payment_value) AS revenue
  FROM order_payments JOIN purchases p USING (order_id)
  WHERE p.order_purchase_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m),
        INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT cal.month, coalesce(m.revenue, 0.0) AS revenue FROM cal LEFT JOIN m USING (month)),
l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev,
             avg(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll,
             row_number() OVER (ORDER BY month) AS rn FROM s),
e AS (SELECT (SELECT revenue FROM s ORDER BY month LIMIT 1) AS first_rev,
             (SELECT revenue FROM s ORDER BY month DESC LIMIT 1) AS last_rev,
             (SELECT count(*) FROM s) AS n)
SELECT month, revenue,
  CASE WHEN prev IS NOT NULL AND prev <> 0 AND revenue <> 0 AND revenue / prev > 0 THEN revenue / prev - 1 END AS mom_growth,
  CASE WHEN prev IS NOT NULL AND prev <> 0 AND revenue <> 0 AND revenue / prev > 0 THEN ln(revenue / prev) END AS log_return,
  CASE WHEN rn >= 3 THEN roll END AS rolling_3m,
  CASE WHEN n > 1 AND first_rev <> 0 THEN pow(last_rev / first_rev, 12.0 / (n - 1)) - 1 END AS cagr
FROM l, e
"""


def monthly_buyers_approx_distinct(spark: SparkSession, root: str, rsd: float = 0.008) -> DataFrame:
    """Orders and approximate distinct buying persons per purchase month and state.

    HyperLogLog++ with relative standard deviation ``rsd`` (0.8% by default,
    so 1.96 rsd stays below the 2% bound) keeps the per-group state
    fixed-size however many persons a month or state holds.
    """
    t = Tables(spark, root)
    o = (t.purchases.select("customer_id", "order_purchase_timestamp")
         .join(t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    return (o.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"), "customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")))


MONTHLY_BUYERS_APPROX_DISTINCT_SQL = """
SELECT date_trunc('month', p.order_purchase_timestamp)::DATE AS month, c.customer_state,
       count(*) AS orders, count(DISTINCT c.customer_unique_id) AS buyers
FROM purchases p JOIN customers c USING (customer_id) GROUP BY 1, 2
"""
