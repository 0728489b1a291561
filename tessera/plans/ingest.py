"""Validated loading of the raw tables and the stored per-order feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.views import first_review, order_dates
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.tables import IDENTIFIERS, MARKETPLACE_TABLES, Tables, read_table
from tessera.sources.versioned import VersionedTable


def validate_table(spark: SparkSession, root: str, name: str, out_dir: str) -> dict:
    """Read one table with its declared schema, quarantine rows without an identifier, drop exact repeats.

    Quarantined rows are written with the table name and the reason; the clean
    table is written without exact repeated rows (all columns equal, nulls equal).
    """
    df = read_table(spark, root, name)
    key = IDENTIFIERS[name]
    bad = df.filter(F.col(key).isNull())
    (bad.withColumn("table_name", F.lit(name)).withColumn("reason", F.lit(f"null {key}"))
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}"))
    good = df.filter(F.col(key).isNotNull())
    good.distinct().write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
    counts = df.agg(F.count(F.lit(1)).alias("r"), F.count_if(F.col(key).isNull()).alias("q")).first()
    written = spark.read.parquet(f"{out_dir}/clean/{name}").count()
    return {"table_name": name, "rows_read": counts["r"], "rows_quarantined": counts["q"],
            "rows_duplicate": counts["r"] - counts["q"] - written, "rows_written": written}


def load_validated_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate and rewrite the nine marketplace tables; one row of counts per table."""
    out_dir = out_dir or work_dir(spark, "validated")
    rows = [validate_table(spark, root, name, out_dir) for name in MARKETPLACE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_quarantined bigint, "
                                       "rows_duplicate bigint, rows_written bigint")


LOAD_VALIDATED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM {t} WHERE {k} IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {k} IS NOT NULL)) AS rows_duplicate,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {k} IS NOT NULL)) AS rows_written"""
    for t, k in IDENTIFIERS.items())


# ---------------------------------------------------------------- per-order features

FEATURES = ("order_id string, customer_unique_id string, order_status string, purchase_ts timestamp_ntz, purchase_month date, "
            "n_items bigint, items_price double, items_freight double, items_weight_g double, payment_value double, "
            "review_score int, delivery_days double, is_late int")


def order_features(purchases: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame,
                   reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct order_id: lines (exact repeats once), weight, payments, first review, timing.

    Its tables are shuffled, not broadcast: kept current batch by batch, each of many merges would send them to the driver.
    """
    p = (purchases.filter(F.col("order_id").isNotNull()).groupBy("order_id")
         .agg(F.min(F.struct("order_purchase_timestamp", "customer_id", "order_status",
                             "order_delivered_customer_date", "order_estimated_delivery_date")).alias("o"))
         .select("order_id", "o.*"))
    d = order_dates(p)
    lines = (items.filter(F.col("order_id").isNotNull()).distinct()
             .join(products.select("product_id", "product_weight_g").hint("merge"), "product_id", "left")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("items_price"),
                                      F.sum("freight_value").alias("items_freight"),
                                      F.sum("product_weight_g").alias("items_weight_g")))
    pay = payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"))
    cust = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"))
    out = (d.join(cust.hint("merge"), "customer_id", "left").join(lines.hint("merge"), "order_id", "left")
           .join(pay.hint("merge"), "order_id", "left").join(first_review(reviews).hint("merge"), "order_id", "left"))
    return out.select("order_id", "customer_unique_id", "order_status", "purchase_ts", "purchase_month",
                      F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"), "items_price", "items_freight",
                      "items_weight_g", "payment_value", "review_score", "delivery_days", "is_late")


def order_features_from(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_features(t.purchases, t.order_items, t.products, t.order_payments, t.order_reviews, t.customers)


def feature_store(spark: SparkSession, path: str) -> VersionedTable:
    """The stored feature table, one part per purchase month."""
    return VersionedTable(spark, path, FEATURES, "date_format(purchase_month, 'yyyy-MM')")


def order_features_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the per-order feature table, store it by purchase month in the place of an earlier one, and return the stored rows."""
    store = feature_store(spark, out_dir or work_dir(spark, "order_features"))
    store.replace(order_features_from(spark, root), None, batch=0)
    return store.read()


ORDER_FEATURES_BUILD_SQL = """
WITH p AS (SELECT order_id, arg_min(struct_pack(t := order_purchase_timestamp, c := customer_id, s := order_status,
                  d := order_delivered_customer_date, e := order_estimated_delivery_date),
                  (order_purchase_timestamp, customer_id, order_status, order_delivered_customer_date,
                   order_estimated_delivery_date)) AS o
           FROM purchases WHERE order_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT i.order_id, count(*) AS n_items, sum(price) AS items_price, sum(freight_value) AS items_freight,
             sum(pr.product_weight_g) AS items_weight_g
      FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL) i LEFT JOIN products pr USING (product_id) GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS payment_value FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT order_id, arg_min(review_score, (review_creation_date, review_id)) AS review_score
      FROM order_reviews WHERE order_id IS NOT NULL GROUP BY 1)
SELECT p.order_id, c.customer_unique_id, p.o.s AS order_status, p.o.t AS purchase_ts,
  date_trunc('month', p.o.t)::DATE AS purchase_month, CAST(coalesce(l.n_items, 0) AS BIGINT) AS n_items,
  l.items_price, l.items_freight, l.items_weight_g, pay.payment_value, r.review_score,
  (epoch_us(p.o.d) - epoch_us(p.o.t)) / 86400e6 AS delivery_days,
  CASE WHEN p.o.d IS NULL OR p.o.e IS NULL THEN NULL WHEN p.o.d > p.o.e THEN 1 ELSE 0 END AS is_late
FROM p LEFT JOIN c ON c.customer_id = p.o.c LEFT JOIN l USING (order_id) LEFT JOIN pay USING (order_id)
LEFT JOIN r USING (order_id)
"""


# ---------------------------------------------------------------- incremental upsert of the feature table

def merge_order_batch(store: VersionedTable, batch_id: int, purchases: DataFrame, items: DataFrame, products: DataFrame,
                      payments: DataFrame, reviews: DataFrame, customers: DataFrame, commit: bool = True) -> None:
    """Merge one batch of orders into the stored feature table, keyed by order_id.

    The batch carries every row of its orders. Their features are recomputed and
    take the place of the stored ones, also where an order moves to another
    month. Until the batch is committed, the table is as before; a repeated batch changes nothing.
    """
    ensure_checkpoint_dir(store.spark)
    fresh = order_features(purchases, items, products, payments, reviews, customers).checkpoint()
    store.upsert(fresh, ["order_id"], batch_id, commit)
