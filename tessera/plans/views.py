"""Order-level building blocks over the marketplace tables.

Each helper reduces a fact table to one row per order with a grouped
aggregate (partial aggregation before the shuffle, so a hot order or seller
never lands whole in one task) and is joined by the plans on ``order_id``.
"First" rows are chosen with ``min`` over a struct whose leading fields are the
ordering keys, which keeps the choice deterministic and aggregate-friendly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import days_between, month_start


def first_review(reviews: DataFrame) -> DataFrame:
    """Score of each order's first review: earliest creation date, then smallest review_id."""
    return (reviews.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct("review_creation_date", "review_id", "review_score")).alias("r"))
            .select("order_id", F.col("r.review_score").alias("review_score")))


def order_value(payments: DataFrame, name: str = "order_value") -> DataFrame:
    """Sum of payment_value per order (all payment rows)."""
    return (payments.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum("payment_value").alias(name)))


def first_payment_type(payments: DataFrame) -> DataFrame:
    """Payment type of the row with smallest payment_sequential, then smallest payment_type."""
    return (payments.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct("payment_sequential", "payment_type")).alias("p"))
            .select("order_id", F.col("p.payment_type").alias("payment_type")))


def first_line_field(items: DataFrame, field: str) -> DataFrame:
    """The given field of the line with smallest order_item_id, then smallest field value."""
    return (items.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct("order_item_id", field)).alias("l"))
            .select("order_id", F.col(f"l.{field}").alias(field)))


def line_totals(items: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per order: line count, max line number, summed price, freight and (optionally) weight and volume."""
    lines = items.filter(F.col("order_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.max("order_item_id").alias("item_count"),
            F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")]
    if products is not None:
        dims = products.select(
            "product_id", "product_weight_g",
            (F.col("product_length_cm") * F.col("product_width_cm") * F.col("product_height_cm"))
            .alias("volume_cm3"))
        lines = lines.join(dims, "product_id", "left")
        aggs += [F.sum("product_weight_g").alias("product_weight_g"), F.sum("volume_cm3").alias("volume_cm3")]
    return lines.groupBy("order_id").agg(*aggs)


def order_dates(purchases: DataFrame) -> DataFrame:
    """Purchases with delivery days, promised days, lateness and the purchase month."""
    p = purchases.filter(F.col("order_id").isNotNull())
    delivered, estimated, bought = (F.col("order_delivered_customer_date"),
                                    F.col("order_estimated_delivery_date"),
                                    F.col("order_purchase_timestamp"))
    return p.select(
        "order_id", "customer_id", "order_status",
        bought.alias("purchase_ts"), delivered.alias("delivered_ts"), estimated.alias("estimated_ts"),
        month_start(bought).alias("purchase_month"),
        F.to_date(bought).alias("purchase_date"),
        days_between(bought, delivered).alias("delivery_days"),
        days_between(bought, estimated).alias("estimated_days"),
        F.when(delivered.isNull() | estimated.isNull(), F.lit(None).cast("int"))
         .when(delivered > estimated, F.lit(1)).otherwise(F.lit(0)).alias("is_late"))
