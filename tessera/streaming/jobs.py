"""Incremental jobs on Structured Streaming.

Every job reads its table as a file stream and keeps its progress and operator
state in a checkpoint folder, so a stopped run resumes where it left off. The
results are stored tables with one current row per key: each micro-batch is
merged into them as a whole, and a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import micros
from tessera.plans.experiments import assign_arm, sequential_z
from tessera.plans.monitoring import cusum
from tessera.operators.timeseries import dense_calendar
from tessera.session import work_dir
from tessera.sources.tables import SCHEMAS
from tessera.sources.versioned import VersionedTable


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One table as a stream: the file ``name``.parquet, a folder of that name with the table's parts, or several of these."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def current_reviews(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The stored reviews: one row per review_id and order_id."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_reviews"])
    return VersionedTable(spark, f"{out_dir}/reviews", columns, "date_format(review_creation_date, 'yyyy-MM')")


def first_orders(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Earliest row of every order so far."""
    return VersionedTable(spark, f"{out_dir}/orders", "order_id string, ts timestamp_ntz, status string", "date_format(ts, 'yyyy-MM')")


def daily_kpis(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The stored daily counts: one row per purchase date."""
    return VersionedTable(spark, f"{out_dir}/days", "purchase_date date, orders bigint, canceled bigint, cancel_rate double",
                          "date_format(purchase_date, 'yyyy-MM')")


def cancellations(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Canceled orders of every day so far, and the latest purchase seen on it."""
    return VersionedTable(spark, f"{out_dir}/days", "day date, cancels bigint, last_ts timestamp_ntz", "date_format(day, 'yyyy-MM')")


def closed_days(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The control chart over all days that are final."""
    return VersionedTable(spark, f"{out_dir}/alarms", "day date, cancels bigint, cusum double, alarm boolean, first_alarm date", "year(day)")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- review de-duplication

REVIEW_COLS = ["review_score", "review_comment_title", "review_comment_message", "review_creation_date",
               "review_answer_timestamp"]


def review_rank(df: DataFrame) -> F.Column:
    """Ordering struct whose minimum is the kept review: latest answer, highest score, longest message, smallest text."""
    msg = F.col("review_comment_message")
    return F.struct((-micros("review_answer_timestamp")).alias("k1"), (-F.col("review_score")).alias("k2"),
                    (-F.coalesce(F.length(msg), F.lit(-1))).alias("k3"), msg.alias("k4"),
                    F.col("review_comment_title").alias("k5"), F.col("review_creation_date").alias("k6"),
                    *[F.col(c).alias(c) for c in REVIEW_COLS])


def review_stream_dedup(spark: SparkSession, root: str, out_dir: str | None = None,
                        source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the reviews, quarantine rows without both keys, keep one current row per (review_id, order_id)."""
    out = out_dir or work_dir(spark, "review_stream_dedup")
    src = stream_table(spark, source or root, "order_reviews", files_per_batch)
    bad = src.filter(F.col("review_id").isNull() | F.col("order_id").isNull()) \
             .withColumn("reason", F.lit("null review_id or order_id"))
    _run(bad.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/_ck_quarantine")
    good = src.filter(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    best = good.groupBy("review_id", "order_id").agg(F.min(review_rank(good)).alias("r")) \
               .select("review_id", "order_id", *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLS])
    _run(best.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: current_reviews(df.sparkSession, out).upsert(df.checkpoint(), ["review_id", "order_id"], bid)), f"{out}/_ck_dedup")
    return current_reviews(spark, out).read().select("review_id", "order_id", *REVIEW_COLS)


# ---------------------------------------------------------------- daily order KPIs

def daily_order_kpis(purchases: DataFrame) -> DataFrame:
    """Batch form: orders and cancellations per purchase date, each order on the day of its earliest row."""
    p = purchases.filter(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    first = p.groupBy("order_id").agg(F.min(F.struct("order_purchase_timestamp",
                                                     F.coalesce("order_status", F.lit("")).alias("s"))).alias("r"))
    return _count_days(first, "r.order_purchase_timestamp", "r.s")


def _count_days(orders: DataFrame, ts: str, status: str) -> DataFrame:
    d = orders.groupBy(F.to_date(ts).alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col(status) == "canceled").alias("canceled"))
    return d.select("purchase_date", "orders", "canceled", (F.col("canceled") / F.col("orders")).alias("cancel_rate"))


def daily_order_kpis_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily order and cancellation counts kept current from the order stream; late rows update their day.

    The stream keeps each order's earliest (timestamp, status) in operator
    state. A micro-batch brings the orders whose earliest row changed; they are
    merged into the stored orders, and the days of all months that this touches
    are counted again. So a late row also takes its order off the day where it was counted before.
    """
    out = out_dir or work_dir(spark, "daily_order_kpis_stream")
    src = stream_table(spark, source or root, "purchases", files_per_batch).filter(
        F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    first = src.groupBy("order_id").agg(F.min(F.struct(
        "order_purchase_timestamp", F.coalesce("order_status", F.lit("")).alias("s"))).alias("r")) \
        .select("order_id", F.col("r.order_purchase_timestamp").alias("ts"), F.col("r.s").alias("status"))

    def merge(df: DataFrame, batch: int) -> None:
        orders = first_orders(df.sparkSession, out)
        if batch not in orders.batches():
            orders.upsert(df.checkpoint(), ["order_id"], batch)
        months = [r[0] for r in orders.commits().filter(F.col("batch") == batch).select("part").distinct().collect()]
        daily_kpis(df.sparkSession, out).replace(_count_days(orders.read(months), "ts", "status"), months, batch)

    _run(first.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_ck_kpis")
    return daily_kpis(spark, out).read()


# ---------------------------------------------------------------- cancellation CUSUM

def cancel_cusum_stream(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                        files_per_batch: int | None = None, lateness_days: int = 30) -> DataFrame:
    """Daily cancellation counts from the order stream and the CUSUM over the days closed so far.

    Days older than the watermark (largest timestamp minus ``lateness_days``,
    plus one day of slack) are final; at the end of the input every day is.
    Each batch updates its days in the stored table and the chart of the final ones.
    """
    out = out_dir or work_dir(spark, "cancel_cusum_stream")
    src = stream_table(spark, source or root, "purchases", files_per_batch).filter(
        F.col("order_purchase_timestamp").isNotNull()).withColumn("event_ts", F.col("order_purchase_timestamp")
                                                                  .cast("timestamp"))
    daily = (src.withWatermark("event_ts", f"{lateness_days + 1} days")
             .groupBy(F.window("event_ts", "1 day").alias("w"))
             .agg(F.count_if(F.col("order_status") == "canceled").alias("cancels"),
                  F.max("order_purchase_timestamp").alias("last_ts")))

    def close(session: SparkSession, batch: int, end: bool = False) -> None:
        """Store the chart over the final days; at the end of the input, all are."""
        days = cancellations(session, out).read()
        horizon = days.agg(F.max("last_ts")).first()[0]
        if horizon:
            final = days if end else days.filter(F.col("day") < (horizon - dt.timedelta(days=lateness_days)).date())
            chart = cusum(dense_calendar(final.select("day", "cancels"), "day", "day", fill={"cancels": 0}), "day", "cancels")
            closed_days(session, out).replace(chart, None, batch)

    def merge(df: DataFrame, batch: int) -> None:
        days = df.select(F.to_date(F.col("w.start")).alias("day"), "cancels", "last_ts").checkpoint()
        cancellations(df.sparkSession, out).upsert(days, ["day"], batch)
        close(df.sparkSession, batch)

    _run(daily.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_ck_cusum")
    close(spark, -1, end=True)
    return closed_days(spark, out).read()


# ---------------------------------------------------------------- A/B conversion monitor

def ab_conversion_stream(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The two-arm conversion monitor kept current from the payment stream (stream-static join to purchases)."""
    from tessera.operators.relational import first_per_key
    from tessera.sources.tables import read_table
    out = out_dir or work_dir(spark, "ab_conversion_stream")
    # Also without any payment there is a table to read.
    _write_batch(spark.createDataFrame([], "order_id string, conv int"), f"{out}/conversions", -1)
    pay = stream_table(spark, source or root, "order_payments", files_per_batch).filter(F.col("order_id").isNotNull())
    conv = pay.groupBy("order_id").agg(F.max((F.col("payment_type") == "credit_card").cast("int")).alias("conv"))
    _run(conv.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: _write_batch(df, f"{out}/conversions", bid)), f"{out}/_ck_ab")
    purchases = read_table(spark, root, "purchases").filter(F.col("order_purchase_timestamp").isNotNull())
    p = first_per_key(purchases, ["order_id"], ["order_purchase_timestamp"], ["order_purchase_timestamp"])
    c = spark.read.schema("order_id string, conv int").parquet(f"{out}/conversions").groupBy("order_id").agg(F.max("conv").alias("conv"))
    orders = p.join(c, "order_id", "left").select(
        F.to_date("order_purchase_timestamp").alias("day"), assign_arm("order_id").alias("arm"),
        F.coalesce("conv", F.lit(0)).alias("conv"))
    from tessera.plans.experiments import daily_arm_counts
    return sequential_z(daily_arm_counts(orders))


def daily_order_kpis_batch(spark: SparkSession, root: str) -> DataFrame:
    """Daily order and cancellation counts over the whole purchases table (the streaming job's target)."""
    from tessera.sources.tables import read_table
    return daily_order_kpis(read_table(spark, root, "purchases"))


DAILY_ORDER_KPIS_SQL = """
WITH f AS (SELECT order_id, arg_min(struct_pack(t := order_purchase_timestamp, s := coalesce(order_status, '')),
                  (order_purchase_timestamp, coalesce(order_status, ''))) AS r
           FROM purchases WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1),
d AS (SELECT r.t::DATE AS purchase_date, count(*) AS orders,
             CAST(sum(CASE WHEN r.s = 'canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled FROM f GROUP BY 1)
SELECT purchase_date, orders, canceled, canceled / orders AS cancel_rate FROM d
"""

REVIEW_STREAM_DEDUP_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_answer_timestamp DESC,
        review_score DESC, coalesce(length(review_comment_message), -1) DESC, review_comment_message ASC NULLS FIRST,
        review_comment_title ASC NULLS FIRST, review_creation_date ASC NULLS FIRST) AS rn
      FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)
WHERE rn = 1
"""
