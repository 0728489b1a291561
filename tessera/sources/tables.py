"""Declared schemas of the marketplace tables and a checked reader.

Every table is read with its declared columns only, so Parquet scans prune to
what a job needs and a renamed or missing column fails at read time instead of
deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
        ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "card_transactions": _schema(
        ("txn_seq", L), ("elapsed_s", D), *[(f"v{i}", D) for i in range(1, 11)],
        ("amount", D), ("is_fraud", I)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}

# The column that identifies a row of each raw marketplace table.
IDENTIFIERS = {
    "purchases": "order_id", "order_items": "order_id", "order_payments": "order_id",
    "order_reviews": "order_id", "customers": "customer_id", "sellers": "seller_id",
    "products": "product_id", "geolocation": "geolocation_zip_code_prefix",
    "category_translation": "product_category_name",
}

MARKETPLACE_TABLES = list(IDENTIFIERS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, schema: T.StructType, name: str) -> None:
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{name}: declared column {field.name} is missing")
        got = present[field.name]
        if got != field.dataType and not _castable(got, field.dataType):
            raise SchemaMismatch(f"{name}.{field.name}: stored as {got.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")


def _castable(got: T.DataType, want: T.DataType) -> bool:
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    if isinstance(want, numeric) and isinstance(got, numeric):
        return True
    if isinstance(want, T.TimestampNTZType) and isinstance(got, (T.TimestampType, T.DateType)):
        return True
    return False


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema; extra stored columns are ignored."""
    schema = SCHEMAS[name]
    raw = spark.read.parquet(path or table_path(root, name))
    check_columns(raw, schema, name)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if raw.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
