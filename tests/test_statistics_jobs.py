"""Statistical jobs against numpy and pandas on the same tables."""

import hashlib
import math

import numpy as np
import pandas as pd

from tessera.plans import  segmentation
from tessera.plans.experiments import sequential_ab_monitor
from tests.oracle import duck

FIRST_REVIEW = """(SELECT order_id, arg_min(review_score, (review_creation_date, review_id)) AS score FROM order_reviews GROUP BY 1)"""
DELIVERY_DAYS = "(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6"


def rows(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def close(got, want, rel=1e-8):
    assert math.isclose(got, want, rel_tol=rel, abs_tol=1e-10), (got, want)


def md5_share(keys):
    return np.array([int(hashlib.md5(k.encode()).hexdigest()[:8], 16) for k in keys])


def test_sequential_monitor(spark, sf001):
    d = duck(sf001).execute("""SELECT order_id, order_purchase_timestamp::DATE AS day, bool_or(coalesce(payment_type = 'credit_card', false)) AS conv
        FROM purchases LEFT JOIN order_payments USING (order_id) GROUP BY ALL ORDER BY day""").df()
    d["b"] = md5_share(d["order_id"]) % 2
    got = sequential_ab_monitor(spark, sf001).orderBy("day").toPandas()
    daily = pd.DataFrame({"day": d["day"], "n_a": 1 - d["b"], "n_b": d["b"], "conv_a": d["conv"] * (1 - d["b"]), "conv_b": d["conv"] * d["b"]}).groupby("day").sum().cumsum()
    for c in daily:
        assert got[c].tolist() == daily[c].tolist()
    n_a, n_b, conv_a, conv_b = (daily[c].iloc[-1] for c in ("n_a", "n_b", "conv_a", "conv_b"))
    pooled = (conv_a + conv_b) / (n_a + n_b)
    close(got["z"].iloc[-1], (conv_b / n_b - conv_a / n_a) / math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)))


def test_projection_of_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").toPandas()
    whole = [v is not None and len(v) == 64 and not np.isnan(np.array(v, float)).any() for v in table["embedding"]]
    x = np.stack(table["embedding"][whole]).astype(float)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    got = segmentation.embedding_projection(spark, odd).toPandas().sort_values("vec_id")
    order = np.argsort(table["vec_id"][whole], kind="stable")
    for k in (1, 2):
        v = vectors[:, -k] * np.sign(vectors[np.abs(vectors[:, -k]).argmax(), -k])
        assert np.allclose(got[f"explained{k}"], values[-k] / values.sum())
        assert np.allclose(got[f"pc{k}"], ((x - x.mean(axis=0)) @ v)[order], atol=1e-6)


def test_principal_components_of_lines(spark, sf001):
    d = duck(sf001).execute("""SELECT price, freight_value, product_weight_g, product_length_cm * product_width_cm * product_height_cm AS volume
        FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL AND price < 2000 AND product_weight_g < 30000""").df().dropna()
    values, vectors = np.linalg.eigh(np.corrcoef(d.to_numpy().T))
    for r in segmentation.product_pca_quantile_bins(spark, sf001).collect():
        v = vectors[:, -r["component"]] * np.sign(vectors[np.abs(vectors[:, -r["component"]]).argmax(), -r["component"]])
        close(r["eigenvalue"], values[-r["component"]])
        assert np.allclose([r["load_price"], r["load_freight"], r["load_weight"], r["load_volume"]], v, atol=1e-6)
