"""Segmentation and reduction: RFM k-means, customer personas, PCA, embedding maps, isolation forest."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quantiles import quantile_columns
from tessera.operators.relational import attach
from tessera.operators.silhouette import silhouette
from tessera.operators.tabular import quantile_bins
from tessera.plans.views import first_review, line_totals, order_dates, order_value
from tessera.session import ensure_checkpoint_dir
from tessera.sources.sinks import write_outputs
from tessera.sources.tables import Tables

SEED = 42


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / population sd for each column (0 when the sd is 0)."""
    st = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = attach(df, st)
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
                             .otherwise(F.lit(0.0)))
    return out.drop(*[f"m_{c}" for c in cols], *[f"s_{c}" for c in cols])


def best_kmeans(df: DataFrame, features: str, k: int = 4, restarts: int = 10, seed: int = SEED,
                workers: int = 4):
    """Lowest within-cluster sum of squares over ``restarts`` k-means|| starts (fitted from parallel threads).

    Each fit keeps its own plain copy of the points. Read from a cached table, they would be decoded in every
    iteration, and every task would report the figures of the table scan to the driver.
    """
    from concurrent.futures import ThreadPoolExecutor
    points = df.select(features)

    def fit(r):
        m = KMeans(k=k, featuresCol=features, seed=seed + r, maxIter=100, tol=1e-6).fit(points)
        return m, m.summary.trainingCost

    with ThreadPoolExecutor(max_workers=workers) as pool:
        fits = list(pool.map(fit, range(restarts)))
    return min(fits, key=lambda mc: mc[1])


# ---------------------------------------------------------------- RFM segments

def rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """Recency (days to the day after the last purchase date), frequency and spend per person, top 1% spend dropped."""
    t = Tables(spark, root)
    last = t.purchases.agg(F.max(F.to_date("order_purchase_timestamp")).alias("_end"))
    o = (t.purchases.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("d"))
         .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
         .join(order_value(t.order_payments, "value"), "order_id"))
    per = o.groupBy("customer_unique_id").agg(F.max("d").alias("last_d"), F.count(F.lit(1)).alias("frequency"),
                                              F.sum("value").alias("monetary"))
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()  # read for the percentile, the scaling and the features
    per = attach(per, last).withColumn("recency", F.datediff(F.date_add("_end", 1), F.col("last_d")).cast("int"))
    cut = quantile_columns(per, "monetary", {"p99": 0.99}).drop("n")
    return attach(per, cut).filter(F.col("monetary") < F.col("p99")).select(
        "customer_unique_id", "recency", "frequency", "monetary")


def _rfm_clusters(spark, root):
    r = rfm_table(spark, root).withColumn("lf", F.log1p("frequency")).withColumn("lm", F.log1p("monetary"))
    z = standardize(r, ["recency", "lf", "lm"])
    z = VectorAssembler(inputCols=["recency_z", "lf_z", "lm_z"], outputCol="features").transform(z).cache()
    model, _ = best_kmeans(z, "features")
    return model.transform(z).withColumn("cluster", F.col("prediction").cast("int"))


def rfm_kmeans_segments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Four k-means segments of customers on standardized recency, log frequency and log spend.

    Also writes the cluster profiles (``profiles``).
    """
    c = _rfm_clusters(spark, root)
    write_outputs(spark, "rfm_kmeans_segments", {"profiles": _profiles(c)}, out_dir)
    return c.select("customer_unique_id", "recency", "frequency", "monetary", "cluster")


def _profiles(c: DataFrame) -> DataFrame:
    return c.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"), F.avg("monetary").alias("mean_monetary"))


def rfm_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _rfm_clusters(spark, root).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"), F.avg("monetary").alias("mean_monetary"))


# ---------------------------------------------------------------- customer personas

def customer_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 4) customer clusters on spend, review and delivery days, with medians, personas and silhouette."""
    t = Tables(spark, root)
    d = order_dates(t.purchases).select("order_id", "customer_id", "delivery_days")
    o = (d.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
         .join(order_value(t.order_payments, "value"), "order_id", "left")
         .join(first_review(t.order_reviews), "order_id", "left"))
    per = o.groupBy("customer_unique_id").agg(F.sum("value").alias("spend"), F.avg("review_score").alias("review"),
                                              F.avg("delivery_days").alias("days")).dropna()
    ensure_checkpoint_dir(spark)
    per = per.filter((F.col("spend") < 1000) & (F.col("days") > 0) & (F.col("days") < 60)).checkpoint()
    z = standardize(per, ["spend", "review", "days"])
    z = VectorAssembler(inputCols=["spend_z", "review_z", "days_z"], outputCol="features").transform(z).cache()
    model, _ = best_kmeans(z, "features")
    scored = model.transform(z).withColumn("cluster", F.col("prediction").cast("int"))
    sil, _ = silhouette(scored, ["spend_z", "review_z", "days_z"], "cluster")
    prof = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("spend").alias("mean_spend"),
                                         F.avg("review").alias("mean_review"), F.avg("days").alias("mean_days"))
    meds = None
    for c in ("spend", "review", "days"):
        m = quantile_columns(scored.select("cluster", c), c, {f"median_{c}": 0.5}, ["cluster"]).drop("n")
        meds = m if meds is None else meds.join(m, "cluster")
    persona = (F.when((F.col("mean_review") > 4.5) & (F.col("mean_spend") > 250), "vip")
               .when((F.col("mean_review") < 3) & (F.col("mean_days") > 20), "at_risk")
               .when((F.col("mean_review") > 4) & (F.col("mean_spend") <= 150), "satisfied_small")
               .otherwise("standard"))
    return prof.join(meds, "cluster").select("cluster", "size", "mean_spend", "mean_review", "mean_days",
                                             "median_spend", "median_review", "median_days",
                                             persona.alias("persona"), F.lit(float(sil)).alias("silhouette"))


# ---------------------------------------------------------------- PCA of line features

PCA_COLS = ["price", "freight_value", "product_weight_g", "volume"]


def _pca_lines(spark, root):
    t = Tables(spark, root)
    p = t.products.select("product_id", "product_category_name", "product_weight_g",
                          (F.col("product_length_cm") * F.col("product_width_cm") * F.col("product_height_cm"))
                          .alias("volume"))
    return (t.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value").join(p, "product_id")
            .dropna(subset=PCA_COLS + ["product_category_name"])
            .filter((F.col("price") < 2000) & (F.col("product_weight_g") < 30000)))


def correlation_pca(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and sign-fixed eigenvectors of the correlation matrix, from one aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    r = df.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs]).first()
    cm = np.eye(len(cols))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        cm[i, j] = cm[j, i] = r[f"{a}|{b}"]
    vals, vecs = np.linalg.eigh(cm)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def product_pca_quantile_bins(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Principal components of standardized line price, freight, weight and volume.

    Also writes per-line scores on the first two components with the price quintile bin (``line_scores``).
    """
    write_outputs(spark, "product_pca_quantile_bins", {"line_scores": product_pca_scores(spark, root)}, out_dir)
    vals, vecs = correlation_pca(_pca_lines(spark, root), PCA_COLS)
    rows = [(k + 1, float(vals[k]), float(vals[k] / vals.sum()), *[float(v) for v in vecs[:, k]])
            for k in range(len(PCA_COLS))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double, load_price double, "
                                       "load_freight double, load_weight double, load_volume double")


def product_pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per line: scores on the first two components and the right-closed price quintile bin."""
    lines = _pca_lines(spark, root)
    vals, vecs = correlation_pca(lines, PCA_COLS)
    z = standardize(lines, PCA_COLS)
    pc = [sum(F.lit(float(vecs[j, k])) * F.col(f"{c}_z") for j, c in enumerate(PCA_COLS)) for k in range(2)]
    return quantile_bins(z, "price", 5, "price_quintile").select(
        "order_id", "order_item_id", pc[0].alias("pc1"), pc[1].alias("pc2"), "price_quintile")


# ---------------------------------------------------------------- embedding map

def embedding_projection(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional PCA map of stored embeddings (centred, sign-fixed) with explained variance shares."""
    e = Tables(spark, root).embeddings.filter(F.col("embedding").isNotNull())
    dim = e.groupBy(F.size("embedding").alias("d")).count().orderBy(F.col("count").desc(), "d").first()["d"]
    e = e.filter(F.size("embedding") == dim)
    means = e.select(F.posexplode("embedding").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m")) \
             .orderBy("i").agg(F.collect_list("m").alias("mean"))
    cen = attach(e, means).select("vec_id", "label", array_to_vector(F.transform(
        "embedding", lambda x, i: x.cast("double") - F.col("mean")[i])).alias("x"))
    model = PCA(k=2, inputCol="x", outputCol="p").fit(cen)
    pcs = model.pc.toArray()
    signs = [1.0 if pcs[np.argmax(np.abs(pcs[:, k])), k] >= 0 else -1.0 for k in range(2)]
    ev = model.explainedVariance.toArray()
    out = model.transform(cen).withColumn("pa", vector_to_array("p"))
    return out.select("vec_id", "label", (F.col("pa")[0] * signs[0]).alias("pc1"), (F.col("pa")[1] * signs[1]).alias("pc2"),
                      F.lit(float(ev[0])).alias("explained1"), F.lit(float(ev[1])).alias("explained2"))


# ---------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree lookup among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list:
    """One isolation tree as a flat node list: (feature, split, left, right, size)."""
    nodes = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append(None)
        pts = x[idx]
        if depth >= limit or len(idx) <= 1:
            nodes[me] = (-1, 0.0, -1, -1, len(idx))
            return me
        spans = pts.max(axis=0) - pts.min(axis=0)
        cand = np.flatnonzero(spans > 0)
        if len(cand) == 0:
            nodes[me] = (-1, 0.0, -1, -1, len(idx))
            return me
        f = int(cand[rng.integers(len(cand))])
        s = float(rng.uniform(pts[:, f].min(), pts[:, f].max()))
        left = idx[pts[:, f] < s]
        right = idx[pts[:, f] >= s]
        lnode = build(left, depth + 1)
        rnode = build(right, depth + 1)
        nodes[me] = (f, s, lnode, rnode, len(idx))
        return me

    build(np.arange(len(x)), 0)
    return nodes


def _path_lengths(tree: list, x: np.ndarray) -> np.ndarray:
    """Path length of every row of x in one tree, walking all rows a level at a time."""
    arr = np.array(tree, dtype=float)
    feat, split, left, right, size = (arr[:, 0].astype(int), arr[:, 1], arr[:, 2].astype(int),
                                      arr[:, 3].astype(int), arr[:, 4])
    leaf_c = np.array([_c(v) for v in size])
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    rows = np.arange(len(x))
    while active.any():
        i = rows[active]
        f = feat[node[i]]
        go_left = x[i, f] < split[node[i]]
        node[i] = np.where(go_left, left[node[i]], right[node[i]])
        depth[i] += 1
        active = feat[node] >= 0
    return depth + leaf_c[node]


def isolation_forest(df: DataFrame, key: str, cols: list[str], trees: int = 100, sample: int = 256,
                     contamination: float = 0.01, seed: int = SEED) -> DataFrame:
    """Anomaly score 2^(-E[h(x)] / c(sample)) of every row from trees grown on hash-drawn samples.

    Each tree draws the ``sample`` rows with the smallest hash of (tree, key),
    taken from a pre-filtered candidate set of bounded expected size, so the
    sampling cost does not grow with the table beyond one pass. Trees are
    grown per tree group in pandas and broadcast (each holds at most 2 x
    sample nodes); all rows are scored with ``mapInPandas``.
    """
    spark = df.sparkSession
    n = df.count()
    keep = min(1.0, 4.0 * sample / max(n, 1))
    hashes = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                         lambda t: F.struct(t.alias("tree"), (F.abs(F.xxhash64(F.lit(seed), t, F.col(key))) %
                                                              F.lit(10 ** 9)).alias("h")))
    cand = df.select(key, *cols, F.explode(F.filter(hashes, lambda s: s["h"] < F.lit(int(keep * 10 ** 9))))
                     .alias("s")).select(key, *cols, F.col("s.tree").alias("tree"), F.col("s.h").alias("h"))
    limit = int(math.ceil(math.log2(sample)))
    schema = "tree int, nodes string"

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["h", key]).head(sample)
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + t)
        nodes = _grow(pdf[cols].to_numpy(float), rng, limit)
        return pd.DataFrame({"tree": [t], "nodes": [json.dumps(nodes)]})

    forest = cand.groupBy("tree").applyInPandas(grow, schema).collect()
    built = [json.loads(r["nodes"]) for r in forest]
    bc = spark.sparkContext.broadcast(built)
    cn = _c(min(sample, n))

    def score(batches):
        trees_ = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(float)
            h = np.mean([_path_lengths(t, x) for t in trees_], axis=0) if len(x) else np.zeros(0)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": np.power(2.0, -h / cn) if cn else h})

    scored = df.select(key, *cols).mapInPandas(score, f"{key} string, anomaly_score double")
    cut = quantile_columns(scored, "anomaly_score", {"cut": 1 - contamination}).drop("n")
    return attach(scored, cut).select(key, "anomaly_score", (F.col("anomaly_score") > F.col("cut")).alias("is_anomaly"))


def order_isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """The most isolated 1% of orders by price, freight, weight, item count and installments."""
    t = Tables(spark, root)
    lines = line_totals(t.order_items, t.products)
    inst = t.order_payments.groupBy("order_id").agg(F.max("payment_installments").alias("installments"))
    o = lines.join(inst, "order_id").select("order_id", "price", "freight_value", "product_weight_g",
                                            F.col("item_count").cast("double"), F.col("installments").cast("double")) \
        .dropna()
    cols = ["price", "freight_value", "product_weight_g", "item_count", "installments"]
    z = standardize(o, cols).select("order_id", *[F.col(f"{c}_z").alias(c) for c in cols])
    return isolation_forest(z, "order_id", cols)
