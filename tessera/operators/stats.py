"""Generic statistical operators over a value column (and optional groups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import stat_udfs as su
from tessera.operators.quantiles import quantile_columns
from tessera.operators.relational import attach
from tessera.operators.running import prefix_sums

Z975 = 1.959964


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and row count per column, from one pass."""
    cols = cols or df.columns
    r = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return r.unpivot(["_n"], cols, "column", "n_null").withColumnRenamed("_n", "n_rows")


def describe_kpi(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Mean, sample variance, exact median and quartiles."""
    by = by or []
    m = df.groupBy(*by).agg(F.count(col).alias("n"), F.avg(col).alias("mean"), F.var_samp(col).alias("var_samp"))
    q = quantile_columns(df, col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by).drop("n")
    return m.join(q, by) if by else attach(m, q)


def ecdf(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Share of rows at or below each distinct value."""
    by = by or []
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("cnt"))
    run = prefix_sums(counts, col, ["cnt"], by)
    return run.select(*by, col, (F.col("cum_cnt") / F.col("tot_cnt")).alias("ecdf"))


def standard_scale(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population sd with the statistics of ``fit_on`` (training rows) or of ``df``."""
    src = fit_on if fit_on is not None else df
    st = src.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = attach(df, st)
    for c in cols:
        out = out.withColumn(c, F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def robust_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(x - median) / (q3 - q1) with exact interpolated quartiles."""
    q = quantile_columns(df, col, {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75}).drop("n")
    return attach(df, q).withColumn(out or f"{col}_robust",
                                    F.try_divide(F.col(col) - F.col("_q2"), F.col("_q3") - F.col("_q1"))) \
        .drop("_q1", "_q2", "_q3")


def outlier_flags(df: DataFrame, col: str, k_iqr: float = 1.5, z: float = 3.0, mad_t: float = 3.5) -> DataFrame:
    """Row flags of the IQR, z-score (population sd) and MAD rules for one column."""
    q = quantile_columns(df, col, {"_q1": 0.25, "_med": 0.5, "_q3": 0.75}).drop("n")
    mom = df.agg(F.avg(col).alias("_mu"), F.stddev_pop(col).alias("_sd"))
    out = attach(attach(df, q), mom)
    mad = quantile_columns(out.select(F.abs(F.col(col) - F.col("_med")).alias("_d")), "_d", {"_mad": 0.5}).drop("n")
    out = attach(out, mad)
    iqr = F.col("_q3") - F.col("_q1")
    v = F.col(col)
    return out.select(*df.columns,
                      ((v < F.col("_q1") - k_iqr * iqr) | (v > F.col("_q3") + k_iqr * iqr)).alias(f"{col}_iqr"),
                      (F.try_divide(F.abs(v - F.col("_mu")), F.col("_sd")) > z).alias(f"{col}_z"),
                      F.when(F.col("_mad") == 0, F.lit(False)).otherwise(
                          F.abs(0.6745 * (v - F.col("_med")) / F.col("_mad")) > mad_t).alias(f"{col}_mad"))


def mean_ci(df: DataFrame, col: str, by: list[str] | None = None, level: float = 0.95) -> DataFrame:
    """Student-t interval of the mean per group (null below two values)."""
    by = by or []
    m = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                                                             F.stddev_samp(col).alias("sd"))
    half = F.when(F.col("n") >= 2, su.t_quantile(F.lit(1 - (1 - level) / 2), F.col("n") - 1) * F.col("sd")
                  / F.sqrt("n"))
    return m.withColumn("_h", half).select(*by, "n", "mean", (F.col("mean") - F.col("_h")).alias("ci_low"),
                                           (F.col("mean") + F.col("_h")).alias("ci_high"))


def proportion_ci(df: DataFrame, flag: str, by: list[str] | None = None) -> DataFrame:
    """Wald interval of a 0/1 share per group."""
    by = by or []
    m = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(flag).cast("double")).alias("share"))
    half = Z975 * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("n"))
    return m.select(*by, "n", "share", (F.col("share") - half).alias("ci_low"), (F.col("share") + half).alias("ci_high"))


def one_sample_t_test(df: DataFrame, col: str, by: list[str], mu: float) -> DataFrame:
    """Two-sided one-sample t-test of each group's mean against ``mu`` (null when the sd is 0)."""
    m = df.groupBy(*by).agg(F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))
    t = F.when(F.col("sd") > 0, (F.col("mean") - mu) / (F.col("sd") / F.sqrt("n")))
    return m.withColumn("t", t).withColumn("p_value", su.t_two_sided_p(F.col("t"), F.col("n") - 1))


def proportion_z_test(df: DataFrame, flag: str, group: str, a, b) -> DataFrame:
    """Pooled two-proportion z-test, group a minus group b."""
    ia, ib = F.col(group) == a, F.col(group) == b
    m = df.agg(F.count_if(ia).alias("na"), F.count_if(ib).alias("nb"),
               F.sum(F.when(ia, F.col(flag).cast("long"))).alias("ka"),
               F.sum(F.when(ib, F.col(flag).cast("long"))).alias("kb"))
    pa, pb = F.col("ka") / F.col("na"), F.col("kb") / F.col("nb")
    pp = (F.col("ka") + F.col("kb")) / (F.col("na") + F.col("nb"))
    z = (pa - pb) / F.sqrt(pp * (1 - pp) * (1 / F.col("na") + 1 / F.col("nb")))
    return m.select("*", pa.alias("rate_a"), pb.alias("rate_b"), z.alias("z")) \
            .withColumn("p_value", su.norm_sf_two_sided(F.col("z")))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 for class 1."""
    c = df.agg(F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("tp"),
               F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("fp"),
               F.count_if((F.col(label) == 0) & (F.col(pred) == 0)).alias("tn"),
               F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("fn"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("*", ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))
                    .alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
                    F.try_divide(2 * prec * rec, prec + rec).alias("f1"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct threshold (predict positive at score >= t) and the trapezoid AUC on every row."""
    cells = df.groupBy(score).agg(F.sum(F.col(label).cast("long")).alias("pos"),
                                  F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    run = prefix_sums(cells, score, ["pos", "neg"], descending=True)
    pts = run.select(F.col(score).alias("threshold"), (F.col("cum_pos") / F.col("tot_pos")).alias("tpr"),
                     (F.col("cum_neg") / F.col("tot_neg")).alias("fpr"),
                     (F.col("pos") / F.col("tot_pos")).alias("_dt"), (F.col("neg") / F.col("tot_neg")).alias("_df"))
    area = pts.agg(F.sum(F.col("_df") * (F.col("tpr") - F.col("_dt") / 2)).alias("auc"))
    return attach(pts, area).drop("_dt", "_df")


def calibration_report(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Brier score and, per equal-width score bin, count, mean score and observed rate."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    brier = df.agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))
    per = df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
                                         F.avg(F.col(label).cast("double")).alias("observed_rate"))
    return attach(per, brier)


def dispersion(df: DataFrame, col: str) -> DataFrame:
    """Mean and sample variance of a count; overdispersed when the variance exceeds the mean."""
    return df.agg(F.avg(col).alias("mean"), F.var_samp(col).alias("var")) \
             .withColumn("overdispersed", F.col("var") > F.col("mean"))


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Balanced weight n / (classes x n_class) on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = attach(counts, tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(out))
    return df.join(F.broadcast(w), label)


def undersample(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Every class cut to the minority size by the smallest hash of (seed, key) within the class."""
    from tessera.functions.columns import uniform01
    counts = df.groupBy(label).count()
    n_min = counts.agg(F.min("count").alias("_m"))
    h = df.withColumn("_u", uniform01(seed, key)).withColumn("_o", F.struct("_u", key)).withColumn("_one", F.lit(1))
    r = prefix_sums(h, "_o", ["_one"], [label], inclusive=False)
    return attach(r, n_min).filter(F.col("cum__one") < F.col("_m")).drop("_u", "_o", "_one", "cum__one", "tot__one",
                                                                         "_m")


def time_series_split(df: DataFrame, order: list[str], k: int = 4) -> DataFrame:
    """Expanding-window folds: fold i trains on the first i b rows and tests on the next b, b = n // (k + 1)."""
    r = prefix_sums(df.withColumn("_o", F.struct(*order)).withColumn("_one", F.lit(1)), "_o", ["_one"],
                    inclusive=False)
    b = F.floor(F.col("tot__one") / (k + 1))
    tags = [F.struct(F.lit(i).alias("fold"),
                     F.when(F.col("cum__one") < i * b, "train").when(F.col("cum__one") < (i + 1) * b, "test")
                     .alias("part")) for i in range(1, k + 1)]
    return r.select(*df.columns, F.explode(F.array(*tags)).alias("_t")).filter(F.col("_t.part").isNotNull()) \
            .select(*df.columns, F.col("_t.fold").alias("fold"), F.col("_t.part").alias("part"))


def growth_metrics(monthly: DataFrame, month: str, value: str) -> DataFrame:
    from tessera.plans.growth import growth_table
    return growth_table(monthly, month, value)


def naive_effect(df: DataFrame, treat: str, y: str) -> DataFrame:
    return df.agg((F.avg(F.when(F.col(treat) == 1, F.col(y))) - F.avg(F.when(F.col(treat) == 0, F.col(y))))
                  .alias("effect"))


def assign_treatment(df: DataFrame, key: str, p=0.5, seed: int = 42, out: str = "treated") -> DataFrame:
    """Bernoulli assignment from a hash uniform: treated when u < p (a constant or a column)."""
    from tessera.functions.columns import uniform01
    pc = p if not isinstance(p, (int, float)) else F.lit(float(p))
    return df.withColumn(out, uniform01(seed, key) < pc)


def ipw_ate(df: DataFrame, treat: str, y: str, e: str) -> DataFrame:
    t, yy, ee = F.col(treat), F.col(y), F.col(e)
    return df.agg(F.avg(t * yy / ee - (1 - t) * yy / (1 - ee)).alias("ipw"))


def top_terms(weights: DataFrame, k: int = 15) -> DataFrame:
    tot = weights.groupBy("term").agg(F.sum("weight").alias("total_weight"))
    return tot.orderBy(F.col("total_weight").desc(), "term").limit(k) \
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_weight").desc(), "term")))
