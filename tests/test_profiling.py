import numpy as np

from tessera.operators.quantiles import quantiles
from tessera.plans import profiling as pr
from tests.oracle import assert_matches_sql, duck


def test_exact_quantiles_match_numpy(spark):
    rows = [(g, float(v)) for g in ("a", "b") for v in np.random.default_rng(1).integers(0, 50, 301 if g == "a" else 7)]
    rows += [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.q for r in quantiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.99, 1.0], ["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        for p in (0.0, 0.1, 0.25, 0.5, 0.99, 1.0):
            assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-9


def test_payment_value_profile(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(pr.payment_value_profile(spark, root), pr.PAYMENT_VALUE_PROFILE_SQL, root, ["payment_type"])


def test_histogram_counts_all_rows(spark, sf001):
    h = pr.payment_value_histogram(spark, sf001).toPandas()
    n = duck(sf001).execute("select count(payment_value) from order_payments").fetchone()[0]
    assert h.n.sum() == n and h.bin.max() <= 50


def test_line_flags_keep_repeated_lines(spark, sf001, odd):
    for root in (sf001, odd):
        flags = pr.line_outlier_row_flags(spark, root).toPandas()
        lines = duck(root).execute("select count(*) from order_items where price is not null and freight_value is not null")
        assert len(flags) == lines.fetchone()[0]
        counts = pr.line_outlier_flags(spark, root).toPandas()
        for row in counts.itertuples():
            assert flags[f"{row.column_name}_{row.method}"].sum() == row.n_flagged


def test_line_outlier_flags(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(pr.line_outlier_flags(spark, root), pr.LINE_OUTLIER_FLAGS_SQL, root,
                           ["column_name", "method"])


def test_robust_means(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(pr.customer_spend_robust_means(spark, root), pr.CUSTOMER_SPEND_ROBUST_MEANS_SQL, root, [])


def test_skew_profile(spark, sf001):
    got = assert_matches_sql(pr.order_value_skew_kde(spark, sf001), pr.ORDER_VALUE_SKEW_KDE_SQL, sf001, ["payment_type"])
    assert (got.mae_median <= got.mae_mean + 1e-12).all()


def test_kde_integrates_to_about_one(spark, sf001):
    d = pr.order_value_density(spark, sf001).toPandas()
    for _, g in d.groupby("payment_type"):
        g = g.sort_values("x")
        if len(g) == 1000:
            area = np.trapezoid(g.density, g.x)
            assert 0.8 < area <= 1.01


def test_impute_simple(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(pr.product_dims_impute_simple(spark, root), pr.PRODUCT_DIMS_IMPUTE_SIMPLE_SQL, root,
                           ["product_id", "product_category_name", "product_weight_g", "product_length_cm",
                            "product_height_cm", "product_width_cm"])


def test_boxcox_lambda_maximizes_likelihood(spark, sf001):
    out = pr.price_transforms(spark, sf001).toPandas()
    lam = out["lambda"].iloc[0]
    x = out.price.to_numpy()

    def ll(l):
        y = np.log(x) if abs(l) < 1e-12 else (x ** l - 1) / l
        return -len(x) / 2 * np.log(y.var()) + (l - 1) * np.log(x).sum()
    grid = np.linspace(lam - 0.01, lam + 0.01, 201)
    assert ll(lam) >= max(ll(g) for g in grid) - 1e-6
    med = np.median(x)
    q1, q3 = np.quantile(x, [0.25, 0.75])
    assert np.allclose(out.robust, (x - med) / (q3 - q1))


def test_distribution_fit(spark, sf001):
    out = pr.delivery_time_distribution_fit(spark, sf001).toPandas().set_index("family")
    x = duck(sf001).execute("""select (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))/86400e6 d
        from purchases where d > 0 and d <= 60""").df().d.to_numpy()
    assert abs(out.loc["normal", "param1"] - x.mean()) < 1e-9
    assert abs(out.loc["lognormal", "param2"] - np.log(x).std()) < 1e-9
    k, th = out.loc["gamma", "param1"], out.loc["gamma", "param2"]
    from math import lgamma
    def llg(k):
        th = x.mean() / k
        return ((k - 1) * np.log(x) - x / th - k * np.log(th) - lgamma(k)).sum()
    assert llg(k) >= llg(k * 1.001) and llg(k) >= llg(k * 0.999)
    assert abs(out.loc["gamma", "log_likelihood"] - llg(k)) < 1e-6 * abs(llg(k))


def test_approx_state_quantiles_rank_bound(spark, sf001):
    got = pr.state_order_value_quantiles_approx(spark, sf001).toPandas()
    vals = duck(sf001).execute("""select customer_state, v from (select order_id, sum(payment_value) v from order_payments group by 1)
        join purchases using (order_id) join customers using (customer_id) where v is not null""").df()
    for st, g in got.groupby("customer_state"):
        x = np.sort(vals[vals.customer_state == st].v.to_numpy())
        n = len(x)
        for _, r in g.iterrows():
            target = r.p / 100 * n
            lo, hi = np.searchsorted(x, r.value, "left"), np.searchsorted(x, r.value, "right")
            assert hi > lo
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
