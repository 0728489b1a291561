from tessera.plans import growth
from tests.oracle import assert_matches_sql


def test_cohort_retention_matches_sql(spark, sf001):
    got = assert_matches_sql(growth.cohort_retention_ltv(spark, sf001), growth.COHORT_RETENTION_LTV_SQL,
                             sf001, ["cohort_month", "month_index"])
    assert (got["month_index"] >= 0).all()
    assert (got.loc[got.month_index == 0, "retention_pct"] == 100.0).all()


def test_cohort_on_odd_rows(spark, odd):
    assert_matches_sql(growth.cohort_retention_ltv(spark, odd), growth.COHORT_RETENTION_LTV_SQL,
                       odd, ["cohort_month", "month_index"])


def test_monthly_revenue_growth(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(growth.monthly_revenue_growth(spark, root), growth.MONTHLY_REVENUE_GROWTH_SQL,
                           root, ["month"])


def test_monthly_buyers_within_error(spark, sf001):
    got = growth.monthly_buyers_approx_distinct(spark, sf001).toPandas()
    from tests.oracle import duck
    want = duck(sf001).execute(growth.MONTHLY_BUYERS_APPROX_DISTINCT_SQL).df()
    got["month"] = got["month"].astype(str)
    want["month"] = want["month"].astype(str).str[:10]
    m = got.merge(want, on=["month", "customer_state"], suffixes=("", "_x"))
    assert len(m) == len(want) == len(got)
    assert (m.orders == m.orders_x).all()
    assert ((m.buyers - m.buyers_x).abs() <= 0.02 * m.buyers_x + 1).all()
