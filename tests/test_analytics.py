"""Analytics and staging profiles against reference SQL, brute force or their stated error bounds."""

from __future__ import annotations

import math

import pytest
from frames import diff, duck
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import analytics, analytics_sql
from salesmart.sources.staging import read_staged

WAREHOUSE_QUERIES = {
    "top_products_per_category": analytics_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "top_customers": analytics_sql.TOP_CUSTOMERS_SQL,
    "customer_revenue_deciles": analytics_sql.CUSTOMER_REVENUE_DECILES_SQL,
    "customer_cohort_retention": analytics_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "rolling_store_revenue_30d": analytics_sql.ROLLING_STORE_REVENUE_30D_SQL,
    "category_month_over_month": analytics_sql.CATEGORY_MONTH_OVER_MONTH_SQL,
    "customer_rfm": analytics_sql.CUSTOMER_RFM_SQL,
    "seller_revenue": analytics_sql.SELLER_REVENUE_SQL,
    "calendar_dates": analytics_sql.CALENDAR_DATES_SQL,
    "store_monthly_revenue": analytics_sql.STORE_MONTHLY_REVENUE_SQL,
    "store_weekday_profile": analytics_sql.STORE_WEEKDAY_PROFILE_SQL,
    "revenue_cube": analytics_sql.REVENUE_CUBE_SQL,
    "products_bought_together": analytics_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
}

PROFILE_QUERIES = {
    "resent_rows": analytics_sql.RESENT_ROWS_SQL,
    "email_case_conflicts": analytics_sql.EMAIL_CASE_CONFLICTS_SQL,
    "customer_attribute_drift": analytics_sql.CUSTOMER_ATTRIBUTE_DRIFT_SQL,
    "duplicate_product_members": analytics_sql.DUPLICATE_PRODUCT_MEMBERS_SQL,
}


@pytest.fixture(scope="module")
def built(spark, sf01):
    return jobs.warehouse(spark, sf01)


@pytest.fixture(scope="module")
def staged01(spark, sf01):
    return read_staged(spark, sf01, with_load_info=True)


@pytest.mark.parametrize("name", sorted(WAREHOUSE_QUERIES))
def test_analytics_match_reference(built, sf01, name):
    actual = getattr(analytics, name)(built).toPandas()
    expected = duck(sf01).sql(WAREHOUSE_QUERIES[name]).df()
    assert diff(actual, expected, float_tol=1e-9) is None


def test_store_months_add_up_to_store_revenue(built):
    months = analytics.store_monthly_revenue(built).groupBy("store_sk").agg(F.sum("revenue").alias("r"))
    stores = jobs.marts.store_detail(built).select("store_sk", F.col("revenue").alias("s"))
    assert months.join(stores, "store_sk", "full_outer").where("r IS NULL OR s IS NULL OR r <> s").count() == 0


def test_store_weekdays_add_up_to_store_revenue(built):
    days = analytics.store_weekday_profile(built)
    per_store = days.groupBy("store_sk").agg(F.sum("revenue").alias("r"), F.sum("revenue_share").alias("share"))
    stores = jobs.marts.store_detail(built).select("store_sk", F.col("revenue").alias("s"))
    joined = per_store.join(stores, "store_sk", "full_outer")
    assert joined.where("r IS NULL OR s IS NULL OR r <> s OR abs(share - 1) > 1e-9").count() == 0
    assert days.where("day_of_week < 1 OR day_of_week > 7").count() == 0


def test_approx_quantiles_within_rank_error(built, sf01):
    got = {r.product_category: r for r in analytics.approx_revenue_quantiles(built).collect()}
    totals = duck(sf01).sql(
        analytics_sql.WAREHOUSE_CTES + "SELECT product_category, list(sale_total_price ORDER BY sale_total_price) "
        "FROM sales_view GROUP BY 1"
    ).fetchall()
    assert len(got) == len(totals)
    for category, values in totals:
        n = len(values)
        row = got[category]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (category, q)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (category, q)


def test_approx_top_products_bounds(built, sf01):
    got = {r.product_sk: r.units_estimate for r in analytics.approx_top_products(built).collect()}
    exact = dict(
        duck(sf01).sql(analytics_sql.WAREHOUSE_CTES + "SELECT product_sk, sum(sale_quantity) FROM sales_view GROUP BY 1")
        .fetchall()
    )
    total = sum(exact.values())
    for sk, units in exact.items():
        if units >= 0.01 * total:
            assert sk in got
        if units < 0.005 * total:
            assert sk not in got
    for sk, est in got.items():
        assert abs(est - exact[sk]) <= 0.005 * total


def _components_by_brute_force(rows):
    """Union-find over (email, typed id) pairs: a plain single-machine statement of the grouping."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for email, cid in rows:
        parent.setdefault(email, email)
        for key in (("f", email.strip(" ").lower()), ("i", cid)):
            if key[1] is None:
                continue
            if key in by_key:
                union(email, by_key[key])
            else:
                by_key[key] = email
    comp = {e: find(e) for e in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {e: (c, sizes[c]) for e, c in comp.items()}
