"""Line fits per store and category: reference SQL at sf0.01 and a brute-force fit over small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from frames import duck

from salesmart import jobs
from salesmart.plans import analytics, analytics_sql
from salesmart.plans.warehouse import Warehouse

FITS = {
    "store_revenue_forecast": analytics_sql.STORE_REVENUE_FORECAST_SQL,
    "category_trend_fit": analytics_sql.CATEGORY_TREND_FIT_SQL,
}


def _close(actual, expected, key):
    assert list(actual.columns) == list(expected.columns)
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    assert a[key].tolist() == e[key].tolist()
    for c in a.columns[1:]:
        x, y = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
        assert np.allclose(x, y, rtol=1e-7, atol=1e-6, equal_nan=True), c


@pytest.mark.parametrize("name", sorted(FITS))
def test_fits_match_reference(spark, sf01, name):
    actual = getattr(jobs, name)(spark, sf01).toPandas()
    expected = duck(sf01).sql(FITS[name]).df()
    assert len(actual) > 0
    _close(actual, expected, actual.columns[0])


def _small_warehouse(spark, sales):
    """A warehouse holding only what the fits read; ``sales`` is (store, category, date, total)."""
    dates = sorted({d for _, _, d, _ in sales})
    date_sk = {d: i + 1 for i, d in enumerate(dates)}
    categories = sorted({c for _, c, _, _ in sales})
    category_sk = {c: i + 1 for i, c in enumerate(categories)}
    fact = spark.createDataFrame(
        [(s, category_sk[c], date_sk[d], Decimal(t)) for s, c, d, t in sales],
        "store_sk long, product_sk long, date_sk long, sale_total_price decimal(10,2)",
    )
    dim_date = spark.createDataFrame(
        [(date_sk[d], d, d.year, d.month) for d in dates], "date_sk long, full_date date, year_num int, month_num int"
    )
    dim_product = spark.createDataFrame(
        [(category_sk[c], f"p-{c}", None, None, None, category_sk[c]) for c in categories],
        "product_sk long, product_name string, rating decimal(3,1), reviews_count int, "
        "list_price decimal(10,2), category_sk long",
    )
    dim_category = spark.createDataFrame(
        [(category_sk[c], c) for c in categories], "category_sk long, product_category string"
    )
    tables = {"fact_sales": fact, "dim_date": dim_date, "dim_product": dim_product, "dim_product_category": dim_category}
    return Warehouse(tables, {k: v.count() for k, v in tables.items()})


D = dt.date
# Made-up sales: one category with a single month, one with a gap month, one flat, one with two sales a month.
SALES = [
    (1, "single", D(2021, 5, 3), "10.00"),
    (1, "gappy", D(2021, 11, 1), "5.00"),
    (2, "gappy", D(2022, 1, 9), "9.50"),
    (2, "gappy", D(2022, 2, 9), "1.25"),
    (1, "flat", D(2020, 12, 31), "4.00"),
    (2, "flat", D(2021, 1, 1), "4.00"),
    (3, "busy", D(2019, 6, 1), "3.00"),
    (3, "busy", D(2019, 6, 30), "7.00"),
    (3, "busy", D(2019, 8, 15), "20.00"),
]


def _brute_trend(sales):
    out = {}
    for cat in {c for _, c, _, _ in sales}:
        by_month = {}
        for _, c, d, t in sales:
            if c == cat:
                m = 12 * d.year + d.month
                by_month[m] = by_month.get(m, 0.0) + float(t)
        lo, hi = min(by_month), max(by_month)
        x = np.arange(hi - lo + 1, dtype=float)
        y = np.array([by_month.get(lo + int(i), 0.0) for i in x])
        if len(x) == 1:
            slope, intercept = 0.0, y[0]
        else:
            slope, intercept = np.polyfit(x, y, 1)
        ss_tot = float(((y - y.mean()) ** 2).sum())
        r2 = None if np.all(y == y[0]) else 1 - float(((y - (intercept + slope * x)) ** 2).sum()) / ss_tot
        out[cat] = (len(x), intercept, slope, r2)
    return out


def test_category_trend_fit_brute_force(spark):
    got = {r["product_category"]: r for r in analytics.category_trend_fit(_small_warehouse(spark, SALES)).collect()}
    want = _brute_trend(SALES)
    assert set(got) == set(want)
    for cat, (n, intercept, slope, r2) in want.items():
        row = got[cat]
        assert row["months"] == n
        assert row["intercept"] == pytest.approx(intercept, abs=1e-9)
        assert row["slope"] == pytest.approx(slope, abs=1e-9)
        assert (row["r_squared"] is None) == (r2 is None)
        if r2 is not None:
            assert row["r_squared"] == pytest.approx(r2, abs=1e-9)
    assert got["gappy"]["months"] == 4
    assert got["single"]["slope"] == 0.0 and got["single"]["intercept"] == 10.0


def test_store_revenue_forecast_brute_force(spark):
    got = {r["store_sk"]: r for r in analytics.store_revenue_forecast(_small_warehouse(spark, SALES)).collect()}
    per_store = {}
    for s, _, d, t in SALES:
        m = 12 * d.year + d.month
        per_store.setdefault(s, {}).setdefault(m, 0.0)
        per_store[s][m] += float(t)
    want = {s: ms for s, ms in per_store.items() if len(ms) >= 2}
    assert set(got) == set(want)
    for s, ms in want.items():
        x = np.array(sorted(ms), dtype=float)
        y = np.array([ms[int(v)] for v in x])
        slope, intercept = np.polyfit(x, y, 1)
        assert got[s]["months"] == len(x)
        assert got[s]["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got[s]["forecast"] == pytest.approx(intercept + slope * (x.max() + 1), rel=1e-6, abs=1e-6)
