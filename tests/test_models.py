"""Customer segments and the product rating model over small made-up warehouses.

Segments are checked against a brute-force recomputation of the scaled
features and centres; the rating model by its held-out accuracy on rows with a
planted rating rule.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from salesmart.plans import models
from salesmart.plans.warehouse import Warehouse

DAY0 = dt.date(2022, 1, 1)


def _warehouse(spark, tables: dict) -> Warehouse:
    frames = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}
    return Warehouse(frames, {k: v.count() for k, v in frames.items()})


def _date_row(sk: int, offset: int) -> tuple:
    d = DAY0 + dt.timedelta(days=offset)
    return (sk, d, d.year, d.month)


def _sales_warehouse(spark, sales):
    """``sales`` is (customer_sk, days after DAY0, total or None)."""
    days = sorted({d for _, d, _ in sales})
    date_sk = {d: i + 1 for i, d in enumerate(days)}
    customers = sorted({c for c, _, _ in sales})
    fact = [(c, 1, date_sk[d], None if t is None else Decimal(t)) for c, d, t in sales]
    return _warehouse(
        spark,
        {
            "fact_sales": (fact, "customer_sk long, product_sk long, date_sk long, sale_total_price decimal(10,2)"),
            "dim_date": (
                [_date_row(date_sk[d], d) for d in days],
                "date_sk long, full_date date, year_num int, month_num int",
            ),
            "dim_customer": (
                [(c, f"c{c}@example.test", "F", "L", 1 if c % 2 else None) for c in customers],
                "customer_sk long, email string, first_name string, last_name string, country_sk long",
            ),
            "dim_country": ([(1, "Norway")], "country_sk long, country_name string"),
        },
    )


def _groups():
    """Made-up customers in three clear groups: loyal big spenders, occasional buyers, lapsed one-timers."""
    sales, truth = [], {}
    for c in range(1, 11):
        truth[c] = "loyal"
        sales += [(c, 400 - i, "500.00") for i in range(20)]
    for c in range(11, 21):
        truth[c] = "occasional"
        sales += [(c, 300 - 7 * i, "50.00") for i in range(3)]
    for c in range(21, 31):
        truth[c] = "lapsed"
        sales.append((c, c - 21, "5.00"))
    # An odd row: a sale without a total still counts as an order.
    truth[31] = "lapsed"
    sales.append((31, 3, None))
    return sales, truth


def test_segments_recover_separated_groups(spark):
    sales, truth = _groups()
    got = models.customer_segments(_sales_warehouse(spark, sales), k=3).toPandas()
    assert sorted(got["customer_sk"]) == sorted(truth)
    by_group = {}
    for sk, seg in zip(got["customer_sk"], got["segment"]):
        by_group.setdefault(truth[sk], set()).add(int(seg))
    assert by_group == {"loyal": {1}, "occasional": {2}, "lapsed": {3}}


def test_segments_are_a_fixed_point_of_nearest_centre(spark):
    sales, _ = _groups()
    got = models.customer_segments(_sales_warehouse(spark, sales), k=3).toPandas()
    revenue = np.array([0.0 if v is None else float(v) for v in got["total_revenue"]])
    raw = np.column_stack(
        [
            got["recency_days"].astype(float),
            np.log1p(got["orders_count"].astype(float)),
            np.sign(revenue) * np.log1p(np.abs(revenue)),
        ]
    )
    x = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    seg = got["segment"].to_numpy()
    centres = {s: x[seg == s].mean(axis=0) for s in set(seg)}
    for point, s, d in zip(x, seg, got["distance"]):
        dists = {t: float(np.linalg.norm(point - c)) for t, c in centres.items()}
        assert min(dists, key=dists.get) == s
        assert math.isclose(dists[s], d, rel_tol=1e-6, abs_tol=1e-9)


def _true_rating(price, reviews, category, brand):
    base = {"Toys": 1.0, "Food": 2.0, "Beds": 1.5}[category]
    lift = {"Acme": 0.8, "Bolt": 0.0, "Crest": 0.4, "Dune": 0.2}[brand]
    return base + lift + 0.3 * math.log1p(price) + 0.1 * math.log1p(reviews)


def _product_rows():
    """Made-up products whose rating follows ``_true_rating``; every ninth has no rating."""
    rng = np.random.default_rng(11)
    categories, brands = ["Toys", "Food", "Beds"], ["Acme", "Bolt", "Crest", "Dune"]
    rows, truth = [], {}
    for sk in range(1, 301):
        cat, brand = categories[sk % 3], brands[(sk // 3) % 4]
        price = float(round(rng.uniform(1, 200), 2))
        reviews = int(rng.integers(0, 5000))
        truth[sk] = _true_rating(price, reviews, cat, brand)
        rating = None if sk % 9 == 0 else Decimal(f"{truth[sk]:.2f}")
        rows.append((sk, f"p{sk}", 1 + categories.index(cat), brand, Decimal(f"{price:.2f}"), reviews, rating))
    # Odd rows: no price, no reviews, and a brand never seen with a rating.
    rows.append((301, "p301", 1, "Acme", None, 10, Decimal("2.50")))
    rows.append((302, "p302", 2, "Bolt", Decimal("9.99"), None, None))
    rows.append((303, "p303", 3, "Zed", Decimal("20.00"), 40, None))
    return rows, truth


def test_rating_model_beats_the_mean_on_held_out_products(spark):
    rows, truth = _product_rows()
    wh = _warehouse(
        spark,
        {
            "dim_product": (
                rows,
                "product_sk long, product_name string, category_sk long, brand string, "
                "list_price decimal(10,2), reviews_count int, rating decimal(4,2)",
            ),
            "dim_product_category": (
                [(1, "Toys"), (2, "Food"), (3, "Beds")],
                "category_sk long, product_category string",
            ),
        },
    )
    predictions = models.product_rating_model(wh)
    got = predictions.toPandas()
    assert sorted(got["product_sk"]) == list(range(1, 304))
    folds = dict(zip(got["product_sk"], got["fold"]))
    assert {sk for sk, f in folds.items() if f == "unrated"} == {sk for sk in range(1, 301) if sk % 9 == 0} | {302, 303}
    assert 0 < sum(f == "held_out" for f in folds.values()) < 0.4 * len(folds)
    assert got["predicted_rating"].notna().all()

    acc = models.rating_accuracy(predictions).first()
    assert acc["held_out_products"] > 10
    assert acc["model_rmse"] < 0.25 * acc["mean_rmse"]
    unrated = got[(got["fold"] == "unrated") & got["product_sk"].isin(list(truth))]
    err = [abs(p - truth[sk]) for sk, p in zip(unrated["product_sk"], unrated["predicted_rating"])]
    assert max(err) < 0.3
