"""Sales analytics over the warehouse: top-k, deciles, cohorts, rolling windows, cubes and sketches.

Every measure is a sum or count over fact rows, so each query first aggregates
the fact on the surrogate keys it needs (a map-side partial aggregate, safe for a
store holding a tenth of all rows) and only then attaches names.  Dates, and
the small dimension chains, are attached by broadcast behind a counted size;
customers and products, which grow with the data, are joined by shuffle when
they exceed the broadcast limit.

Results follow the sales view (every fact row counts, re-sent rows included);
revenue is the exact sum of ``sale_total_price`` as decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_index
from salesmart.functions.money import money
from salesmart.operators.lineage import hold
from salesmart.operators.lookup import sized
from salesmart.operators.numbering import dense_number, rank_desc
from salesmart.plans.marts import customer_totals
from salesmart.plans.sales_view import customer_names, product_names, store_names
from salesmart.plans.warehouse import Warehouse

TOP_K = 10


def _dates(wh: Warehouse) -> DataFrame:
    return wh.lookup("dim_date").select("date_sk", "full_date", "year_num", "month_num")


def _fact_dated(wh: Warehouse) -> DataFrame:
    """Fact rows with their sale date, year and month (dates are broadcast: one row per calendar day)."""
    return wh["fact_sales"].join(_dates(wh), "date_sk")


def _product_category(wh: Warehouse) -> DataFrame:
    names = product_names(wh).select("product_sk", "product_name", "product_category")
    return sized(names, wh.rows.get("dim_product"))


def _customer_country(wh: Warehouse) -> DataFrame:
    names = customer_names(wh).select("customer_sk", "customer_email", "customer_country")
    return sized(names, wh.rows.get("dim_customer"))


def top_products_per_category(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """Products ranked by revenue within their category; ranks up to ``k``, ties at the cut included.

    The filter on ``rank`` lets Spark cut each category to its top rows inside
    every map task before the shuffle, so a category with many products moves
    only about ``k`` rows per task.
    """
    per_product = wh["fact_sales"].groupBy("product_sk").agg(F.sum("sale_total_price").alias("revenue"))
    named = per_product.join(_product_category(wh), "product_sk")
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc())
    ranked = named.withColumn("category_rank", F.rank().over(w).cast("long")).where(F.col("category_rank") <= k)
    return ranked.select(
        "product_category", "product_sk", "product_name", money("revenue").alias("revenue"), "category_rank"
    )


def top_customers(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """Customers whose revenue rank is at most ``k`` (ties at the cut included), as in customer_detail.

    Each task keeps its own top rows before the single final window, so only a
    few rows per task reach it.
    """
    t = customer_totals(wh).select("customer_sk", "customer_email", "customer_country", "revenue_sum")
    t = t.withColumn("total_revenue", money("revenue_sum"))
    w = Window.orderBy(F.col("total_revenue").desc())
    ranked = t.withColumn("rank_by_revenue", F.rank().over(w).cast("long")).where(F.col("rank_by_revenue") <= k)
    return ranked.select("customer_sk", "customer_email", "customer_country", "total_revenue", "rank_by_revenue")


def customer_revenue_deciles(wh: Warehouse) -> DataFrame:
    """Decile 1 (top tenth) to 10 by revenue; ties broken by email in byte order.

    Positions come from the range-bucketed global numbering, so no single task
    sees all customers; a decile is ``ceil(10 * position / customers)``.
    """
    t = (
        wh["fact_sales"]
        .groupBy("customer_sk")
        .agg(F.sum("sale_total_price").alias("revenue_sum"))
        .join(_customer_country(wh), "customer_sk")
        .select("customer_sk", "customer_email", money("revenue_sum").alias("total_revenue"))
        .withColumn("_neg", -F.col("total_revenue"))
        .transform(hold)
    )
    n = t.count()
    numbered = dense_number(t, ["_neg", "customer_email"], "_pos")
    decile = F.ceil(F.col("_pos") * 10 / F.lit(max(n, 1))).cast("int")
    return numbered.select("customer_sk", "customer_email", "total_revenue", decile.alias("decile"))


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Customers active k calendar months after the month of their first purchase, per cohort.

    Each customer is reduced to its set of active months (bounded by the calendar
    span, not by its number of sales) in one aggregation keyed by customer; the
    cohort counts are then a small aggregate over (cohort, k).
    """
    months = _fact_dated(wh).select("customer_sk", (month_index("year_num", "month_num") - 1).alias("m"))
    per_customer = months.groupBy("customer_sk").agg(F.collect_set("m").alias("ms"))
    active = per_customer.select(F.array_min("ms").alias("cohort"), F.explode("ms").alias("m"))
    counts = active.groupBy("cohort", (F.col("m") - F.col("cohort")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    w = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(w)
    label = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1))
    return counts.select(
        label.alias("cohort_month"),
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
    )


def rolling_store_revenue_30d(wh: Warehouse, days: int = 30) -> DataFrame:
    """Per store and sale day: the day's revenue and the revenue of the ``days`` days ending that day.

    The fact is reduced to one row per (store, day) first, so the window sorts at
    most one row per calendar day of a store, however many sales a store has.
    """
    daily = wh["fact_sales"].groupBy("store_sk", "date_sk").agg(F.sum("sale_total_price").alias("day_revenue"))
    daily = daily.join(_dates(wh).select("date_sk", "full_date"), "date_sk")
    day_no = F.unix_date("full_date").cast("long")
    w = Window.partitionBy("store_sk").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_sk",
        "full_date",
        money("day_revenue").alias("day_revenue"),
        money(F.sum("day_revenue").over(w)).alias("revenue_30d"),
    )


def category_month_over_month(wh: Warehouse) -> DataFrame:
    """Monthly category revenue beside the previous calendar month's (NULL when it had no sale)."""
    per_product_month = (
        _fact_dated(wh)
        .groupBy("product_sk", "year_num", "month_num")
        .agg(F.sum("sale_total_price").alias("revenue"))
    )
    monthly = (
        per_product_month.join(_product_category(wh), "product_sk")
        .groupBy("product_category", "year_num", "month_num")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_m", month_index("year_num", "month_num"))
        .transform(hold)
    )
    prev = monthly.select(
        "product_category", (F.col("_m") + 1).alias("_m"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(prev, ["product_category", "_m"], "left")
    growth = F.try_divide(
        (F.col("revenue") - F.col("prev_revenue")).cast("double"), F.col("prev_revenue").cast("double")
    )
    return joined.select(
        "product_category",
        F.col("year_num").cast("smallint").alias("year_num"),
        F.col("month_num").cast("smallint").alias("month_num"),
        money("revenue").alias("revenue"),
        money("prev_revenue").alias("prev_revenue"),
        growth.alias("growth"),
    )


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary value per customer with sales.

    Distinct products are counted by a two-level aggregate (customer and
    product, then customer), which needs no row expansion.
    """
    pairs = (
        _fact_dated(wh)
        .groupBy("customer_sk", "product_sk")
        .agg(
            F.min("full_date").alias("first_sale_date"),
            F.max("full_date").alias("last_sale_date"),
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_total_price").alias("revenue"),
        )
    )
    per_customer = (
        pairs.groupBy("customer_sk")
        .agg(
            F.min("first_sale_date").alias("first_sale_date"),
            F.max("last_sale_date").alias("last_sale_date"),
            F.sum("orders_count").cast("long").alias("orders_count"),
            F.count(F.lit(1)).alias("distinct_products"),
            F.sum("revenue").alias("revenue"),
        )
        .transform(hold)
    )
    latest = per_customer.agg(F.max("last_sale_date")).first()[0]
    return per_customer.select(
        "customer_sk",
        "first_sale_date",
        "last_sale_date",
        "orders_count",
        "distinct_products",
        money("revenue").alias("total_revenue"),
        F.date_diff(F.lit(latest), F.col("last_sale_date")).cast("int").alias("recency_days"),
    )


def seller_revenue(wh: Warehouse) -> DataFrame:
    """Per seller with sales: revenue, fact rows and rank by revenue (ties share a rank)."""
    t = wh["fact_sales"].groupBy("seller_sk").agg(
        F.sum("sale_total_price").alias("revenue_sum"), F.count(F.lit(1)).alias("orders_count")
    )
    sellers = sized(wh["dim_seller"].select("seller_sk", "email"), wh.rows.get("dim_seller"))
    t = t.join(sellers, "seller_sk").withColumn("revenue", money("revenue_sum")).transform(hold)
    ranked = rank_desc(t, "revenue", "rank_by_revenue")
    return ranked.select("seller_sk", "email", "revenue", "orders_count", "rank_by_revenue")


def calendar_dates(wh: Warehouse) -> DataFrame:
    """Every day from the first to the last sale date, with its parts and whether it had a sale.

    The calendar is generated from the two bounds; its size is the number of days
    in the span, independent of the number of sales.
    """
    dates = wh["dim_date"].where(F.col("full_date").isNotNull())
    span = dates.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    seen = sized(dates.select("full_date", F.lit(True).alias("has_sale")), wh.rows.get("dim_date"))
    d = F.col("full_date")
    return days.join(seen, "full_date", "left").select(
        "full_date",
        F.year(d).cast("smallint").alias("year_num"),
        F.month(d).cast("smallint").alias("month_num"),
        F.dayofmonth(d).cast("smallint").alias("day_num"),
        F.quarter(d).cast("smallint").alias("quarter_num"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.coalesce(F.col("has_sale"), F.lit(False)).alias("has_sale"),
    )


def store_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and fact rows per store and calendar month."""
    t = (
        _fact_dated(wh)
        .groupBy("store_sk", "year_num", "month_num")
        .agg(F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders_count"))
    )
    stores = sized(store_names(wh).select("store_sk", "store_name"), wh.rows.get("dim_store"))
    return t.join(stores, "store_sk").select(
        "store_sk",
        "store_name",
        F.col("year_num").cast("smallint").alias("year_num"),
        F.col("month_num").cast("smallint").alias("month_num"),
        money("revenue").alias("revenue"),
        "orders_count",
    )


def store_weekday_profile(wh: Warehouse) -> DataFrame:
    """Revenue, fact rows and revenue share of each weekday (Monday = 1) per store.

    The fact is reduced to one row per (store, day) before the weekday is taken,
    so the shuffle carries at most one row per calendar day of a store; the share
    window then sees at most seven rows per store.
    """
    daily = (
        wh["fact_sales"]
        .groupBy("store_sk", "date_sk")
        .agg(F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders_count"))
        .join(_dates(wh).select("date_sk", "full_date"), "date_sk")
    )
    t = daily.groupBy("store_sk", (F.weekday("full_date") + 1).cast("int").alias("day_of_week")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders_count").alias("orders_count")
    )
    stores = sized(store_names(wh).select("store_sk", "store_name"), wh.rows.get("dim_store"))
    store_total = F.sum("revenue").over(Window.partitionBy("store_sk"))
    return t.join(stores, "store_sk").select(
        "store_sk",
        "store_name",
        "day_of_week",
        money("revenue").alias("revenue"),
        F.col("orders_count").cast("long").alias("orders_count"),
        F.try_divide(money("revenue").cast("double"), money(store_total).cast("double")).alias("revenue_share"),
    )


def revenue_cube(wh: Warehouse) -> DataFrame:
    """Revenue and fact rows for all 8 subsets of (category, customer country, year), grand total included.

    The fact is first aggregated at the finest grain, which has at most
    categories x countries x years rows; the cube's 8-fold expansion then runs on
    that small table instead of on every sale.
    """
    per_key = (
        _fact_dated(wh)
        .groupBy("product_sk", "customer_sk", "year_num")
        .agg(F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders_count"))
        .join(_product_category(wh).select("product_sk", "product_category"), "product_sk")
        .join(_customer_country(wh).select("customer_sk", "customer_country"), "customer_sk")
    )
    finest = per_key.groupBy("product_category", "customer_country", "year_num").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders_count").alias("orders_count")
    )
    cube = finest.cube("product_category", "customer_country", "year_num").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders_count").cast("long").alias("orders_count"),
    )
    return cube.select(
        "product_category",
        "customer_country",
        F.col("year_num").cast("smallint").alias("year_num"),
        "grouping_id",
        money("revenue").alias("revenue"),
        "orders_count",
    )


QUANTILE_ACCURACY = 10_000


def approx_revenue_quantiles(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile sale total per category, within a rank error of n / accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so no
    category's totals are ever gathered in one place; each value is an actual
    sale total.
    """
    sales = wh["fact_sales"].select("product_sk", "sale_total_price").join(
        _product_category(wh).select("product_sk", "product_category"), "product_sk"
    )
    q = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], accuracy)
    agg = sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "product_category",
        "n",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_top_products(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units, with their unit counts.

    Unit counts per product are summed with a map-side partial aggregate, so the
    shuffle carries one row per product and task; the estimates are therefore
    exact, which meets any stated error.  The total comes from the same counts.
    """
    units = (
        wh["fact_sales"]
        .groupBy("product_sk")
        .agg(F.sum("sale_quantity").cast("long").alias("units_estimate"))
        .transform(hold)
    )
    total = units.agg(F.sum("units_estimate")).first()[0] or 0
    return units.where(F.col("units_estimate") >= F.lit(share * total)).select("product_sk", "units_estimate")


def store_revenue_forecast(wh: Warehouse) -> DataFrame:
    """Next-month revenue per store from a least-squares line of monthly revenue on the month index.

    Points are the store's months with at least one sale (x = 12 * year + month,
    y = that month's revenue); stores need two of them.  The fact is first summed
    per store and month, so the fit runs over a table of stores x months rows.
    """
    monthly = (
        _fact_dated(wh)
        .groupBy("store_sk", "year_num", "month_num")
        .agg(F.sum("sale_total_price").cast("double").alias("y"))
        .withColumn("x", month_index("year_num", "month_num").cast("double"))
    )
    fit = (
        monthly.groupBy("store_sk")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.max("x").alias("last_x"),
        )
        .where(F.col("months") >= 2)
    )
    return fit.select(
        "store_sk",
        "months",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + 1)).alias("forecast"),
    )


def category_trend_fit(wh: Warehouse) -> DataFrame:
    """Least-squares revenue trend per product category over its active months, with R squared.

    Points run over every calendar month from the category's first to its last
    sale month (x = 0, 1, ...), months without a sale counting as revenue 0.  The
    gap-free series is generated from each category's two bounds, so its size is
    categories x months spanned, independent of the number of sales.  R squared
    is NULL when all revenues are equal; a single point has slope 0.
    """
    per_product_month = (
        _fact_dated(wh)
        .groupBy("product_sk", "year_num", "month_num")
        .agg(F.sum("sale_total_price").alias("revenue"))
    )
    monthly = (
        per_product_month.join(_product_category(wh).select("product_sk", "product_category"), "product_sk")
        .groupBy("product_category", month_index("year_num", "month_num").alias("m"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
        .transform(hold)
    )
    bounds = monthly.groupBy("product_category").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    series = bounds.select(
        "product_category", "first_m", F.explode(F.sequence("first_m", "last_m")).alias("m")
    )
    points = series.join(monthly, ["product_category", "m"], "left").select(
        "product_category",
        (F.col("m") - F.col("first_m")).cast("double").alias("x"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("y"),
    )
    fit = points.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    )
    single = F.col("months") == 1
    return fit.select(
        "product_category",
        "months",
        F.when(single, F.col("y_min")).otherwise(F.col("intercept")).alias("intercept"),
        F.when(single, F.lit(0.0)).otherwise(F.col("slope")).alias("slope"),
        F.when(F.col("y_min") == F.col("y_max"), F.lit(None).cast("double")).otherwise(F.col("r2")).alias(
            "r_squared"
        ),
    )


#: Products of one basket that a task pairs with all others of it.
BASKET_PART = 1_000


def products_bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of products that customers buy on one day, and how much more often than chance.

    A basket is what one customer buys on one date.  ``lift`` compares the baskets that hold both
    products with what their separate shares of all baskets would give.  A large basket is
    split: each part of its products meets all of them in a task of its own.
    """
    products = sized(wh["dim_product"].select("product_sk", "source_product_id"), wh.rows.get("dim_product"))
    sold = wh["fact_sales"].select("customer_sk", "date_sk", "product_sk").join(products, "product_sk")
    items = sold.select("customer_sk", "date_sk", F.col("source_product_id").alias("product")).distinct().transform(hold)
    held = items.groupBy("product").agg(F.count("*").alias("baskets")).transform(hold)
    baskets = items.select("customer_sk", "date_sk").distinct().count()

    basket = ["customer_sk", "date_sk"]
    parts = F.ceil(F.count("*").over(Window.partitionBy(*basket)) / BASKET_PART).cast("int")
    split = items.withColumn("parts", parts)
    own = split.select(*basket, F.col("product").alias("product_a"), F.pmod(F.hash("product"), "parts").alias("part"))
    every = split.select(*basket, F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = own.join(every, [*basket, "part"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both"))
    for side in ("a", "b"):
        counts = held.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
        both = both.join(counts, f"product_{side}")
    chance = F.col("baskets_a") * F.col("baskets_b")
    lift = (F.col("baskets_both") * baskets).cast("double") / chance.cast("double")
    return both.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
