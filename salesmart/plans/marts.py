"""The six analytical marts (nine sections) over the warehouse.

Every mart measure is a sum or count over fact rows grouped by one entity, so the
fact is aggregated on its surrogate key first (a map-side partial aggregate) and
only the entity-sized result is joined to names.  The answer equals aggregating
the flattened sales view, without ever shuffling the fact through eleven joins.

Measures, as published:

* revenue is the sum of ``sale_total_price``, decimal(18,2); units are summed quantities.
* ``orders_count`` counts fact rows, not distinct sale ids.
* Means (``avg_check``, ``avg_order_size``, ``avg_product_price``) are decimal means
  rounded half up to 6 places, then to 2, from carried sums and counts.
* Ranks are ``1 + the number of rows with a strictly greater value``, descending,
  with NULLs tied last, computed without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import period_label
from salesmart.functions.money import mean_money, money
from salesmart.operators.lineage import hold
from salesmart.operators.lookup import sized
from salesmart.operators.numbering import rank_desc
from salesmart.plans.sales_view import customer_names, product_names, store_names, supplier_names
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import MARTS

MART_SECTIONS = {
    "mart_product_sales": ("product_detail", "category_revenue"),
    "mart_customer_sales": ("customer_detail", "country_distribution"),
    "mart_time_sales": ("monthly_trend", "yearly_trend"),
    "mart_store_sales": ("store_detail",),
    "mart_supplier_sales": ("supplier_detail",),
    "mart_product_quality": ("product_quality",),
}


def conform(df: DataFrame, mart: str) -> DataFrame:
    """Coerce to the mart's declared columns, order and types.

    A value that does not fit raises instead of being truncated or nulled, whatever
    the session's ANSI setting; a NULL in a NOT NULL column raises too.
    """
    cols = []
    for f in MARTS[mart].fields:
        fitted = F.col(f.name).try_cast(f.dataType)
        misfit = F.raise_error(F.lit(f"{mart}.{f.name} holds a value that does not fit")).cast(f.dataType)
        c = F.when(F.col(f.name).isNotNull() & fitted.isNull(), misfit).otherwise(fitted)
        if not f.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"{mart}.{f.name} must not be NULL")).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _section(df: DataFrame, name: str, mart: str) -> DataFrame:
    """Tag rows with their section and pad the mart's other columns with typed NULLs."""
    df = df.withColumn("section", F.lit(name))
    for f in MARTS[mart].fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return conform(df, mart)


#: What the marts need to know of the fact: sums and counts for each of these keys.
TOTALS = {
    "products": ("product_sk",),
    "customers": ("customer_sk",),
    "dates": ("date_sk",),
    "stores": ("store_sk",),
    "supplied_products": ("supplier_sk", "product_sk"),
}


def fact_totals(fact: DataFrame, name: str) -> DataFrame:
    """revenue_sum, orders_count and units_sold of the fact rows of each key of ``TOTALS[name]``."""
    return fact.groupBy(*TOTALS[name]).agg(
        F.sum("sale_total_price").alias("revenue_sum"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").cast("long").alias("units_sold"),
    )


def merged_totals(stored: DataFrame, more: DataFrame, name: str) -> DataFrame:
    """Both totals added up, in the types of ``stored``."""
    kinds = {f.name: f.dataType for f in stored.schema.fields}
    both = stored.unionByName(more).groupBy(*TOTALS[name])
    return both.agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in ("revenue_sum", "orders_count", "units_sold")])


def totals(wh: Warehouse, name: str) -> DataFrame:
    """The totals stored with the warehouse, or those of its fact."""
    return wh.totals[name] if name in wh.totals else fact_totals(wh["fact_sales"], name)


def product_totals(wh: Warehouse) -> DataFrame:
    """Per sold product: units, revenue and fact rows, with its name, category, rating and reviews."""
    return totals(wh, "products").join(sized(product_names(wh), wh.rows.get("dim_product")), "product_sk").transform(hold)


def product_detail(wh: Warehouse, named: DataFrame | None = None) -> DataFrame:
    t = product_totals(wh) if named is None else named
    ranked = rank_desc(t, "units_sold", "rank_by_units")
    out = ranked.select(
        "product_sk",
        "product_name",
        "product_category",
        "units_sold",
        money("revenue_sum").alias("revenue"),
        F.col("product_rating").cast("float").alias("avg_rating"),
        "reviews_count",
        "rank_by_units",
    )
    return _section(out, "product_detail", "mart_product_sales")


def category_revenue(wh: Warehouse, named: DataFrame | None = None) -> DataFrame:
    t = product_totals(wh) if named is None else named
    out = t.groupBy("product_category").agg(money(F.sum("revenue_sum")).alias("revenue"))
    return _section(out, "category_revenue", "mart_product_sales")


def mart_product_sales(wh: Warehouse) -> DataFrame:
    t = product_totals(wh)
    return product_detail(wh, t).unionByName(category_revenue(wh, t))


def product_quality(wh: Warehouse, named: DataFrame | None = None) -> DataFrame:
    t = product_totals(wh) if named is None else named
    ranked = rank_desc(rank_desc(t, "product_rating", "rank_by_rating"), "reviews_count", "rank_by_reviews")
    out = ranked.select(
        "product_sk",
        "product_name",
        F.col("product_rating").cast("float").alias("rating"),
        "reviews_count",
        "units_sold",
        money("revenue_sum").alias("revenue"),
        "rank_by_rating",
        "rank_by_reviews",
    )
    return _section(out, "product_quality", "mart_product_quality")


def customer_totals(wh: Warehouse) -> DataFrame:
    """Per customer with sales: revenue sum and fact rows, with email and country name."""
    return totals(wh, "customers").join(sized(customer_names(wh), wh.rows.get("dim_customer")), "customer_sk").transform(hold)


def customer_detail(wh: Warehouse, named: DataFrame | None = None) -> DataFrame:
    t = customer_totals(wh) if named is None else named
    t = t.withColumn("total_revenue", money("revenue_sum"))
    ranked = rank_desc(t, "total_revenue", "rank_by_revenue")
    out = ranked.select(
        "customer_sk",
        "customer_email",
        "customer_country",
        "total_revenue",
        "orders_count",
        mean_money("revenue_sum", "orders_count").alias("avg_check"),
        "rank_by_revenue",
    )
    return _section(out, "customer_detail", "mart_customer_sales")


def country_distribution(wh: Warehouse, named: DataFrame | None = None) -> DataFrame:
    """Each customer has one country (its first row's), so distinct customers are customer rows."""
    t = customer_totals(wh) if named is None else named
    out = t.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("customers_in_country"),
        money(F.sum("revenue_sum")).alias("total_revenue"),
    )
    return _section(out, "country_distribution", "mart_customer_sales")


def mart_customer_sales(wh: Warehouse) -> DataFrame:
    t = customer_totals(wh)
    return customer_detail(wh, t).unionByName(country_distribution(wh, t))


def time_totals(wh: Warehouse) -> DataFrame:
    """Revenue sum and fact rows per (year, month) and per year, in one grouping-sets aggregate."""
    dated = totals(wh, "dates").join(wh.lookup("dim_date"), "date_sk")
    return dated.groupingSets(
        [["year_num", "month_num"], ["year_num"]],
        "year_num",
        "month_num",
    ).agg(
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("orders_count").alias("orders_count"),
        F.grouping_id().alias("_grain"),
    )


def _time_section(t: DataFrame, monthly: bool) -> DataFrame:
    grain = t.where(F.col("_grain") == (0 if monthly else 1))
    out = grain.select(
        "year_num",
        F.col("month_num").cast("tinyint").alias("month_num"),
        period_label("year_num", "month_num" if monthly else None).alias("period_label"),
        money("revenue_sum").alias("revenue"),
        "orders_count",
        mean_money("revenue_sum", "orders_count").alias("avg_order_size"),
    )
    return _section(out, "monthly_trend" if monthly else "yearly_trend", "mart_time_sales")


def monthly_trend(wh: Warehouse) -> DataFrame:
    return _time_section(time_totals(wh), True)


def yearly_trend(wh: Warehouse) -> DataFrame:
    return _time_section(time_totals(wh), False)


def mart_time_sales(wh: Warehouse) -> DataFrame:
    t = time_totals(wh).transform(hold)
    return _time_section(t, True).unionByName(_time_section(t, False))


def store_detail(wh: Warehouse) -> DataFrame:
    t = totals(wh, "stores").join(sized(store_names(wh), wh.rows.get("dim_store")), "store_sk")
    t = t.withColumn("revenue", money("revenue_sum")).transform(hold)
    ranked = rank_desc(t, "revenue", "rank_by_revenue")
    out = ranked.select(
        "store_sk",
        "store_name",
        "store_city",
        "store_country",
        "revenue",
        "orders_count",
        mean_money("revenue_sum", "orders_count").alias("avg_check"),
        "rank_by_revenue",
    )
    return _section(out, "store_detail", "mart_store_sales")


def supplier_detail(wh: Warehouse) -> DataFrame:
    """Mean list price over fact rows: per (supplier, product) counts carry the weights."""
    price = sized(wh["dim_product"].select("product_sk", "list_price"), wh.rows.get("dim_product"))
    weighted = totals(wh, "supplied_products").join(price, "product_sk").groupBy("supplier_sk").agg(
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("orders_count").alias("orders_count"),
        F.sum(F.col("list_price") * F.col("orders_count")).alias("price_sum"),
    )
    t = weighted.join(sized(supplier_names(wh), wh.rows.get("dim_supplier")), "supplier_sk")
    t = t.withColumn("revenue", money("revenue_sum")).transform(hold)
    ranked = rank_desc(t, "revenue", "rank_by_revenue")
    out = ranked.select(
        "supplier_sk",
        "supplier_name",
        "supplier_country",
        "revenue",
        mean_money("price_sum", "orders_count").alias("avg_product_price"),
        "orders_count",
        "rank_by_revenue",
    )
    return _section(out, "supplier_detail", "mart_supplier_sales")


def mart_store_sales(wh: Warehouse) -> DataFrame:
    return store_detail(wh)


def mart_supplier_sales(wh: Warehouse) -> DataFrame:
    return supplier_detail(wh)


def mart_product_quality(wh: Warehouse) -> DataFrame:
    return product_quality(wh)


def build_all_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """All six marts, sharing the product and customer aggregates."""
    products = product_totals(wh)
    customers = customer_totals(wh)
    return {
        "mart_product_sales": product_detail(wh, products).unionByName(category_revenue(wh, products)),
        "mart_customer_sales": customer_detail(wh, customers).unionByName(country_distribution(wh, customers)),
        "mart_time_sales": mart_time_sales(wh),
        "mart_store_sales": store_detail(wh),
        "mart_supplier_sales": supplier_detail(wh),
        "mart_product_quality": product_quality(wh, products),
    }
