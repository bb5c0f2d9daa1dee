"""The sales view: each fact row with its date, customer, product, store and supplier by name.

Dimension chains (customer -> country, product -> category, store -> city ->
country, supplier -> country) are flattened first; they are dimension-sized, so
the fact meets five lookups instead of eleven.  The seller adds no column and is
not joined (its key is guaranteed by the foreign-key check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import sized
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import SALES_VIEW_SCHEMA


def customer_names(wh: Warehouse) -> DataFrame:
    """customer_sk with email, names and the customer's country name (NULL when unknown)."""
    country = wh.lookup("dim_country").select("country_sk", F.col("country_name").alias("customer_country"))
    return (
        wh["dim_customer"]
        .join(country, "country_sk", "left")
        .select(
            "customer_sk",
            F.col("email").alias("customer_email"),
            F.col("first_name").alias("customer_first_name"),
            F.col("last_name").alias("customer_last_name"),
            "customer_country",
        )
    )


def product_names(wh: Warehouse) -> DataFrame:
    """product_sk with name, rating, reviews, list price and category name."""
    category = wh.lookup("dim_product_category").select("category_sk", "product_category")
    return (
        wh["dim_product"]
        .join(category, "category_sk")
        .select(
            "product_sk",
            "product_name",
            F.col("rating").alias("product_rating"),
            "reviews_count",
            "list_price",
            "product_category",
        )
    )


def store_names(wh: Warehouse) -> DataFrame:
    """store_sk with store name, its city's name and that city's country name."""
    country = wh.lookup("dim_country").select("country_sk", F.col("country_name").alias("store_country"))
    city = wh.lookup("dim_city").join(country, "country_sk").select(
        "city_sk", F.col("city_name").alias("store_city"), "store_country"
    )
    return wh["dim_store"].join(city, "city_sk").select("store_sk", "store_name", "store_city", "store_country")


def supplier_names(wh: Warehouse) -> DataFrame:
    """supplier_sk with supplier name and country name (NULL when unknown)."""
    country = wh.lookup("dim_country").select("country_sk", F.col("country_name").alias("supplier_country"))
    return (
        wh["dim_supplier"]
        .join(country, "country_sk", "left")
        .select("supplier_sk", "supplier_name", "supplier_country")
    )


def _sized_like(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    return sized(df, wh.rows.get(table))


def sales_view(wh: Warehouse) -> DataFrame:
    """The 24-column flattened view, one row per fact row."""
    date = wh.lookup("dim_date").select("date_sk", "year_num", "month_num", "full_date")
    v = (
        wh["fact_sales"]
        .join(date, "date_sk")
        .join(_sized_like(wh, "dim_store", store_names(wh)), "store_sk")
        .join(_sized_like(wh, "dim_supplier", supplier_names(wh)), "supplier_sk")
        .join(_sized_like(wh, "dim_product", product_names(wh)), "product_sk")
        .join(_sized_like(wh, "dim_customer", customer_names(wh)), "customer_sk")
    )
    return v.select(*[F.col(f.name).cast(f.dataType) for f in SALES_VIEW_SCHEMA.fields])
