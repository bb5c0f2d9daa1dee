"""Entry points: one function per query, each taking a session and the folder of input tables.

``tables_dir`` holds the stored tables as ``<name>.parquet`` (``staged_sales``,
``csv_records``, ``prior_countries``, ``prior_customers``).  Functions return a
lazy DataFrame.  Jobs that publish tables write under a fresh folder below the
session's checkpoint folder (``spark.checkpoint.dir``) unless a root is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.typing import typed_staging as _typed_staging
from salesmart.operators.lineage import materialize, release_held, shared_dir
from salesmart.plans import analytics, arrivals, checks, history, incremental, ingest, marts, models, pipeline, profiling
from salesmart.plans.sales_view import sales_view as _sales_view
from salesmart.plans.warehouse import Warehouse, build_dimensions, build_fact, require_measures
from salesmart.schemas import WAREHOUSE
from salesmart.sources import tables
from salesmart.sources.staging import read_staged, read_table


def work_root(spark: SparkSession, label: str) -> str:
    """A new folder for one run's published tables, below the session's checkpoint folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/salesmart/{label}/{tables.new_version()}"


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staged(spark, tables_dir)


def warehouse(
    spark: SparkSession, tables_dir: str, only: set[str] | None = None, gated: bool = True
) -> Warehouse:
    """The warehouse built in memory from the staged rows (not published)."""
    return warehouse_of(staged(spark, tables_dir), only, gated)


def warehouse_of(rows: DataFrame, only: set[str] | None = None, gated: bool = True) -> Warehouse:
    """The warehouse built in memory from ``rows`` of staging (not published).

    Caches held by earlier jobs of the session are released first.  Reading a fact row
    with a NULL quantity or total fails, unless ``gated`` is off for a report on them.
    """
    release_held()
    with_fact = only is None or "fact_sales" in only
    if with_fact or "dim_date" in only:
        checks.check_sale_dates(rows)
    wh = build_dimensions(rows, only)
    if with_fact:
        fact = build_fact(rows, wh)
        wh.tables["fact_sales"] = require_measures(fact) if gated else fact
    return wh


def _with_stored_fact(wh: Warehouse, columns: Sequence[str] = ("*",)) -> Warehouse:
    """``wh`` with these columns of its fact computed once, for reports that read them many times."""
    wh.tables["fact_sales"] = materialize(wh["fact_sales"].select(*columns))
    return wh


# Typing and staging reports


def typed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed_staging(staged(spark, tables_dir))


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.cast_failure_counts(staged(spark, tables_dir))


# Warehouse tables


def _dimension(name: str):
    def build(spark: SparkSession, tables_dir: str) -> DataFrame:
        return warehouse(spark, tables_dir, {name})[name]

    build.__name__ = name
    build.__doc__ = f"The {name} table built from all staged rows."
    return build


dim_country = _dimension("dim_country")
dim_city = _dimension("dim_city")
dim_product_category = _dimension("dim_product_category")
dim_date = _dimension("dim_date")
dim_customer = _dimension("dim_customer")
dim_seller = _dimension("dim_seller")
dim_product = _dimension("dim_product")
dim_store = _dimension("dim_store")
dim_supplier = _dimension("dim_supplier")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir)["fact_sales"]


def sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales_view(warehouse(spark, tables_dir))


def build_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole warehouse load, checked and published; (table_name, row_count) read back."""
    return pipeline.build_warehouse(spark, staged(spark, tables_dir), root or work_root(spark, "warehouse"))


# Checks


def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = staged(spark, tables_dir)
    return checks.warehouse_row_counts(rows, warehouse(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.revenue_reconciliation(staged(spark, tables_dir), warehouse(spark, tables_dir)["fact_sales"])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.not_null_report(staged(spark, tables_dir), warehouse(spark, tables_dir, gated=False))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unique_report(warehouse(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = [column for column, *_ in WAREHOUSE["fact_sales"].references]
    return checks.foreign_key_report(staged(spark, tables_dir), _with_stored_fact(warehouse(spark, tables_dir), keys))


def dropped_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.dropped_sales_report(staged(spark, tables_dir), warehouse(spark, tables_dir))


# Marts


def _mart(fn):
    def build(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(warehouse(spark, tables_dir))

    build.__name__ = fn.__name__
    build.__doc__ = fn.__doc__ or f"The {fn.__name__} mart rows over all staged rows."
    return build


product_detail = _mart(marts.product_detail)
category_revenue = _mart(marts.category_revenue)
customer_detail = _mart(marts.customer_detail)
country_distribution = _mart(marts.country_distribution)
monthly_trend = _mart(marts.monthly_trend)
yearly_trend = _mart(marts.yearly_trend)
store_detail = _mart(marts.store_detail)
supplier_detail = _mart(marts.supplier_detail)
product_quality = _mart(marts.product_quality)


def _published_mart(fn):
    def build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
        rows = fn(warehouse(spark, tables_dir))
        return pipeline.refresh_mart(spark, root or work_root(spark, fn.__name__), fn.__name__, rows)

    build.__name__ = fn.__name__
    build.__doc__ = f"Build {fn.__name__} over all staged rows, publish it in place of earlier rows and read it back."
    return build


mart_product_sales = _published_mart(marts.mart_product_sales)
mart_customer_sales = _published_mart(marts.mart_customer_sales)
mart_time_sales = _published_mart(marts.mart_time_sales)


def conform_mart_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mart_product_sales coerced to its declared schema (fails on values that do not fit)."""
    return marts.conform(marts.mart_product_sales(warehouse(spark, tables_dir)), "mart_product_sales")


def mart_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.mart_row_counts(marts.build_all_marts(_with_stored_fact(warehouse(spark, tables_dir))))


def mart_section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.mart_section_counts(marts.build_all_marts(_with_stored_fact(warehouse(spark, tables_dir))))


def build_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Warehouse load, then the six marts published by section; section totals read back."""
    root = root or work_root(spark, "marts")
    pipeline.load_warehouse(spark, staged(spark, tables_dir), f"{root}/warehouse")
    return pipeline.build_marts(spark, f"{root}/warehouse", f"{root}/marts")


def section_partitioned_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """mart_customer_sales written split by section; the country_distribution section read back."""
    root = root or work_root(spark, "sections")
    mart = marts.mart_customer_sales(warehouse(spark, tables_dir))
    tables.publish(spark, root, {"mart_customer_sales": mart}, partition_by={"mart_customer_sales": ["section"]})
    back = pipeline.read_mart(spark, root, "mart_customer_sales")
    return back.where(back.section == "country_distribution")


# Sales analytics over the warehouse

top_products_per_category = _mart(analytics.top_products_per_category)
top_customers = _mart(analytics.top_customers)
customer_revenue_deciles = _mart(analytics.customer_revenue_deciles)
customer_cohort_retention = _mart(analytics.customer_cohort_retention)
rolling_store_revenue_30d = _mart(analytics.rolling_store_revenue_30d)
category_month_over_month = _mart(analytics.category_month_over_month)
customer_rfm = _mart(analytics.customer_rfm)
seller_revenue = _mart(analytics.seller_revenue)
store_monthly_revenue = _mart(analytics.store_monthly_revenue)
store_weekday_profile = _mart(analytics.store_weekday_profile)
revenue_cube = _mart(analytics.revenue_cube)
approx_revenue_quantiles = _mart(analytics.approx_revenue_quantiles)
approx_top_products = _mart(analytics.approx_top_products)
store_revenue_forecast = _mart(analytics.store_revenue_forecast)
category_trend_fit = _mart(analytics.category_trend_fit)
products_bought_together = _mart(analytics.products_bought_together)


def calendar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free calendar over the observed sale dates."""
    return analytics.calendar_dates(warehouse(spark, tables_dir, {"dim_date"}))


# Profiles of staged rows


def _profile(fn):
    def build(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_staged(spark, tables_dir, with_load_info=True))

    build.__name__ = fn.__name__
    build.__doc__ = fn.__doc__
    return build


resent_rows = _profile(profiling.resent_rows)
email_case_conflicts = _profile(profiling.email_case_conflicts)
customer_attribute_drift = _profile(profiling.customer_attribute_drift)
duplicate_product_members = _profile(profiling.duplicate_product_members)
approx_customers_per_country = _profile(profiling.approx_customers_per_country)
customer_identity_components = _profile(profiling.customer_identity_components)
customer_history = _profile(history.customer_history)


# Ingest of raw export records


def csv_quarantine_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Good CSV records staged, bad ones quarantined with a reason; (file_name, record_no, status)."""
    records = read_table(spark, tables_dir, "csv_records")
    return ingest.quarantine_ingest(spark, records, root or work_root(spark, "record_ingest"))


def new_files_to_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A warehouse and marts over all staged rows, then brought up to date with the raw CSV records.

    Returns rows and revenue of every mart section before and after.
    """
    root = root or work_root(spark, "arrivals")
    arrivals.stage_rows(spark, read_staged(spark, tables_dir, with_load_info=True), root)
    arrivals.update_marts(spark, root)
    before = arrivals.marts_version(spark, root)
    arrivals.stage_records(spark, read_table(spark, tables_dir, "csv_records"), root)
    arrivals.update_marts(spark, root)
    return arrivals.section_changes(spark, root, before)


# Merges into existing dimensions


def country_dim_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored prior country dimension merged with the countries of all staged rows."""
    prior = read_table(spark, tables_dir, "prior_countries")
    return incremental.upsert_countries(spark, prior, staged(spark, tables_dir), root or work_root(spark, "countries"))


def customer_dim_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored prior customer dimension merged with the customer emails of all staged rows."""
    return incremental.upsert_customers(
        spark,
        read_table(spark, tables_dir, "prior_customers"),
        read_table(spark, tables_dir, "prior_countries"),
        staged(spark, tables_dir),
        root or work_root(spark, "customers"),
    )


# Learned models

customer_kmeans_segments = _mart(models.customer_segments)
product_rating_model = _mart(models.product_rating_model)
