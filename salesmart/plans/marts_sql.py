"""Reference SQL for the mart sections, over the sales view of :mod:`salesmart.plans.warehouse_sql`."""

from __future__ import annotations

from salesmart.plans.warehouse_sql import WAREHOUSE_CTES, mean_sql

_MONEY = "DECIMAL(18,2)"

PRODUCT_DETAIL_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'product_detail' AS section, product_sk, product_name, product_category,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS {_MONEY}) AS revenue,
       CAST(product_rating AS FLOAT) AS avg_rating, reviews_count,
       CAST(rank() OVER (ORDER BY units_sold DESC) AS BIGINT) AS rank_by_units
FROM (SELECT product_sk, product_name, product_category, product_rating, reviews_count,
             sum(sale_quantity) AS units_sold, sum(sale_total_price) AS revenue
      FROM sales_view GROUP BY ALL)
"""
)

CATEGORY_REVENUE_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'category_revenue' AS section, CAST(NULL AS BIGINT) AS product_sk, CAST(NULL AS VARCHAR) AS product_name,
       product_category, CAST(NULL AS BIGINT) AS units_sold, CAST(sum(sale_total_price) AS {_MONEY}) AS revenue,
       CAST(NULL AS FLOAT) AS avg_rating, CAST(NULL AS INTEGER) AS reviews_count,
       CAST(NULL AS BIGINT) AS rank_by_units
FROM sales_view GROUP BY product_category
"""
)

MART_PRODUCT_SALES_SQL = PRODUCT_DETAIL_SQL + " UNION ALL " + CATEGORY_REVENUE_SQL.replace(WAREHOUSE_CTES, "")

CUSTOMER_DETAIL_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'customer_detail' AS section, customer_sk, customer_email, customer_country,
       CAST(revenue AS {_MONEY}) AS total_revenue, CAST(n AS BIGINT) AS orders_count,
       {mean_sql('revenue', 'n')} AS avg_check,
       CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank_by_revenue,
       CAST(NULL AS BIGINT) AS customers_in_country
FROM (SELECT customer_sk, customer_email, customer_country, sum(sale_total_price) AS revenue, count(*) AS n
      FROM sales_view GROUP BY ALL)
"""
)

COUNTRY_DISTRIBUTION_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'country_distribution' AS section, CAST(NULL AS BIGINT) AS customer_sk,
       CAST(NULL AS VARCHAR) AS customer_email, customer_country,
       CAST(sum(sale_total_price) AS {_MONEY}) AS total_revenue, CAST(NULL AS BIGINT) AS orders_count,
       CAST(NULL AS {_MONEY}) AS avg_check, CAST(NULL AS BIGINT) AS rank_by_revenue,
       CAST(count(DISTINCT customer_sk) AS BIGINT) AS customers_in_country
FROM sales_view GROUP BY customer_country
"""
)

MART_CUSTOMER_SALES_SQL = (
    CUSTOMER_DETAIL_SQL + " UNION ALL " + COUNTRY_DISTRIBUTION_SQL.replace(WAREHOUSE_CTES, "")
)

MONTHLY_TREND_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'monthly_trend' AS section, year_num, CAST(month_num AS TINYINT) AS month_num,
       CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) AS period_label,
       CAST(sum(sale_total_price) AS {_MONEY}) AS revenue, CAST(count(*) AS BIGINT) AS orders_count,
       {mean_sql('sum(sale_total_price)', 'count(*)')} AS avg_order_size
FROM sales_view GROUP BY year_num, month_num
"""
)

YEARLY_TREND_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'yearly_trend' AS section, year_num, CAST(NULL AS TINYINT) AS month_num,
       CAST(year_num AS VARCHAR) AS period_label,
       CAST(sum(sale_total_price) AS {_MONEY}) AS revenue, CAST(count(*) AS BIGINT) AS orders_count,
       {mean_sql('sum(sale_total_price)', 'count(*)')} AS avg_order_size
FROM sales_view GROUP BY year_num
"""
)

MART_TIME_SALES_SQL = MONTHLY_TREND_SQL + " UNION ALL " + YEARLY_TREND_SQL.replace(WAREHOUSE_CTES, "")

STORE_DETAIL_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'store_detail' AS section, store_sk, store_name, store_city, store_country,
       CAST(revenue AS {_MONEY}) AS revenue, CAST(n AS BIGINT) AS orders_count,
       {mean_sql('revenue', 'n')} AS avg_check,
       CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank_by_revenue
FROM (SELECT store_sk, store_name, store_city, store_country, sum(sale_total_price) AS revenue, count(*) AS n
      FROM sales_view GROUP BY ALL)
"""
)

SUPPLIER_DETAIL_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'supplier_detail' AS section, supplier_sk, supplier_name, supplier_country,
       CAST(revenue AS {_MONEY}) AS revenue, {mean_sql('price_sum', 'n')} AS avg_product_price,
       CAST(n AS BIGINT) AS orders_count,
       CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank_by_revenue
FROM (SELECT supplier_sk, supplier_name, supplier_country, sum(sale_total_price) AS revenue,
             sum(list_price) AS price_sum, count(*) AS n
      FROM sales_view GROUP BY ALL)
"""
)

PRODUCT_QUALITY_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT 'product_quality' AS section, product_sk, product_name, CAST(product_rating AS FLOAT) AS rating,
       reviews_count, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS {_MONEY}) AS revenue,
       CAST(rank() OVER (ORDER BY product_rating DESC NULLS LAST) AS BIGINT) AS rank_by_rating,
       CAST(rank() OVER (ORDER BY reviews_count DESC NULLS LAST) AS BIGINT) AS rank_by_reviews
FROM (SELECT product_sk, product_name, product_rating, reviews_count,
             sum(sale_quantity) AS units_sold, sum(sale_total_price) AS revenue
      FROM sales_view GROUP BY ALL)
"""
)
