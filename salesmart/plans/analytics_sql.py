"""Reference SQL for the sales analytics and staging profiles, run by DuckDB in the tests.

Analytics read the sales view of :mod:`salesmart.plans.warehouse_sql`; profiles
read ``staged_sales`` directly.  Each statement is the plain definition (global
windows, ``GROUP BY CUBE``, ``count(DISTINCT ...)``) that the Spark jobs compute
in a distributed form.
"""

from __future__ import annotations

from salesmart.plans.warehouse_sql import WAREHOUSE_CTES, blank_null_sql, dec_sql, int_sql, trim_sql

_MONEY = "DECIMAL(18,2)"

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT product_category, product_sk, product_name, CAST(revenue AS {_MONEY}) AS revenue, category_rank
FROM (SELECT product_category, product_sk, product_name, revenue,
             CAST(rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS BIGINT) AS category_rank
      FROM (SELECT product_category, product_sk, product_name, sum(sale_total_price) AS revenue
            FROM sales_view GROUP BY ALL))
WHERE category_rank <= 10
"""
)

TOP_CUSTOMERS_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT customer_sk, customer_email, customer_country, total_revenue, rank_by_revenue
FROM (SELECT customer_sk, customer_email, customer_country, CAST(sum(sale_total_price) AS {_MONEY}) AS total_revenue,
             CAST(rank() OVER (ORDER BY sum(sale_total_price) DESC) AS BIGINT) AS rank_by_revenue
      FROM sales_view GROUP BY customer_sk, customer_email, customer_country)
WHERE rank_by_revenue <= 10
"""
)

CUSTOMER_REVENUE_DECILES_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT customer_sk, customer_email, total_revenue,
       CAST(ceil(10.0 * row_number() OVER (ORDER BY total_revenue DESC, customer_email) / count(*) OVER ())
            AS INTEGER) AS decile
FROM (SELECT customer_sk, customer_email, CAST(sum(sale_total_price) AS {_MONEY}) AS total_revenue
      FROM sales_view GROUP BY customer_sk, customer_email)
"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    WAREHOUSE_CTES
    + """
, months AS (
  SELECT DISTINCT customer_sk, year_num * 12 + month_num - 1 AS m FROM sales_view
), cohorts AS (
  SELECT customer_sk, min(m) AS cohort FROM months GROUP BY customer_sk
)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(m.m - c.cohort AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST((SELECT count(*) FROM cohorts c2 WHERE c2.cohort = c.cohort) AS BIGINT) AS cohort_size
FROM months m JOIN cohorts c USING (customer_sk)
GROUP BY c.cohort, m.m - c.cohort
"""
)

ROLLING_STORE_REVENUE_30D_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT store_sk, full_date, CAST(day_revenue AS {_MONEY}) AS day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY store_sk ORDER BY full_date
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS {_MONEY}) AS revenue_30d
FROM (SELECT store_sk, full_date, sum(sale_total_price) AS day_revenue FROM sales_view GROUP BY ALL)
"""
)

CATEGORY_MONTH_OVER_MONTH_SQL = (
    WAREHOUSE_CTES
    + f"""
, monthly AS (
  SELECT product_category, year_num, month_num, year_num * 12 + month_num AS m, sum(sale_total_price) AS revenue
  FROM sales_view GROUP BY product_category, year_num, month_num
)
SELECT a.product_category, CAST(a.year_num AS SMALLINT) AS year_num, CAST(a.month_num AS SMALLINT) AS month_num,
       CAST(a.revenue AS {_MONEY}) AS revenue, CAST(b.revenue AS {_MONEY}) AS prev_revenue,
       CAST((a.revenue - b.revenue) AS DOUBLE) / CAST(b.revenue AS DOUBLE) AS growth
FROM monthly a LEFT JOIN monthly b ON b.product_category = a.product_category AND b.m = a.m - 1
"""
)

CUSTOMER_RFM_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT customer_sk, min(full_date) AS first_sale_date, max(full_date) AS last_sale_date,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(count(DISTINCT product_sk) AS BIGINT) AS distinct_products,
       CAST(sum(sale_total_price) AS {_MONEY}) AS total_revenue,
       CAST(date_diff('day', max(full_date), (SELECT max(full_date) FROM sales_view)) AS INTEGER) AS recency_days
FROM sales_view GROUP BY customer_sk
"""
)

SELLER_REVENUE_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT seller_sk, email, revenue, orders_count,
       CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank_by_revenue
FROM (SELECT f.seller_sk, s.email, CAST(sum(f.sale_total_price) AS {_MONEY}) AS revenue,
             CAST(count(*) AS BIGINT) AS orders_count
      FROM fact_sales f JOIN dim_seller s USING (seller_sk) GROUP BY f.seller_sk, s.email)
"""
)

CALENDAR_DATES_SQL = (
    WAREHOUSE_CTES
    + """
SELECT CAST(g.d AS DATE) AS full_date, CAST(year(g.d) AS SMALLINT) AS year_num,
       CAST(month(g.d) AS SMALLINT) AS month_num, CAST(day(g.d) AS SMALLINT) AS day_num,
       CAST(quarter(g.d) AS SMALLINT) AS quarter_num, CAST(isodow(g.d) AS INTEGER) AS day_of_week,
       (dd.full_date IS NOT NULL) AS has_sale
FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS d
      FROM dim_date WHERE full_date IS NOT NULL) g
LEFT JOIN dim_date dd ON dd.full_date = CAST(g.d AS DATE)
"""
)

STORE_MONTHLY_REVENUE_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT store_sk, store_name, CAST(year_num AS SMALLINT) AS year_num, CAST(month_num AS SMALLINT) AS month_num,
       CAST(sum(sale_total_price) AS {_MONEY}) AS revenue, CAST(count(*) AS BIGINT) AS orders_count
FROM sales_view GROUP BY store_sk, store_name, year_num, month_num
"""
)

STORE_WEEKDAY_PROFILE_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT store_sk, store_name, day_of_week, revenue, orders_count,
       CAST(revenue AS DOUBLE) / CAST(CAST(sum(revenue) OVER (PARTITION BY store_sk) AS {_MONEY}) AS DOUBLE)
         AS revenue_share
FROM (
  SELECT store_sk, store_name, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
         CAST(sum(sale_total_price) AS {_MONEY}) AS revenue, CAST(count(*) AS BIGINT) AS orders_count
  FROM sales_view GROUP BY store_sk, store_name, day_of_week
)
"""
)

REVENUE_CUBE_SQL = (
    WAREHOUSE_CTES
    + f"""
SELECT product_category, customer_country, CAST(year_num AS SMALLINT) AS year_num,
       CAST(GROUPING(product_category, customer_country, year_num) AS INTEGER) AS grouping_id,
       CAST(sum(sale_total_price) AS {_MONEY}) AS revenue, CAST(count(*) AS BIGINT) AS orders_count
FROM sales_view GROUP BY CUBE (product_category, customer_country, year_num)
"""
)

_CONTENT = (
    "id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, "
    "customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, seller_first_name, "
    "seller_last_name, seller_email, seller_country, seller_postal_code, product_name, product_category, "
    "product_price, product_quantity, sale_date, sale_customer_id, sale_seller_id, sale_product_id, "
    "sale_quantity, sale_total_price, store_name, store_location, store_city, store_state, store_country, "
    "store_phone, store_email, pet_category, product_weight, product_color, product_size, product_brand, "
    "product_material, product_description, product_rating, product_reviews, product_release_date, "
    "product_expiry_date, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, "
    "supplier_city, supplier_country"
)

RESENT_ROWS_SQL = f"""
SELECT row_id, first_row_id, src_file
FROM (SELECT row_id, src_file, min(row_id) OVER (PARTITION BY {_CONTENT}) AS first_row_id FROM staged_sales)
WHERE row_id <> first_row_id
"""

EMAIL_CASE_CONFLICTS_SQL = f"""
SELECT lower({trim_sql('customer_email')}) AS folded_email, CAST(count(DISTINCT customer_email) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS staged_rows
FROM staged_sales GROUP BY 1 HAVING count(DISTINCT customer_email) >= 2
"""


def _distinct_with_null(x: str) -> str:
    return f"CAST(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"


CUSTOMER_ATTRIBUTE_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT customer_email, CAST(count(*) AS BIGINT) AS staged_rows,
         {_distinct_with_null('customer_first_name')} AS first_names,
         {_distinct_with_null('customer_last_name')} AS last_names,
         {_distinct_with_null(blank_null_sql('customer_country'))} AS countries,
         {_distinct_with_null('customer_pet_name')} AS pet_names
  FROM staged_sales GROUP BY customer_email)
WHERE first_names > 1 OR last_names > 1 OR countries > 1 OR pet_names > 1
"""

DUPLICATE_PRODUCT_MEMBERS_SQL = f"""
SELECT source_product_id, product_name, list_price,
       CAST(count(DISTINCT (coalesce(raw_id, chr(0)), coalesce(raw_price, chr(0)))) AS BIGINT) AS raw_variants,
       CAST(count(*) AS BIGINT) AS staged_rows
FROM (SELECT {int_sql('sale_product_id')} AS source_product_id, product_name, {trim_sql('product_category')} AS cat,
             {blank_null_sql('pet_category')} AS pet, {dec_sql('product_price')} AS list_price,
             product_brand, product_material, product_color, product_size,
             sale_product_id AS raw_id, product_price AS raw_price
      FROM staged_sales WHERE coalesce({trim_sql('product_category')} <> '', FALSE))
GROUP BY source_product_id, product_name, cat, pet, list_price, product_brand, product_material, product_color,
         product_size
HAVING count(DISTINCT (coalesce(raw_id, chr(0)), coalesce(raw_price, chr(0)))) > 1
"""

STORE_REVENUE_FORECAST_SQL = (
    WAREHOUSE_CTES
    + """
SELECT store_sk, CAST(count(*) AS BIGINT) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast
FROM (SELECT store_sk, CAST(12 * year_num + month_num AS DOUBLE) AS x, CAST(sum(sale_total_price) AS DOUBLE) AS y
      FROM sales_view GROUP BY store_sk, year_num, month_num)
GROUP BY store_sk HAVING count(*) >= 2
"""
)

CATEGORY_TREND_FIT_SQL = (
    WAREHOUSE_CTES
    + """
, monthly AS (
    SELECT product_category, 12 * year_num + month_num AS m, CAST(sum(sale_total_price) AS DOUBLE) AS revenue
    FROM sales_view GROUP BY ALL),
points AS (
    SELECT b.product_category, CAST(s.m - b.first_m AS DOUBLE) AS x, coalesce(monthly.revenue, 0.0) AS y
    FROM (SELECT product_category, min(m) AS first_m, max(m) AS last_m FROM monthly GROUP BY ALL) b,
         LATERAL (SELECT unnest(range(b.first_m, b.last_m + 1)) AS m) s
    LEFT JOIN monthly ON monthly.product_category = b.product_category AND monthly.m = s.m),
sums AS (
    SELECT product_category, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
           min(y) AS y_min, max(y) AS y_max
    FROM points GROUP BY ALL),
line AS (
    SELECT *, CASE WHEN n = 1 THEN 0.0 ELSE (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS b FROM sums)
SELECT l.product_category, CAST(l.n AS INTEGER) AS months, (l.sy - l.b * l.sx) / l.n AS intercept, l.b AS slope,
       CASE WHEN l.y_min = l.y_max THEN NULL
            ELSE 1 - sum(power(p.y - ((l.sy - l.b * l.sx) / l.n + l.b * p.x), 2))
                     / sum(power(p.y - l.sy / l.n, 2)) END AS r_squared
FROM line l JOIN points p USING (product_category)
GROUP BY l.product_category, l.n, l.sy, l.sx, l.b, l.y_min, l.y_max
"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    WAREHOUSE_CTES
    + """,
items AS (
  SELECT DISTINCT f.customer_sk, f.date_sk, p.source_product_id AS product
  FROM fact_sales f JOIN dim_product p USING (product_sk)
),
held AS (SELECT product, count(*) AS baskets FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both
  FROM items a JOIN items b USING (customer_sk, date_sk) WHERE a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       CAST(baskets_both * (SELECT count(DISTINCT (customer_sk, date_sk)) FROM items) AS DOUBLE)
         / CAST(a.baskets * b.baskets AS DOUBLE) AS lift
FROM pairs JOIN held a ON a.product = product_a JOIN held b ON b.product = product_b
"""
)
