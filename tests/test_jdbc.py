"""The database-side sales view query and the scan bounds of the JDBC source.

No database server is started: the query a database would evaluate is run by
an in-process DuckDB over the warehouse tables that Spark built and stored, and
must return exactly the rows of the Spark sales view.
"""

from __future__ import annotations

import os

import duckdb
from frames import diff

from salesmart import jobs
from salesmart.plans.sales_view import sales_view
from salesmart.plans.view_query import sales_view_query

WAREHOUSE_TABLES = (
    "dim_country",
    "dim_city",
    "dim_product_category",
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "fact_sales",
)


def test_sales_view_query_equals_spark_view(spark, data_root, scratch):
    for tables_dir in (os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")):
        wh = jobs.warehouse(spark, tables_dir, gated=False)
        con = duckdb.connect()
        out = os.path.join(scratch, os.path.basename(tables_dir))
        for name in WAREHOUSE_TABLES:
            path = os.path.join(out, name)
            wh[name].write.parquet(path)
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        expected = con.sql(sales_view_query()).df()
        actual = sales_view(wh).toPandas()
        assert diff(actual, expected) is None, tables_dir
