"""The warehouse tables and the sales view equal their reference SQL, keys included."""

from __future__ import annotations

import os

import pytest
from frames import diff
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.sources import tables
from salesmart.sources.staging import read_staged

TABLES = [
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
]


@pytest.fixture(scope="module")
def built(spark, sf01):
    wh = jobs.warehouse(spark, sf01)
    return wh


def test_fact_with_missing_measures_is_refused(spark, data_root):
    with pytest.raises(Exception, match="fact_sales.sale_(quantity|total_price) must not be NULL"):
        jobs.fact_sales(spark, os.path.join(data_root, "odd")).toPandas()


def _staged_with(spark, tables_dir, **replaced):
    """The staged rows with whole columns replaced by one value (made up to break the load)."""
    rows = read_staged(spark, tables_dir)
    for column, value in replaced.items():
        rows = rows.withColumn(column, F.lit(value).cast("string"))
    return rows
