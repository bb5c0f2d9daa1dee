"""Mart sections equal their reference SQL; every section's revenue adds up to the fact's."""

from __future__ import annotations

import pytest
from frames import diff, duck
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import marts, marts_sql

SECTIONS = {
    "product_detail": marts_sql.PRODUCT_DETAIL_SQL,
    "category_revenue": marts_sql.CATEGORY_REVENUE_SQL,
    "customer_detail": marts_sql.CUSTOMER_DETAIL_SQL,
    "country_distribution": marts_sql.COUNTRY_DISTRIBUTION_SQL,
    "monthly_trend": marts_sql.MONTHLY_TREND_SQL,
    "yearly_trend": marts_sql.YEARLY_TREND_SQL,
    "store_detail": marts_sql.STORE_DETAIL_SQL,
    "supplier_detail": marts_sql.SUPPLIER_DETAIL_SQL,
    "product_quality": marts_sql.PRODUCT_QUALITY_SQL,
}


@pytest.fixture(scope="module")
def built(spark, sf01):
    return jobs.warehouse(spark, sf01)


@pytest.mark.parametrize("section", sorted(SECTIONS))
def test_section_matches_reference(built, sf01, section):
    actual = getattr(marts, section)(built)
    expected = duck(sf01).sql(SECTIONS[section]).df()
    assert diff(actual.toPandas(), expected) is None


def test_sections_conserve_revenue(built):
    total = built["fact_sales"].agg(F.sum("sale_total_price")).first()[0]
    for name, df in marts.build_all_marts(built).items():
        col = "total_revenue" if name == "mart_customer_sales" else "revenue"
        for row in df.groupBy("section").agg(F.sum(col).alias("r")).collect():
            assert row.r == total, (name, row.section)


def test_published_schema_is_declared(built):
    for name, df in marts.build_all_marts(built).items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in marts.MARTS[name].fields
        ]
