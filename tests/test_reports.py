"""The load reports count planted faults as a plain count over the same rows does."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.lookup import sized
from salesmart.plans import checks, marts
from salesmart.plans.warehouse import WAREHOUSE, WAREHOUSE_ORDER, Warehouse, product_members
from salesmart.sources.staging import read_staged


@pytest.fixture(scope="module")
def stored(spark, sf001):
    """The warehouse tables, written once."""
    root = tempfile.mkdtemp(prefix="salesmart-test-", dir="/tmp")
    built = jobs.warehouse(spark, sf001)
    for name in WAREHOUSE_ORDER:
        built[name].write.parquet(f"{root}/{name}")
    return Warehouse(tables={name: spark.read.parquet(f"{root}/{name}") for name in WAREHOUSE_ORDER})


@pytest.fixture(scope="module")
def faulty(stored):
    """The same tables with repeated sales, a lost store and customers without an email, all planted here."""
    tables = dict(stored.tables)
    first = F.col("source_row_id") < 40
    tables["fact_sales"] = tables["fact_sales"].union(tables["fact_sales"].where(first))
    tables["dim_store"] = tables["dim_store"].where(F.col(WAREHOUSE["dim_store"].surrogate_key) != 1)
    few = F.col(WAREHOUSE["dim_customer"].surrogate_key) <= 3
    tables["dim_customer"] = tables["dim_customer"].withColumn("email", F.when(~few, F.col("email")))
    return Warehouse(tables=tables)


@pytest.fixture(scope="module")
def plain(faulty):
    return {name: faulty[name].toPandas() for name in WAREHOUSE_ORDER}


def test_null_report(spark, sf001, faulty, plain):
    found = checks.not_null_report(read_staged(spark, sf001), faulty).where("table_name != 'staged_sales'").collect()
    wanted = {(t, c): int(plain[t][c].isna().sum()) for t in WAREHOUSE_ORDER for c in WAREHOUSE[t].not_null}
    assert {(r.table_name, r.column_name): r.null_rows for r in found} == wanted
    assert wanted["dim_customer", "email"] == 3 and sum(wanted.values()) == 3


def test_unique_report(faulty, plain):
    wanted = {}
    for name in WAREHOUSE_ORDER:
        for key in ((WAREHOUSE[name].surrogate_key,), *WAREHOUSE[name].unique_keys):
            rows = plain[name][list(key)].dropna()
            wanted[name, ",".join(key)] = int((rows.groupby(list(key)).size() > 1).sum())
    assert {(r.table_name, r.key_columns): r.duplicate_keys for r in checks.unique_report(faulty).collect()} == wanted
    assert wanted["fact_sales", WAREHOUSE["fact_sales"].surrogate_key] > 0


def test_foreign_key_report(spark, sf001, faulty, plain):
    staged = read_staged(spark, sf001)
    parents = {**plain, "staged_sales": staged.select("row_id").toPandas()}
    wanted = {}
    for name in WAREHOUSE_ORDER:
        for column, parent, key in WAREHOUSE[name].references:
            lost = ~plain[name][column].dropna().isin(parents[parent][key])
            wanted[f"{name}.{column}", f"{parent}.{key}"] = int(lost.sum())
    found = checks.foreign_key_report(staged, faulty).collect()
    assert {(r.child, r.parent): r.orphan_rows for r in found} == wanted
    assert sum(n > 0 for n in wanted.values()) == 1


def test_row_counts_revenue_and_lost_sales(spark, sf001, stored, faulty, plain):
    staged = read_staged(spark, sf001)
    counts = {r.check_name: int(r.value) for r in checks.warehouse_row_counts(staged, faulty).collect()}
    sizes = [staged.count(), len(plain["fact_sales"]), len(plain["dim_customer"])]
    assert counts == dict(zip(["mock_data rows", "fact_sales rows", "dim_customer"], sizes, strict=True))

    sold = staged.join(stored["fact_sales"].select(F.col("source_row_id").alias("row_id")), "row_id", "left_semi")
    assert checks.revenue_reconciliation(sold, stored["fact_sales"]).first()[0] == "OK"
    assert checks.revenue_reconciliation(sold, faulty["fact_sales"]).first()[0] == "FAIL"
    assert checks.revenue_reconciliation(sold.limit(0), stored["fact_sales"]).first()[0] == "FAIL"

    kept = set(plain["fact_sales"]["source_row_id"])
    rows = staged.select("row_id", "sale_date").collect()
    lost = {r.row_id: r.reason for r in checks.dropped_sales_report(staged, stored).collect()}
    assert set(lost) == {r.row_id for r in rows} - kept
    undated = {r.row_id for r in rows if not (r.sale_date or "").strip()}
    assert {i for i, reason in lost.items() if reason == "blank_sale_date"} == undated


def test_mart_counts(stored):
    built = {name: df.select("section").toPandas()["section"] for name, df in marts.build_all_marts(stored).items()}
    frames = marts.build_all_marts(stored)
    assert {r.mart: r.rows for r in checks.mart_row_counts(frames).collect()} == {n: len(s) for n, s in built.items()}
    both = [*built["mart_product_sales"], *built["mart_customer_sales"]]
    assert [(r.section, r.rows) for r in checks.mart_section_counts(frames).collect()] == sorted(Counter(both).items())


def test_cast_failures(spark, sf001):
    # Planted: an impossible date, a price that is no number and a blank one.
    staged = read_staged(spark, sf001).limit(20)
    clean = {r.column_name: (r.non_blank, r.failed) for r in checks.cast_failure_counts(staged).collect()}
    bad = staged.limit(1).withColumns({"sale_date": F.lit("2/30/2021"), "product_price": F.lit("cheap"), "sale_total_price": F.lit(" ")})
    found = {r.column_name: (r.non_blank, r.failed) for r in checks.cast_failure_counts(bad).collect()}
    assert clean["product_price"] == (20, 0)
    assert (found["sale_date"], found["product_price"], found["sale_total_price"]) == ((1, 1), (1, 1), (0, 0))


def test_foreign_keys_are_counted_over_a_fact_computed_once(spark, sf001):
    report = jobs.check_foreign_keys(spark, sf001)
    plan = report._jdf.queryExecution().analyzed().toString()
    # The seven relationships of the fact read its stored rows.
    assert plan.count("LogicalRDD") == 7
    assert [r.orphan_rows for r in report.collect()] == [0] * 14


def test_foreign_keys_are_counted_whatever_the_sales_totals(spark, sf001, scratch):
    # Made up: no sale has a total.
    rows = spark.read.parquet(f"{sf001}/staged_sales.parquet").withColumn("sale_total_price", F.lit(None).cast("string"))
    rows.write.parquet(f"{scratch}/staged_sales.parquet")
    assert [r.orphan_rows for r in jobs.check_foreign_keys(spark, scratch).collect()] == [0] * 14


def test_large_lookups_are_not_broadcast(spark):
    def hinted(rows: int) -> bool:
        return "broadcast" in sized(spark.range(1), rows)._jdf.queryExecution().analyzed().toString()

    assert hinted(1000) and not hinted(1_000_000)


def test_only_rows_that_describe_a_product_are_typed_whole(spark, sf001):
    staged = jobs.staged(spark, sf001)
    categories = jobs.dim_product_category(spark, sf001)
    plan = product_members(staged, categories)._jdf.queryExecution().optimizedPlan().toString()
    assert "product_release_date" in plan[plan.index("min_by"):]
    assert not re.search("(?<!product_)release_date", plan[plan.index("min_by"):])
