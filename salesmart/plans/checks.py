"""Data-quality reports and the gate that stops a bad load before anything is published.

A load is refused when a required column holds a NULL (this includes an
unparseable, non-blank sale date, which yields a NULL date member, a kept sale
without quantity or total, and a winning store or supplier row without a name),
when a declared key is duplicated, or when a foreign key has no parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank
from salesmart.functions.typing import to_decimal, typed_value
from salesmart.operators.constraints import duplicate_keys, null_counts, orphan_rows, union_all
from salesmart.operators.lookup import sized
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import EMAIL_COLUMNS, MART_REVENUE_COLUMN, TYPED_COLUMNS, WAREHOUSE, WAREHOUSE_ORDER

STAGING_TABLE = "staged_sales"


class LoadCheckError(RuntimeError):
    """Raised when a constraint check fails; nothing has been published."""


def not_null_report(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column of staging and the warehouse."""
    parts = [null_counts(staged, STAGING_TABLE, EMAIL_COLUMNS)]
    for name in WAREHOUSE_ORDER:
        parts.append(null_counts(wh[name], name, WAREHOUSE[name].not_null))
    return union_all(parts)


def unique_report(wh: Warehouse) -> DataFrame:
    """(table_name, key_columns, duplicate_keys) for every surrogate and unique key."""
    parts = []
    for name in WAREHOUSE_ORDER:
        spec = WAREHOUSE[name]
        for key in ((spec.surrogate_key,),) + spec.unique_keys:
            parts.append(duplicate_keys(wh[name], name, key))
    return union_all(parts)


def foreign_key_report(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """(child, parent, orphan_rows) for the warehouse's fourteen relationships."""
    parts = []
    for name in WAREHOUSE_ORDER:
        for column, parent, parent_column in WAREHOUSE[name].references:
            parent_df = staged if parent == STAGING_TABLE else wh[parent]
            parts.append(orphan_rows(wh[name], name, column, parent_df, parent, parent_column))
    return union_all(parts)


def validate(staged: DataFrame, wh: Warehouse) -> None:
    """Raise :class:`LoadCheckError` listing every failed constraint (one job computes all three reports)."""
    nulls = not_null_report(staged, wh).where("null_rows > 0").select(
        F.format_string("%s.%s: %d NULL rows", "table_name", "column_name", "null_rows").alias("problem")
    )
    dupes = unique_report(wh).where("duplicate_keys > 0").select(
        F.format_string("%s(%s): %d duplicated keys", "table_name", "key_columns", "duplicate_keys").alias("problem")
    )
    orphans = foreign_key_report(staged, wh).where("orphan_rows > 0").select(
        F.format_string("%s -> %s: %d orphan rows", "child", "parent", "orphan_rows").alias("problem")
    )
    problems = sorted(r.problem for r in union_all([nulls, dupes, orphans]).collect())
    if problems:
        raise LoadCheckError("warehouse load refused: " + "; ".join(problems))


def check_sale_dates(staged: DataFrame) -> None:
    """Raise when a non-blank sale date does not parse (the date dimension would get a NULL member)."""
    bad = staged.where(~is_blank("sale_date") & typed_value("sale_date").isNull()).select("row_id", "sale_date")
    sample = bad.limit(5).collect()
    if sample:
        shown = ", ".join(f"row {r.row_id}: {r.sale_date!r}" for r in sample)
        raise LoadCheckError(f"unparseable sale dates ({shown})")


def warehouse_row_counts(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Staged rows, fact rows and customers, as labelled text values."""
    parts = [
        staged.agg(F.count(F.lit(1)).alias("n")).select(F.lit("mock_data rows").alias("check_name"), "n"),
        wh["fact_sales"].agg(F.count(F.lit(1)).alias("n")).select(F.lit("fact_sales rows").alias("check_name"), "n"),
        wh["dim_customer"].agg(F.count(F.lit(1)).alias("n")).select(F.lit("dim_customer").alias("check_name"), "n"),
    ]
    return union_all(parts).select("check_name", F.col("n").cast("string").alias("value"))


def revenue_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """'OK' when fact and staged revenue differ by less than 0.01; an empty side gives 'FAIL'."""
    staged_sum = staged.agg(F.sum(to_decimal("sale_total_price")).alias("staged"))
    fact_sum = fact.agg(F.sum("sale_total_price").alias("fact"))
    both = staged_sum.crossJoin(fact_sum)
    ok = F.abs(F.col("fact") - F.col("staged")) < F.lit(0.01)
    return both.select(F.when(F.coalesce(ok, F.lit(False)), "OK").otherwise("FAIL").alias("revenue_match"))


def cast_failure_counts(staged: DataFrame) -> DataFrame:
    """Per typed export column: non-blank values and those among them that do not type."""
    aggs = []
    for c in TYPED_COLUMNS:
        present = ~is_blank(c)
        aggs.append(F.count_if(present).alias(f"{c}__n"))
        aggs.append(F.count_if(present & typed_value(c).isNull()).alias(f"{c}__f"))
    wide = staged.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_blank"),
                             F.col(f"{c}__f").alias("failed"))
                    for c in TYPED_COLUMNS
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        "r.column_name",
        F.col("r.non_blank").cast("long").alias("non_blank"),
        F.col("r.failed").cast("long").alias("failed"),
    )


def dropped_sales_report(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Every staged row without a fact row, with the first reason it is lost."""
    kept = wh["fact_sales"].select(F.col("source_row_id").alias("row_id"))
    return _with_reason(staged.join(kept, "row_id", "left_anti"), wh).select("row_id", "reason")


def unresolved_sales(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """The staged rows that lack nothing but a store or supplier; they never move to be found."""
    found = _with_reason(staged, wh).where(F.col("reason").isin("store_unresolved", "supplier_unresolved"))
    return found.select(*staged.columns)


def _with_reason(lost: DataFrame, wh: Warehouse) -> DataFrame:
    """``lost`` with the first reason why a row can't have a fact."""
    stores = sized(wh["dim_store"].select(F.col("email").alias("store_email"), F.lit(True).alias("_store")),
                   wh.rows.get("dim_store"))
    suppliers = sized(
        wh["dim_supplier"].select(F.col("email").alias("supplier_email"), F.lit(True).alias("_supplier")),
        wh.rows.get("dim_supplier"),
    )
    lost = lost.join(stores, "store_email", "left").join(suppliers, "supplier_email", "left")
    no_product = (
        typed_value("sale_product_id").isNull()
        | F.col("product_name").isNull()
        | typed_value("product_price").isNull()
    )
    reason = (
        F.when(is_blank("sale_date"), "blank_sale_date")
        .when(is_blank("product_category"), "blank_category")
        .when(no_product, "no_product")
        .when(F.col("_store").isNull(), "store_unresolved")
        .when(F.col("_supplier").isNull(), "supplier_unresolved")
        .otherwise("unresolved")
    )
    return lost.withColumn("reason", reason)


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Total rows of each mart."""
    return union_all(
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name, df in marts.items()
    )


def mart_section_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Rows per section of the product and customer marts, ordered by section."""
    both = union_all(marts[m].select("section") for m in ("mart_product_sales", "mart_customer_sales"))
    return both.groupBy("section").agg(F.count(F.lit(1)).cast("long").alias("rows")).orderBy("section")


def section_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, section, row_count, revenue_total) for every mart section."""
    return union_all(
        df.groupBy("section")
        .agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.sum(MART_REVENUE_COLUMN[name]).cast("decimal(38,2)").alias("revenue_total"),
        )
        .select(F.lit(name).alias("mart"), "section", "row_count", "revenue_total")
        for name, df in marts.items()
    )
