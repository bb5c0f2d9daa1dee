"""CSV record parsing, quarantine ingest and CSV folder ingest over small made-up exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialize
from salesmart.operators.numbering import number_in_place
from salesmart.schemas import EXPORT_COLUMNS

IDX = {c: i for i, c in enumerate(EXPORT_COLUMNS)}


def _fields(**overrides) -> list[str]:
    """Made-up export fields of one sale (already CSV-encoded text), with some overridden."""
    f = [f"v{i}" for i in range(len(EXPORT_COLUMNS))]
    for c in ("customer_email", "seller_email", "store_email", "supplier_email"):
        f[IDX[c]] = f"{c.split('_')[0]}@example.test"
    f[IDX["sale_date"]] = "3/14/2021"
    f[IDX["sale_total_price"]] = "12.50"
    for c, v in overrides.items():
        f[IDX[c]] = v
    return f


def _record(**overrides) -> str:
    return ",".join(_fields(**overrides))


RECORDS = {
    "plain": (_record(), "ok"),
    "quoted comma and newline": (_record(product_description='"soft, warm\nand ""cosy"""'), "ok"),
    "empty string is not missing": (_record(customer_email='""'), "ok"),
    "unterminated": (_record(product_name='"never closed'), "unterminated_quote"),
    "short": (",".join(_fields()[:49]), "field_count"),
    "long": (_record() + ",extra", "field_count"),
    "stray quote": (_record(product_name='ab"c"'), "field_count"),
    "no store email": (_record(store_email=""), "missing_email"),
    "bad date": (_record(sale_date="2/30/2021"), "bad_sale_date"),
    "two-digit year": (_record(sale_date="2/3/21"), "bad_sale_date"),
    "blank date is allowed": (_record(sale_date=""), "ok"),
    "blank total": (_record(sale_total_price='"  "'), "missing_total"),
}


def _write(folder: str, name: str, records: list[str]) -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(",".join(EXPORT_COLUMNS) + "\r\n")
        for r in records:
            f.write(r + "\r\n")


def test_stored_rows_are_numbered_where_they_lie(spark):
    rows = materialize(spark.range(0, 40, numPartitions=8))
    kept = number_in_place(rows, F.col("id") % 3 == 0, "n", start=5).where("id >= 0")
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in kept.orderBy("id").collect()] == [(3 * k, k + 5) for k in range(14)]
    few = number_in_place(rows, F.col("id") > 37, "n")
    assert sorted(map(tuple, few.collect())) == [(38, 1), (39, 2)]
    assert number_in_place(rows, F.col("id") < 0, "n").count() == 0
