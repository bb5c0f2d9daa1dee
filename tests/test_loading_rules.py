"""Rules that keep rows and values from being lost on their way in: typing, records, files, ranks."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from salesmart.functions.typing import to_date_mdy, to_decimal, to_int
from salesmart.operators.numbering import rank_desc
from salesmart.plans import checks
from salesmart.plans.marts import conform
from salesmart.plans.warehouse import build_warehouse_tables
from salesmart.schemas import EXPORT_COLUMNS, MARTS
from salesmart.sources.staging import read_staged
from salesmart.streaming.export_stream import file_stream, run_available

# A made-up export record: every field its number, but for a date, a total and the emails.
FIELDS = {c: str(i) for i, c in enumerate(EXPORT_COLUMNS)} | {"sale_date": "1/2/2021", "sale_total_price": "5.00"}


def test_a_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12\n", "12.5\n", "1/2/2021\n"), ("12", "12.5", "1/2/2021")], "a string, b string, c string")
    found = df.select(to_int("a").isNull(), to_decimal("b").isNull(), to_date_mdy("c").isNull()).collect()
    assert [tuple(r) for r in found] == [(True,) * 3, (False,) * 3]


def test_streams_read_files_older_than_those_before(spark, scratch):
    folder, checkpoint, out = (os.path.join(scratch, x) for x in ("in", "checkpoint", "out"))
    seen = spark.range(0).toDF("n")
    for n, days in ((1, 0), (2, 10), (3, 0)):
        spark.range(n, n + 1).toDF("n").coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.startswith("part") and os.path.getmtime(path) > time.time() - 86400 and days:
                if spark.read.parquet(path).first()["n"] == n:
                    os.utime(path, (time.time() - days * 86400,) * 2)
        stream = file_stream(spark, folder, seen.schema)
        run_available(stream, checkpoint, handler=lambda df, _: df.write.mode("append").parquet(out))
    assert sorted(r["n"] for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_ranks_equal_a_plain_window_with_ties_and_nulls(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 40).alias("m"))
    df.createOrReplaceTempView("measured")
    expected = spark.sql("SELECT id, m, rank() OVER (ORDER BY m DESC NULLS LAST) AS r FROM measured")
    for rows in (3, 2_000_000):
        found = rank_desc(df, "m", "r", rows_per_bucket=rows)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_values_that_do_not_fit_a_mart_fail_in_any_session(spark):
    row = spark.range(1).select(
        *(F.lit("x" if f.name == "section" else None).cast("string").alias(f.name) for f in MARTS["mart_time_sales"])
    )
    assert conform(row, "mart_time_sales").count() == 1
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            conform(row.withColumn("month_num", F.lit(300)), "mart_time_sales").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sales_without_a_store_are_found_where_they_lie(spark, sf001, capsys):
    staged = read_staged(spark, sf001)
    lost_store = F.when(F.col("row_id") % 7 != 0, F.col("store_email")).otherwise("nobody@example.test")
    # Made up: every seventh sale names a store that has no country.
    staged = staged.withColumns(
        {"store_country": F.when(F.col("row_id") % 7 != 0, F.col("store_country")), "store_email": lost_store}
    )
    wh = build_warehouse_tables(staged)
    found = checks.unresolved_sales(staged, wh)
    reasons = checks.dropped_sales_report(staged, wh).where("reason IN ('store_unresolved', 'supplier_unresolved')")
    expected = sorted(r.row_id for r in reasons.collect())
    assert expected and sorted(r.row_id for r in found.collect()) == expected
    capsys.readouterr()
    found.explain("simple")
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("row_id" in line for line in joins)
