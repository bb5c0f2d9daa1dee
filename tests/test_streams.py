"""Streams over a backlog of small made-up export files: few batches, and the same rows however they are cut."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from salesmart.schemas import EXPORT_COLUMNS
from salesmart.streaming import export_stream as es

#: Made up: (sale date, total, store) of one sale per file, in order of arrival.
SALES = [
    ("1/10/2021", "10.00", "a"), ("6/1/2021", "5.00", "b"), ("1/11/2021", "7.00", "a"), ("6/1/2021", "5.00", "b"),
    ("6/2/2021", "1.50", "a"), ("2/1/2021", "2.00", "b"), ("", "9.00", "a"), ("6/1/2021", "3.00", "b"),
]
LIMITS = {"one batch": {"bytes_per_batch": 1 << 30}, "a batch a file": {"files_per_batch": 1}}


def _stream(spark, scratch, limit):
    """The made-up files as a stream; the handler's folder and the checkpoint lie beside them."""
    folder = os.path.join(scratch, "in")
    columns = ["row_id", "src_file", "loaded_at", *EXPORT_COLUMNS]
    schema = "row_id long, src_file string, loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    for n, (date, total, store) in enumerate(SALES):
        sale = dict.fromkeys(EXPORT_COLUMNS, "x") | {"sale_date": date, "sale_total_price": total, "store_email": store}
        sale |= {"row_id": n, "src_file": f"f{9 - n}", "loaded_at": dt.datetime(2022, 1, 1 + n)}
        part = os.path.join(scratch, f"part{n}")
        rows = spark.createDataFrame([tuple(sale[c] for c in columns)], schema)
        rows.coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        written = next(x for x in os.listdir(part) if x.startswith("part"))
        landed = os.path.join(folder, f"{n}.parquet")
        os.link(os.path.join(part, written), landed)
        os.utime(landed, (1_700_000_000 + n,) * 2)
    return es.file_stream(spark, folder, rows.schema, **LIMITS[limit])


def _run(spark, scratch, limit, handler_type):
    handler = handler_type(os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    es.run_available(_stream(spark, scratch, limit), checkpoint, handler)
    done = [x for x in os.listdir(os.path.join(checkpoint, "commits")) if x.isdigit()]
    assert len(done) == (1 if limit == "one batch" else len(SALES))
    return handler


@pytest.mark.parametrize("limit", LIMITS)
def test_late_sales_of_a_backlog(spark, scratch, limit):
    late = _run(spark, scratch, limit, es.MonthlyRevenue).late_rows(spark).collect()
    assert sorted((r.row_id, r.watermark_date) for r in late) == [(2, dt.date(2021, 3, 3)), (5, dt.date(2021, 3, 4))]


@pytest.mark.parametrize("handler_type", [es.MonthlyRevenue, es.StoreDailyRevenue])
def test_revenue_reads_only_its_columns(spark, scratch, handler_type):
    seen = []

    class Watched(handler_type):
        def __call__(self, batch, batch_id):
            seen.append(set(batch.columns))
            super().__call__(batch, batch_id)

    _run(spark, scratch, "one batch", Watched)
    assert seen == [{"row_id", "src_file", "loaded_at", "store_email", "sale_date", "sale_total_price"}]


@pytest.mark.parametrize("limit", LIMITS)
def test_monthly_revenue_of_a_backlog(spark, scratch, limit):
    months = _run(spark, scratch, limit, es.MonthlyRevenue).monthly(spark).collect()
    assert sorted((r.month_num, float(r.revenue), r.orders_count) for r in months) == [(1, 10.0, 1), (6, 14.5, 4)]


@pytest.mark.parametrize("limit", LIMITS)
def test_store_days_of_a_backlog(spark, scratch, limit):
    days = _run(spark, scratch, limit, es.StoreDailyRevenue).table(spark).collect()
    assert sorted((r.store_email, str(r.sale_date), float(r.revenue), r.orders_count) for r in days) == [
        ("a", "2021-01-10", 10.0, 1), ("a", "2021-01-11", 7.0, 1), ("a", "2021-06-02", 1.5, 1),
        ("b", "2021-02-01", 2.0, 1), ("b", "2021-06-01", 13.0, 3),
    ]


@pytest.mark.parametrize("limit", LIMITS)
def test_first_arrivals_of_a_backlog(spark, scratch, limit):
    # Row 3 repeats row 1, whose file has the later name.
    kept = _run(spark, scratch, limit, es.FirstArrivals).table(spark).collect()
    assert sorted(r.row_id for r in kept) == [0, 1, 2, 4, 5, 6, 7]
