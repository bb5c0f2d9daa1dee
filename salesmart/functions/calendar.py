"""Calendar expressions: date parts, month labels and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column


def date_parts(d: Column | str) -> list[Column]:
    """Year, month, day of month and quarter of a date, as smallints."""
    d = as_column(d)
    return [
        F.year(d).cast("smallint").alias("year_num"),
        F.month(d).cast("smallint").alias("month_num"),
        F.dayofmonth(d).cast("smallint").alias("day_num"),
        F.quarter(d).cast("smallint").alias("quarter_num"),
    ]


def period_label(year: Column | str, month: Column | str | None = None) -> Column:
    """``2021-3`` for a month (no zero padding) and ``2021`` for a year; a NULL month is skipped."""
    parts = [as_column(year).cast("string")]
    if month is not None:
        parts.append(as_column(month).cast("string"))
    return F.concat_ws("-", *parts)


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: ``12 * year + month``; consecutive calendar months differ by one."""
    return as_column(year).cast("int") * 12 + as_column(month).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(as_column(d), "month")
