"""Lenient, fixed rules for typing export text.

Exports are text, so every number and date is parsed once, with rules that never
raise: a blank or malformed value becomes NULL.  The rules are explicit regular
expressions guarding ``try_cast``/``try_to_date``, because Spark's own casts accept
forms the export never means (``1e3``, tab padding, two-digit years).

* Integer: optional sign and digits; a fractional part after a dot is dropped
  (``12.7`` gives 12); outside the int range gives NULL.
* Decimal: digits with an optional dot part, rounded half up to the scale
  (``1.005`` gives 1.01); commas, currency signs or exponents give NULL.
* Date: month/day/4-digit year, zero-padded or not, a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import as_column, trim_spaces
from salesmart.schemas import DATE_COLUMNS, DECIMAL_COLUMNS, INT_COLUMNS

_INT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def to_int(c: Column | str) -> Column:
    """Export text to int under the integer rule."""
    t = trim_spaces(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_INT_PATTERN), whole.try_cast("int"))


def to_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Export text to decimal(precision, scale), rounding half up."""
    t = trim_spaces(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def to_date_mdy(c: Column | str) -> Column:
    """Export month/day/year text to a date; anything else, or an impossible date, gives NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def typed_value(name: str, c: Column | str | None = None) -> Column:
    """The typed value of export column ``name`` (read from ``c`` when given)."""
    src = as_column(c if c is not None else name)
    if name in INT_COLUMNS:
        return to_int(src)
    if name in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[name]
        return to_decimal(src, p, s)
    if name in DATE_COLUMNS:
        return to_date_mdy(src)
    raise KeyError(f"{name} is not a typed export column")


def typed_staging(staged: DataFrame) -> DataFrame:
    """One row per staged row: ``row_id`` and every typed export column (``id`` becomes ``sale_id``)."""
    cols = [F.col("row_id")]
    for name in INT_COLUMNS + tuple(DECIMAL_COLUMNS) + DATE_COLUMNS:
        cols.append(typed_value(name).alias("sale_id" if name == "id" else name))
    return staged.select(*cols)
