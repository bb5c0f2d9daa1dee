"""Column expressions: trimming, lenient typing, calendar parts and money."""

from salesmart.functions.calendar import date_parts, month_index, month_start, period_label
from salesmart.functions.money import mean_money, money
from salesmart.functions.text import as_column, blank_to_null, fold_email, is_blank, trim_spaces
from salesmart.functions.typing import to_date_mdy, to_decimal, to_int, typed_staging, typed_value

__all__ = [
    "as_column",
    "blank_to_null",
    "date_parts",
    "fold_email",
    "is_blank",
    "mean_money",
    "money",
    "month_index",
    "month_start",
    "period_label",
    "to_date_mdy",
    "to_decimal",
    "to_int",
    "trim_spaces",
    "typed_staging",
    "typed_value",
]
