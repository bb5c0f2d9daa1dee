"""Text clean-up expressions.

Exports pad values with spaces, so comparisons trim them.  Only the space
character (U+0020) is trimmed: a tab or line break is part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces; tabs and line breaks are kept."""
    return F.trim(as_column(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn the empty result into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces (never NULL itself)."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def fold_email(c: Column | str) -> Column:
    """Case-folded, trimmed email: the form in which two raw emails likely name one person."""
    return F.lower(trim_spaces(c))
