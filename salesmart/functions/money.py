"""Money expressions.

Sums are published as decimal(18,2); under ANSI mode a sum that does not fit
raises instead of wrapping.  Means follow decimal averaging: the exact mean is
rounded half up to 6 places, then half up to 2 (a mean of 10.005 gives 10.01).
Re-aggregated means are always computed from carried sums and counts, never as
averages of averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column


def money(c: Column | str) -> Column:
    """Cast to the published money type, decimal(18,2)."""
    return as_column(c).cast("decimal(18,2)")


def mean_money(total: Column | str, count: Column | str) -> Column:
    """Mean of a decimal(*,2) measure from its sum and count: half up to 6 places, then to 2.

    Dividing decimal(38,2) by decimal(20,0) yields scale 6 with half-up rounding,
    which is the first rounding; ``round`` performs the second.
    """
    q = as_column(total).cast("decimal(38,2)") / as_column(count).cast("decimal(20,0)")
    return F.round(q, 2).cast("decimal(18,2)")
