"""Lookups against dimensions, broadcast only behind a checked size.

Small dimensions (countries, categories, dates, and stores in practice) are
joined by broadcast so the large side is never shuffled for them.  The decision
is made on a counted row total against an explicit limit: a dimension that grows
with the data (customers, products) falls back to a shuffled join, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast (a few tens of MB of keys).  The driver builds
# every broadcast table of a query in its own memory, often several at once.
BROADCAST_ROW_LIMIT = 200_000


def sized(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count (counted if not given) is within ``limit``."""
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df
