"""First row per key.

A member of a dimension is described by the whole row with the lowest load order
(``row_id``) among the rows of its key, NULLs included.  ``min_by`` over a struct
is an aggregate with a map-side partial step, so a hot key (one store holding a
tenth of all rows) is reduced to one candidate per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_id", keep_order: bool = False
) -> DataFrame:
    """Keep, for every distinct ``keys`` value, the row with the lowest ``order_col``.

    NULL key values form their own group (``GROUP BY`` semantics).  ``order_col``
    is kept in the output when ``keep_order`` is set.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_first")
    )
    out = picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
    return out if keep_order else out.drop(order_col)
