"""Global numbering and ranking without a single-partition exchange.

A plain ``row_number()``/``rank()`` over a window with no ``PARTITION BY`` moves
every row into one task.  Here the ordering key space is cut into ranges whose
bounds come from a bounded sample; each row's range (bucket) is a pure function
of its own value, so ties share a bucket and recomputation after an executor
loss assigns the same bucket.  Rows are numbered (or ranked) inside their bucket
by an ordinary partitioned window, then shifted by the row count of all earlier
buckets.  Only the sample (about ``samples_per_bucket`` rows per bucket) and one
count per bucket reach the driver.

The result equals the single-partition window exactly:

* :func:`dense_number` equals ``row_number() OVER (ORDER BY k1, k2, ... NULLS FIRST)``
  for a unique key, so surrogate keys are 1..N in natural-key order and do not
  depend on partitioning.
* :func:`rank_desc` equals ``rank() OVER (ORDER BY m DESC NULLS LAST)``.

:func:`number_in_place` numbers rows that are stored in order already.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET = 2_000_000
SAMPLES_PER_BUCKET = 64
MAX_BUCKETS = 1024
_SEED = 20240521


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(
            *[_literal(v, f.dataType).alias(f.name) for v, f in zip(value, dtype.fields, strict=True)]
        )
    return F.lit(value).cast(dtype)


def _bucket_tree(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Bucket index in [lo, hi] for ``key``; bucket i holds bounds[i-1] <= key < bounds[i]."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key < bounds[mid - 1], _bucket_tree(key, bounds, lo, mid - 1)).otherwise(
        _bucket_tree(key, bounds, mid, hi)
    )


def _range_buckets(
    df: DataFrame, key: Column, n: int, rows_per_bucket: int, samples_per_bucket: int
) -> tuple[Column, int]:
    """An expression giving each row its key range, and the number of ranges."""
    wanted = min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket)))
    if wanted <= 1:
        return F.lit(0), 1
    fraction = min(1.0, samples_per_bucket * wanted / n)
    keyed = df.select(key.alias("_k"))
    dtype = keyed.schema["_k"].dataType
    sample = [r["_k"] for r in keyed.sample(False, fraction, _SEED).orderBy("_k").collect()]
    bounds = []
    for i in range(1, wanted):
        v = sample[min(len(sample) - 1, (i * len(sample)) // wanted)] if sample else None
        if v is not None and (not bounds or v != bounds[-1]):
            bounds.append(v)
    if not bounds:
        return F.lit(0), 1
    lits = [_literal(v, dtype) for v in bounds]
    return _bucket_tree(key, lits, 0, len(lits)), len(lits) + 1


def _offsets(df: DataFrame, buckets: int) -> Column | None:
    """Row count of all earlier buckets, as an expression of ``_bucket``."""
    if buckets <= 1:
        return None
    counts = dict(df.groupBy("_bucket").count().collect())
    running, offsets = 0, []
    for b in range(buckets):
        offsets.append(running)
        running += counts.get(b, 0)
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)


def dense_number(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    *,
    start: int = 1,
    rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    samples_per_bucket: int = SAMPLES_PER_BUCKET,
) -> DataFrame:
    """Add ``name`` numbering rows start, start+1, ... in ascending ``order_cols`` order, NULLs first.

    Pass a unique key: rows that tie on ``order_cols`` get distinct numbers in an
    arbitrary order.  The input is scanned up to four times (count unless ``rows``
    is given, sample, bucket counts, result); persist it if it is expensive.
    """
    order_cols = list(order_cols)
    n = df.count() if rows is None else rows
    key = F.struct(*[F.col(c).alias(c) for c in order_cols])
    bucket, buckets = _range_buckets(df, key, n, rows_per_bucket, samples_per_bucket)
    tagged = df.withColumn("_bucket", bucket)
    offset = _offsets(tagged, buckets)
    window = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    number = F.row_number().over(window).cast("long") + F.lit(start - 1)
    if offset is not None:
        number = number + offset
    return tagged.withColumn(name, number).drop("_bucket")


def number_in_place(stored: DataFrame, keep: Column, name: str, *, start: int = 1) -> DataFrame:
    """The rows of ``stored`` that ``keep`` holds for, numbered in ``name`` as they lie: no row moves.

    ``stored`` must be materialised, with its partitions, and the rows in each, in the wanted order.
    """
    kept = stored.where(keep)
    counts = dict(kept.groupBy(F.spark_partition_id()).count().collect())
    offsets = [start]
    for part in range(max(counts, default=0)):
        offsets.append(offsets[-1] + counts.get(part, 0))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.spark_partition_id() + 1)
    # The id of a partition's rows begins with the partition in its upper 31 bits.
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return kept.withColumn(name, offset + within)


def rank_desc(
    df: DataFrame,
    measure: str,
    name: str,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    samples_per_bucket: int = SAMPLES_PER_BUCKET,
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly greater ``measure``; NULLs tie last.

    ``measure`` must be numeric.  Only its distinct values are ranked, each with the number
    of its rows, and the ranks are joined back: rows that tie never meet in one task.
    """
    m = F.col(measure)
    values = df.groupBy(m.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    known = values.where("_value IS NOT NULL")
    bucket, buckets = _range_buckets(known, -F.col("_value"), known.count(), rows_per_bucket, samples_per_bucket)
    tagged = known.withColumn("_bucket", bucket)
    counts = dict(tagged.groupBy("_bucket").agg(F.sum("_rows")).collect())
    offsets = [sum(counts.get(b, 0) for b in range(k)) for k in range(buckets + 1)]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    above = Window.partitionBy("_bucket").orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tagged.select("_value", (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + offset + 1).alias(name))
    last = F.lit(offsets[-1] + 1).cast("long")
    return df.join(ranks, m == F.col("_value"), "left").withColumn(name, F.coalesce(name, last)).drop("_value")
