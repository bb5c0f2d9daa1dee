"""Declarative constraint checks as DataFrames: NOT NULL, UNIQUE and foreign keys.

Parquet enforces none of them, so the warehouse load computes these counts and
refuses to publish when any is above zero.  Each check is a distributed
aggregate; only the one-row-per-constraint result is small.

* NOT NULL: one pass per table, ``count_if(col IS NULL)`` for every required column.
* UNIQUE: keys containing a NULL never conflict (SQL semantics); a key value held
  by more than one row counts once.
* Foreign keys: the child is aggregated to (key, rows) first, so only
  parent-sized data meets the anti-join, whatever the child's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each of ``columns``, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "null_rows")
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long").alias("null_rows")
    )


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """(table_name, key_columns, duplicate_keys): distinct non-NULL key values held by several rows."""
    key = list(key)
    dupes = df.select(*key).dropna(subset=key).groupBy(*key).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        F.col("duplicate_keys").cast("long"),
    )


def orphan_rows(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_table: str,
                parent_column: str) -> DataFrame:
    """(child, parent, orphan_rows): child rows whose non-NULL key matches no parent row."""
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).count()
    parents = parent.select(F.col(parent_column).alias("_k")).distinct()
    missing = keys.join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("orphan_rows")).select(
        F.lit(f"{child_table}.{column}").alias("child"),
        F.lit(f"{parent_table}.{parent_column}").alias("parent"),
        "orphan_rows",
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
