"""Relational databases over JDBC: parallel table scans, query scans, appends and refreshes.

The warehouse does not need a database (Parquet is the default store), but a
team that keeps staging in PostgreSQL or publishes marts to a column store
reads and writes them here.  Every function takes the JDBC URL and connection
options from the caller; nothing is read from the environment.

Scale notes:

* A table scan is split into ``num_partitions`` range reads on a numeric key
  column (``row_id`` for staging).  The bounds come from one MIN/MAX query the
  database answers from its index, so only two numbers reach the driver.
  Spark sends rows below the lower bound (and NULL keys) to the first range
  and rows above the upper bound to the last, so each row is read exactly once
  whatever the bounds and the partition count.
* A query scan hands the whole SQL text to the database, which evaluates its
  joins next to the data; Spark then reads the result in one stream (a query
  result has no key to split on).  Use it for results much smaller than their
  inputs.
* Writes go out from every partition in parallel batches; ``num_partitions``
  caps the number of concurrent connections the database sees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.view_query import sales_view_query

# Rows fetched per round trip on reads and rows sent per batch on writes.
FETCH_SIZE = 10_000
BATCH_SIZE = 10_000


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("fetchsize", str(FETCH_SIZE))
        # TIMESTAMP WITHOUT TIME ZONE stays a local timestamp, unshifted by the session zone.
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def read_query(spark: SparkSession, url: str, sql: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``sql``, evaluated by the database."""
    return _reader(spark, url, options).option("query", sql).load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               options: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of a numeric key column, answered by the database; None for an empty table."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", options).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel range reads on ``partition_column``.

    Without a partition column (or for an empty table) the table is read in one stream.
    """
    reader = _reader(spark, url, options).option("dbtable", table)
    bounds = key_bounds(spark, url, table, partition_column, options) if partition_column else None
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, min(num_partitions, hi - lo + 1))))
        .load()
    )


def read_staging(spark: SparkSession, url: str, table: str = "staged_sales", num_partitions: int = 8,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """The staging table, split on ``row_id`` ranges."""
    return read_table(spark, url, table, "row_id", num_partitions, options)


def read_sales_view(spark: SparkSession, url: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """The sales view as the database computes it from the stored warehouse tables."""
    return read_query(spark, url, sales_view_query(), options)


def _writer(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None, num_partitions: int | None):
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(BATCH_SIZE))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def append(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Append rows to an existing table.

    Pass ``columns`` to send only those; the database fills the others (such as
    an identity key column) from their defaults.
    """
    out = df.select(*columns) if columns else df
    _writer(out, url, table, options, num_partitions).mode("append").save()


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace a table's rows and keep its declared columns, types and keys (truncate, then insert).

    Conform ``df`` to the table's schema first; the database rejects values that do not fit.
    """
    _writer(df, url, table, options, num_partitions).mode("overwrite").option("truncate", "true").save()
