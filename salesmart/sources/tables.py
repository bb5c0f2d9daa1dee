"""Published tables as versioned Parquet folders with a commit log.

Parquet has no multi-table transaction, so publishing is two-phase:

1. every table of a build is written to a new folder ``<root>/<table>/version=<v>``
   (optionally split into ``section=<x>`` subfolders);
2. one commit record naming those tables and ``v`` is appended to
   ``<root>/_commits``.

Readers resolve a table to the newest committed version, so a build that fails
while computing or writing leaves the earlier tables in place, and a rerun
replaces tables instead of appending to them.  Nothing is deleted: old versions
stay on disk until the operator removes them, and a crashed write leaves only an
uncommitted folder that no reader sees.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.parallel import run_all

_COMMIT_SCHEMA = "table_name STRING, version STRING"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def write_version(df: DataFrame, root: str, name: str, version: str,
                  partition_by: Sequence[str] | None = None, replace_uncommitted: bool = False) -> str:
    """Write one table of a build; it becomes visible only when the build is committed.

    ``replace_uncommitted`` lets a retried batch overwrite the folder a failed
    attempt of the same version left behind (the caller checks it is uncommitted).
    """
    writer = df.write.mode("overwrite" if replace_uncommitted else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = table_path(root, name, version)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, names: Sequence[str], version: str, replace: bool = False) -> None:
    """Make ``version`` the current one of ``names`` in a single small write."""
    record = spark.createDataFrame([(n, version) for n in names], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("overwrite" if replace else "errorifexists").json(
        f"{root.rstrip('/')}/_commits/commit={version}"
    )


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
    version: str | None = None,
) -> str:
    """Write every table (concurrently), then commit them together; returns the version."""
    retry = version is not None
    version = version or new_version()
    run_all(
        {
            name: partial(write_version, df, root, name, version, (partition_by or {}).get(name), retry)
            for name, df in tables.items()
        }
    )
    commit(spark, root, list(tables), version, replace=retry)
    return version


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """(table_name, version) of every commit under ``root``, or None when nothing was committed."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits").select(
            "table_name", "version"
        )
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    row = commits.where(F.col("table_name") == name).agg(F.max("version").alias("v")).first()
    return row.v if row else None


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """The current (or the given) committed version of a table.

    Partition folders inside the version (such as ``section=``) come back as
    columns, so a filter on them reads only the matching folders.
    """
    version = version or current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    path = table_path(root, name, version)
    return spark.read.option("basePath", path).parquet(path)


def committed_batches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Every committed version of an append-only table, oldest first (one row per batch reaches the driver)."""
    commits = committed_versions(spark, root)
    if commits is None:
        return []
    rows = commits.where(F.col("table_name") == name).select("version").distinct().orderBy("version").collect()
    return [r.version for r in rows]


def append_batch(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    version: str | None = None,
) -> str:
    """Add one batch to append-only tables: each batch is its own folder, visible once committed.

    A batch written but not committed (a crash before the commit) is never read,
    and the retry writes a new folder, so no row is added twice.
    """
    return publish(spark, root, tables, version=version)


def read_appended(
    spark: SparkSession, root: str, name: str, schema=None, batches: Sequence[str] | None = None
) -> DataFrame | None:
    """All committed batches of an append-only table (or ``batches``) as one DataFrame, or None without any."""
    versions = committed_batches(spark, root, name) if batches is None else batches
    if not versions:
        return None
    paths = [table_path(root, name, v) for v in versions]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def part_name(name: str, part: int) -> str:
    """How a commit names one part of a table that is replaced part by part."""
    return f"{name}/part={part}"


def write_parts(df: DataFrame, root: str, name: str, version: str, part: Column) -> None:
    """Write some parts of a table; rows of one file name stay together."""
    df.withColumn("part", part).repartition("part", "src_file").write.partitionBy("part").parquet(
        table_path(root, name, version)
    )


def read_version(spark: SparkSession, root: str, name: str, version: str, schema: str) -> DataFrame:
    """What :func:`write_parts` wrote for one version, whether it holds rows or not."""
    return spark.read.schema(f"{schema}, part int").parquet(table_path(root, name, version)).drop("part")


def read_parts(spark: SparkSession, root: str, name: str, schema, as_of: str | None = None) -> DataFrame | None:
    """The newest committed version of every part (no newer than ``as_of``), or None before the first.

    Both version and part are folders, so only the current ones are read.
    """
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    commits = commits.where(F.col("table_name").startswith(f"{name}/part="))
    if as_of is not None:
        commits = commits.where(F.col("version") <= as_of)
    current = commits.groupBy("table_name").agg(F.max("version").alias("version"))
    by_version: dict[str, list[int]] = {}
    for row in current.collect():
        by_version.setdefault(row.version, []).append(int(row.table_name.rpartition("=")[2]))
    if not by_version:
        return None
    found = None
    for version, parts in sorted(by_version.items()):
        rows = spark.read.schema(f"{schema}, part int").parquet(table_path(root, name, version))
        rows = rows.where(F.col("part").isin(parts)).drop("part")
        found = rows if found is None else found.unionByName(rows)
    return found
