"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lineage import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """``rows``, or about ``most`` of them and never more, chosen by a hash of ``key``."""
    share = 0.98 * most / max(1, rows.count())
    if share >= 0.98:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int(share * (1 << 32))).limit(most)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: its plan ends here, and lost executors cost nothing."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
