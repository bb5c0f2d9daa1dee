"""Cutting lineage: materialise a DataFrame that several later steps read.

With a checkpoint folder configured on the session (``spark.checkpoint.dir``, a
shared folder on a cluster) the data is written there by ``checkpoint()``, which
survives the loss of executors and cuts the plan.  Without one, it is persisted
to executor memory and disk; a lost block is then recomputed from its lineage.

Frames persisted while a job is planned are held in a list and released when
the next warehouse build starts, so a long session running job after job keeps
only the latest job's cache.  Releasing is always safe: a released frame that is
read again is recomputed from its lineage.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(df_or_spark) -> str | None:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(df_or_spark) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder of its own.

    On a cluster the folder must be shared by all executors, so it is never
    invented there: a cluster session without ``spark.checkpoint.dir`` is an error.
    """
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    found = checkpoint_dir(spark)
    if found:
        return found
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()


_held: list[DataFrame] = []


def hold(df: DataFrame) -> DataFrame:
    """Persist ``df`` to memory, spilling to disk, until :func:`release_held` is called."""
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    _held.append(out)
    return out


def release_held() -> None:
    """Unpersist every frame held by earlier jobs."""
    while _held:
        _held.pop().unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    out = hold(df)
    out.count()
    return out
