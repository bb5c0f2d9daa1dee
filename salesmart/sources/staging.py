"""Readers for staged export rows and the other stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import EXPORT_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_staged(spark: SparkSession, tables_dir: str, with_load_info: bool = False) -> DataFrame:
    """Staged export rows: ``row_id`` and the 50 export text columns (plus file and load time if asked)."""
    df = read_table(spark, tables_dir, "staged_sales")
    extra = ["src_file", "loaded_at"] if with_load_info else []
    return df.select("row_id", *extra, *EXPORT_COLUMNS)
