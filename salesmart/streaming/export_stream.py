"""Structured Streaming over arriving export files.

Export files land in a folder; a file stream (one micro-batch per group of
files, oldest first, as many as memory bears, so that a backlog takes few batches) feeds a handler that writes each batch's results to
folders named by the batch id.  The stream's checkpoint records which files
each batch holds and which batches completed, so after a stop (or a crash) the
restarted query replays an unfinished batch with the same files and the same
id; since every write of a batch overwrites that batch's own folder, nothing is
lost or counted twice.

Handlers:

* :class:`MonthlyRevenue`: monthly revenue that ignores rows arriving too late.
  A file's watermark is ``delay`` days before the latest sale date of all files
  that arrived before it, so rows of one file never move their own watermark;
  a row dated before its file's watermark is set aside as late.  Only one row
  per file (its latest date) and one per earlier batch reach the driver.
* :class:`StoreDailyRevenue`: revenue per (store email, sale day), upserted into
  a table: each batch writes a new version merging its aggregates into the
  previous version.  The table is store-days sized, independent of row count.
* :class:`FirstArrivals`: keeps the first arrival of every record content.  The kept rows
  carry their content's digest, so the table itself says which contents came before; a batch
  reads the digests but moves only those that it holds too.
* :class:`RecordIngest`: raw CSV records staged and quarantined per batch, as
  :mod:`salesmart.plans.ingest` does for a whole folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.typing import to_date_mdy, to_decimal
from salesmart.schemas import EXPORT_COLUMNS

WATERMARK_DELAY_DAYS = 90


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, ``files_per_batch`` per micro-batch.

    With ``bytes_per_batch`` a micro-batch takes files up to that size instead, however many.
    Exports may arrive with any modification time, so no file is too old to be read.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
    sink: Callable | None = None,
) -> None:
    """Process every file available now, then stop; a later call resumes after the last completed batch.

    A handler may name the ``columns`` it uses: Spark reads the others of a micro-batch too, unless
    the stream itself leaves them out.
    """
    if getattr(handler, "columns", None):
        stream = stream.select(*handler.columns)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    elif sink is not None:
        writer = sink(writer)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame | None:
    path = f"{root.rstrip('/')}/{table}"
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


#: What revenue per month or day needs of an export row.
SALE_COLUMNS = ("row_id", "src_file", "loaded_at", "store_email", "sale_date", "sale_total_price")


def _typed_sales(batch: DataFrame) -> DataFrame:
    return batch.select(
        "row_id",
        "src_file",
        "loaded_at",
        "store_email",
        to_date_mdy("sale_date").alias("sale_date"),
        to_decimal("sale_total_price").alias("total"),
    )


class MonthlyRevenue:
    """Batch handler: monthly revenue of rows on time, and the late rows with the watermark they missed."""

    columns = SALE_COLUMNS

    def __init__(self, root: str, delay_days: int = WATERMARK_DELAY_DAYS):
        self.root = root
        self.delay = dt.timedelta(days=delay_days)

    def _latest_before(self, spark: SparkSession, batch_id: int):
        state = _read_batches(spark, self.root, "latest_sale_date", "latest date, batch int")
        if state is None:
            return None
        return state.where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _typed_sales(batch).persist()
        files = rows.groupBy("src_file", "loaded_at").agg(F.max("sale_date").alias("latest")).collect()
        running = self._latest_before(spark, batch_id)
        marks = []
        for f in sorted(files, key=lambda r: (r.loaded_at, r.src_file)):
            marks.append((f.src_file, running - self.delay if running is not None else None))
            if f.latest is not None and (running is None or f.latest > running):
                running = f.latest
        wm = spark.createDataFrame(marks, "src_file string, watermark_date date")
        tagged = rows.join(F.broadcast(wm), "src_file")
        late = F.col("sale_date") < F.col("watermark_date")
        tagged.where(late).select("row_id", "sale_date", "watermark_date").write.mode("overwrite").parquet(
            _batch_path(self.root, "late_rows", batch_id)
        )
        on_time = tagged.where(F.col("sale_date").isNotNull() & ~F.coalesce(late, F.lit(False)))
        on_time.groupBy(
            F.year("sale_date").cast("smallint").alias("year_num"),
            F.month("sale_date").cast("smallint").alias("month_num"),
        ).agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders_count")).write.mode(
            "overwrite"
        ).parquet(_batch_path(self.root, "monthly_partial", batch_id))
        spark.createDataFrame([(running,)], "latest date").write.mode("overwrite").parquet(
            _batch_path(self.root, "latest_sale_date", batch_id)
        )
        rows.unpersist()

    def monthly(self, spark: SparkSession) -> DataFrame:
        parts = _read_batches(spark, self.root, "monthly_partial")
        return parts.groupBy("year_num", "month_num").agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("orders_count").cast("long").alias("orders_count"),
        )

    def late_rows(self, spark: SparkSession) -> DataFrame:
        late = _read_batches(spark, self.root, "late_rows", "row_id long, sale_date date, watermark_date date")
        return late.select("row_id", "sale_date", "watermark_date")


class StoreDailyRevenue:
    """Batch handler: revenue and rows per (store email, sale day), upserted as a new table version per batch."""

    columns = SALE_COLUMNS
    SCHEMA = "store_email string, sale_date date, revenue decimal(18,2), orders_count long"

    def __init__(self, root: str):
        self.root = root

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        return _read_batches(spark, self.root, "store_daily_versions", "done boolean, batch int")

    def _current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        versions = self._versions(spark)
        if versions is None:
            return None
        if before is not None:
            versions = versions.where(F.col("batch") < before)
        latest = versions.agg(F.max("batch")).first()[0]
        if latest is None:
            return None
        return spark.read.schema(self.SCHEMA).parquet(_batch_path(self.root, "store_daily", latest))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _typed_sales(batch).where(F.col("sale_date").isNotNull())
        changes = rows.groupBy("store_email", "sale_date").agg(
            F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders_count")
        )
        previous = self._current(spark, before=batch_id)
        merged = changes if previous is None else previous.unionByName(changes)
        table = merged.groupBy("store_email", "sale_date").agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("orders_count").cast("long").alias("orders_count"),
        )
        table.write.mode("overwrite").parquet(_batch_path(self.root, "store_daily", batch_id))
        # The version counts only once it is completely written.
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
            _batch_path(self.root, "store_daily_versions", batch_id)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return self._current(spark)


def content_digest() -> F.Column:
    """SHA-256 of the 50 export values as a JSON array (NULL kept apart from ""): one key per content."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c) for c in EXPORT_COLUMNS])), 256))


class FirstArrivals:
    """Batch handler: the first arrival (by load time, file, row id) of every distinct record content."""

    SCHEMA = "row_id long, src_file string, digest binary, short long, batch int"

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrival = F.struct("loaded_at", "src_file", "row_id")
        first = batch.select(content_digest().alias("digest"), arrival.alias("arrival")).groupBy("digest").agg(
            F.min("arrival").alias("arrival")
        )
        first = first.select("arrival.row_id", "arrival.src_file", "digest", F.xxhash64("digest").alias("short"))
        kept = _read_batches(spark, self.root, "first_arrivals", self.SCHEMA)
        if kept is not None:
            first = first.persist()
            # Only contents that both sides may hold leave their place; the whole digest then decides.
            known = kept.where(F.col("batch") < batch_id).join(first.select("short"), "short", "left_semi")
            new = first.join(known.select("digest"), "digest", "left_anti")
        else:
            new = first
        new.write.mode("overwrite").parquet(_batch_path(self.root, "first_arrivals", batch_id))
        first.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.root, "first_arrivals", self.SCHEMA).select("row_id", "src_file")


class RecordIngest:
    """Batch handler: the batch's CSV records staged or quarantined, committed under the batch id."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from salesmart.plans import ingest

        spark = batch.sparkSession
        fresh = ingest.new_records(spark, batch, self.root)
        ingest.stage_batch(spark, fresh, self.root, version=f"batch-{batch_id:012d}")


def checkpoint_folder(root: str, name: str) -> str:
    return os.path.join(root, "_stream_checkpoints", name)
