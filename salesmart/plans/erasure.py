"""Erase customers who asked for it, while their sales stay in all totals.

The cleaned staging, warehouse and marts are written to a new root.  It never holds an erased
value, not even in an older version or after a stop, and is searched for traces before it is
handed over.  The earlier store is left for its owner to delete once readers use the new one:
nothing here removes data that it didn't write.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import fold_email
from salesmart.operators.constraints import union_all
from salesmart.operators.lookup import sized
from salesmart.plans import pipeline
from salesmart.plans.marts import MART_SECTIONS
from salesmart.schemas import EXPORT_COLUMNS, WAREHOUSE_ORDER
from salesmart.sources import tables

ERASED = "erased"
#: Export columns that describe the customer, besides the email.
PERSONAL = ("sale_customer_id", *(c for c in EXPORT_COLUMNS if c.startswith("customer_") and c != "customer_email"))


class TraceError(RuntimeError):
    """Raised when a requested email is still found after an erasure."""


def _folded(requests: DataFrame) -> DataFrame:
    found = requests.select(fold_email("email").alias("_folded")).where("_folded != ''").distinct()
    return sized(found)


def erase_customers(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Staged rows with the customers of ``requests`` (email) made one nameless customer.

    Emails are compared without outer spaces and in lower case.  An erased row keeps its sale;
    its email becomes ``erased`` and everything else about the customer NULL.
    """
    marked = staged.withColumn("_folded", fold_email("customer_email"))
    marked = marked.join(_folded(requests).withColumn("_asked", F.lit(True)), "_folded", "left")
    asked = F.col("_asked").isNotNull()
    cleaned = {c: F.when(~asked, F.col(c)) for c in PERSONAL}
    cleaned["customer_email"] = F.when(asked, F.lit(ERASED)).otherwise(F.col("customer_email"))
    return marked.withColumns(cleaned).select(*staged.columns)


def find_traces(rows: DataFrame, table: str, requests: DataFrame) -> DataFrame:
    """(table_name, traces): values in any text column that are a requested email."""
    texts = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.dataType.typeName() == "string"]
    if texts:
        values = rows.select(F.explode(F.filter(F.array(*texts), lambda x: x.contains("@"))).alias("value"))
        rows = values.select(fold_email("value").alias("_folded")).join(_folded(requests), "_folded", "left_semi")
    else:
        rows = rows.limit(0)
    return rows.agg(F.count("*").alias("traces")).select(F.lit(table).alias("table_name"), "traces")


def erase(spark: SparkSession, staged: DataFrame, requests: DataFrame, root: str) -> None:
    """Write staging, warehouse and marts without the requested customers below ``root``, and verify them.

    A stopped run is completed by running it again with the same ``root``.
    """
    tables.publish(spark, f"{root}/staging", {"staged_sales": erase_customers(staged, requests)})
    cleaned = tables.read_published(spark, f"{root}/staging", "staged_sales")
    pipeline.load_warehouse(spark, cleaned, f"{root}/warehouse")
    pipeline.publish_marts(spark, pipeline.published_warehouse(spark, f"{root}/warehouse"), f"{root}/marts")
    stores = {"staging": ["staged_sales"], "warehouse": WAREHOUSE_ORDER, "marts": MART_SECTIONS}
    found = []
    for store, names in stores.items():
        for name in names:
            read = partial(tables.read_published, spark, f"{root}/{store}", name)
            versions = tables.committed_batches(spark, f"{root}/{store}", name)
            found += [find_traces(read(v), f"{store}/{name}/{v}", requests) for v in versions]
    left = union_all(found).where("traces > 0").collect()
    if left:
        raise TraceError("requested emails remain in " + ", ".join(sorted(r.table_name for r in left)))
