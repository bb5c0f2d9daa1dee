"""The customer dimension with history: what was known of each customer, and from when to when.

The ordinary dimension keeps a customer's first staged row.  Here every load that changes an
attribute starts a new version, so a sale can be joined with what was known at its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import blank_to_null
from salesmart.functions.typing import to_int
from salesmart.plans.warehouse_sql import blank_null_sql, int_sql


def customer_states(staged: DataFrame) -> DataFrame:
    """email, loaded_at and the attributes of a customer's last row of each load.

    A partial aggregate keeps one row for each load before anything is shuffled.
    """
    attributes = F.struct(
        to_int("sale_customer_id").alias("source_customer_id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        to_int("customer_age").alias("age"),
        blank_to_null("customer_postal_code").alias("postal_code"),
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_breed").alias("pet_breed"),
        blank_to_null("customer_country").alias("country_name"),
    )
    by_load = staged.groupBy(F.col("customer_email").alias("email"), "loaded_at")
    return by_load.agg(F.max_by(attributes, "row_id").alias("state"))


def customer_history(staged: DataFrame) -> DataFrame:
    """One row for each version of each customer email.

    Loads are taken in order of ``loaded_at``.  Following loads with equal attributes, NULL equal
    to NULL, are one version; one that returns to earlier values starts another.  A version is
    valid from its first load until the next version's; the last has no end.
    """
    in_order = Window.partitionBy("email").orderBy("loaded_at")
    before = F.lag("state").over(in_order)
    starts = customer_states(staged).withColumn("same", before.eqNullSafe(F.col("state"))).where("NOT same")
    return starts.select(
        "email",
        F.row_number().over(in_order).alias("version"),
        "state.*",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        F.lead("loaded_at").over(in_order).isNull().alias("is_current"),
    )


CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
  SELECT customer_email AS email, loaded_at, {int_sql('sale_customer_id')} AS source_customer_id,
         customer_first_name AS first_name, customer_last_name AS last_name, {int_sql('customer_age')} AS age,
         {blank_null_sql('customer_postal_code')} AS postal_code, customer_pet_type AS pet_type,
         customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
         {blank_null_sql('customer_country')} AS country_name
  FROM staged_sales
  QUALIFY row_number() OVER (PARTITION BY customer_email, loaded_at ORDER BY row_id DESC) = 1
),
marked AS (
  SELECT *, row(source_customer_id, first_name, last_name, age, postal_code, pet_type, pet_name, pet_breed, country_name)
              AS attributes,
         lag(attributes) OVER (PARTITION BY email ORDER BY loaded_at) AS before,
         row_number() OVER (PARTITION BY email ORDER BY loaded_at) AS load_no
  FROM states
)
SELECT email, CAST(row_number() OVER later AS INTEGER) AS version, source_customer_id, first_name, last_name, age,
       postal_code, pet_type, pet_name, pet_breed, country_name, loaded_at AS valid_from,
       lead(loaded_at) OVER later AS valid_to, lead(loaded_at) OVER later IS NULL AS is_current
FROM (SELECT * FROM marked WHERE load_no = 1 OR attributes IS DISTINCT FROM before)
WINDOW later AS (PARTITION BY email ORDER BY loaded_at)
"""
