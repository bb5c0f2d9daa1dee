"""Declared schemas of staging, the warehouse and the marts, with their constraints.

Schemas are fixed, never inferred: staging is all text so that bad values do not
stop an import, and typing happens once in :mod:`salesmart.functions.typing`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 50 text columns of a sales export file, in file order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# Export columns that are typed, and the type each one gets.
INT_COLUMNS = (
    "id",
    "customer_age",
    "product_quantity",
    "product_reviews",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
)
DECIMAL_COLUMNS = {
    "product_price": (12, 2),
    "product_weight": (12, 2),
    "sale_total_price": (12, 2),
    "product_rating": (4, 2),
}
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")
TYPED_COLUMNS = INT_COLUMNS + tuple(DECIMAL_COLUMNS) + DATE_COLUMNS

# Emails that identify customers, sellers, stores and suppliers; staging requires them.
EMAIL_COLUMNS = ("customer_email", "seller_email", "store_email", "supplier_email")

MONEY = T.DecimalType(18, 2)


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "TINYINT": T.ByteType(),
    "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(12,2)": T.DecimalType(12, 2),
    "DECIMAL(4,2)": T.DecimalType(4, 2),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
    "DECIMAL(38,2)": T.DecimalType(38, 2),
}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE [NOT NULL], ..."`` as a StructType (declared here without a session)."""
    fields = []
    for part in spec.split(", "):
        words = part.split()
        fields.append(T.StructField(words[0], _TYPES[words[1]], nullable=words[2:] != ["NOT", "NULL"]))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns, surrogate key, unique keys, NOT NULL columns and references."""

    name: str
    schema: T.StructType
    surrogate_key: str
    unique_keys: tuple[tuple[str, ...], ...]
    not_null: tuple[str, ...]
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


WAREHOUSE: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec(
            "dim_country",
            _schema("country_sk BIGINT, country_name STRING"),
            "country_sk",
            (("country_name",),),
            ("country_sk", "country_name"),
        ),
        TableSpec(
            "dim_city",
            _schema("city_sk BIGINT, city_name STRING, state_name STRING, country_sk BIGINT"),
            "city_sk",
            (("city_name", "state_name", "country_sk"),),
            ("city_sk", "city_name", "country_sk"),
            (("country_sk", "dim_country", "country_sk"),),
        ),
        TableSpec(
            "dim_product_category",
            _schema("category_sk BIGINT, product_category STRING, pet_category STRING"),
            "category_sk",
            (("product_category", "pet_category"),),
            ("category_sk", "product_category"),
        ),
        TableSpec(
            "dim_date",
            _schema(
                "date_sk BIGINT, full_date DATE, year_num SMALLINT, month_num SMALLINT, "
                "day_num SMALLINT, quarter_num SMALLINT"
            ),
            "date_sk",
            (("full_date",),),
            ("date_sk", "full_date", "year_num", "month_num", "day_num", "quarter_num"),
        ),
        TableSpec(
            "dim_customer",
            _schema(
                "customer_sk BIGINT, source_customer_id INT, first_name STRING, last_name STRING, "
                "age INT, email STRING, postal_code STRING, pet_type STRING, pet_name STRING, "
                "pet_breed STRING, country_sk BIGINT"
            ),
            "customer_sk",
            (("email",),),
            ("customer_sk", "email"),
            (("country_sk", "dim_country", "country_sk"),),
        ),
        TableSpec(
            "dim_seller",
            _schema(
                "seller_sk BIGINT, source_seller_id INT, first_name STRING, last_name STRING, "
                "email STRING, postal_code STRING, country_sk BIGINT"
            ),
            "seller_sk",
            (("email",),),
            ("seller_sk", "email"),
            (("country_sk", "dim_country", "country_sk"),),
        ),
        TableSpec(
            "dim_product",
            _schema(
                "product_sk BIGINT, source_product_id INT, product_name STRING, category_sk BIGINT, "
                "list_price DECIMAL(12,2), stock_quantity INT, weight DECIMAL(12,2), color STRING, "
                "size_label STRING, brand STRING, material STRING, description STRING, "
                "rating DECIMAL(4,2), reviews_count INT, release_date DATE, expiry_date DATE"
            ),
            "product_sk",
            (
                (
                    "source_product_id",
                    "product_name",
                    "category_sk",
                    "list_price",
                    "brand",
                    "material",
                    "color",
                    "size_label",
                ),
            ),
            ("product_sk", "category_sk"),
            (("category_sk", "dim_product_category", "category_sk"),),
        ),
        TableSpec(
            "dim_store",
            _schema(
                "store_sk BIGINT, store_name STRING, store_location STRING, city_sk BIGINT, "
                "phone STRING, email STRING"
            ),
            "store_sk",
            (("email",),),
            ("store_sk", "store_name", "city_sk", "email"),
            (("city_sk", "dim_city", "city_sk"),),
        ),
        TableSpec(
            "dim_supplier",
            _schema(
                "supplier_sk BIGINT, supplier_name STRING, contact_name STRING, email STRING, "
                "phone STRING, address STRING, city_sk BIGINT, country_sk BIGINT"
            ),
            "supplier_sk",
            (("email",),),
            ("supplier_sk", "supplier_name", "email"),
            (("city_sk", "dim_city", "city_sk"), ("country_sk", "dim_country", "country_sk")),
        ),
        TableSpec(
            "fact_sales",
            _schema(
                "fact_sk BIGINT, source_row_id BIGINT, source_sale_id INT, date_sk BIGINT, "
                "customer_sk BIGINT, seller_sk BIGINT, product_sk BIGINT, store_sk BIGINT, "
                "supplier_sk BIGINT, sale_quantity INT, sale_total_price DECIMAL(12,2)"
            ),
            "fact_sk",
            (("source_row_id",),),
            (
                "fact_sk",
                "source_row_id",
                "date_sk",
                "customer_sk",
                "seller_sk",
                "product_sk",
                "store_sk",
                "supplier_sk",
                "sale_quantity",
                "sale_total_price",
            ),
            (
                ("source_row_id", "staged_sales", "row_id"),
                ("date_sk", "dim_date", "date_sk"),
                ("customer_sk", "dim_customer", "customer_sk"),
                ("seller_sk", "dim_seller", "seller_sk"),
                ("product_sk", "dim_product", "product_sk"),
                ("store_sk", "dim_store", "store_sk"),
                ("supplier_sk", "dim_supplier", "supplier_sk"),
            ),
        ),
    )
}

# Parents before children: the order in which the warehouse is built and written.
WAREHOUSE_ORDER = (
    "dim_country",
    "dim_city",
    "dim_product_category",
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "fact_sales",
)

SALES_VIEW_SCHEMA = _schema(
    "fact_sk BIGINT, sale_quantity INT, sale_total_price DECIMAL(12,2), year_num SMALLINT, "
    "month_num SMALLINT, full_date DATE, customer_sk BIGINT, customer_email STRING, "
    "customer_first_name STRING, customer_last_name STRING, customer_country STRING, "
    "product_sk BIGINT, product_name STRING, product_rating DECIMAL(4,2), reviews_count INT, "
    "list_price DECIMAL(12,2), product_category STRING, store_sk BIGINT, store_name STRING, "
    "store_city STRING, store_country STRING, supplier_sk BIGINT, supplier_name STRING, "
    "supplier_country STRING"
)

# Published mart columns. Every column but ``section`` is nullable.
MARTS: dict[str, T.StructType] = {
    "mart_product_sales": _schema(
        "section STRING NOT NULL, product_sk BIGINT, product_name STRING, product_category STRING, "
        "units_sold BIGINT, revenue DECIMAL(18,2), avg_rating FLOAT, reviews_count INT, "
        "rank_by_units BIGINT"
    ),
    "mart_customer_sales": _schema(
        "section STRING NOT NULL, customer_sk BIGINT, customer_email STRING, customer_country STRING, "
        "total_revenue DECIMAL(18,2), orders_count BIGINT, avg_check DECIMAL(18,2), "
        "rank_by_revenue BIGINT, customers_in_country BIGINT"
    ),
    "mart_time_sales": _schema(
        "section STRING NOT NULL, year_num SMALLINT, month_num TINYINT, period_label STRING, "
        "revenue DECIMAL(18,2), orders_count BIGINT, avg_order_size DECIMAL(18,2)"
    ),
    "mart_store_sales": _schema(
        "section STRING NOT NULL, store_sk BIGINT, store_name STRING, store_city STRING, "
        "store_country STRING, revenue DECIMAL(18,2), orders_count BIGINT, avg_check DECIMAL(18,2), "
        "rank_by_revenue BIGINT"
    ),
    "mart_supplier_sales": _schema(
        "section STRING NOT NULL, supplier_sk BIGINT, supplier_name STRING, supplier_country STRING, "
        "revenue DECIMAL(18,2), avg_product_price DECIMAL(18,2), orders_count BIGINT, "
        "rank_by_revenue BIGINT"
    ),
    "mart_product_quality": _schema(
        "section STRING NOT NULL, product_sk BIGINT, product_name STRING, rating FLOAT, "
        "reviews_count INT, units_sold BIGINT, revenue DECIMAL(18,2), rank_by_rating BIGINT, "
        "rank_by_reviews BIGINT"
    ),
}

# The revenue column of each mart, used by reconciliation reports.
MART_REVENUE_COLUMN = {
    "mart_product_sales": "revenue",
    "mart_customer_sales": "total_revenue",
    "mart_time_sales": "revenue",
    "mart_store_sales": "revenue",
    "mart_supplier_sales": "revenue",
    "mart_product_quality": "revenue",
}
