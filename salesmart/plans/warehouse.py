"""The snowflake warehouse: nine dimensions and one fact table built from staged rows.

Semantics kept from the export format:

* Customers, sellers, stores and suppliers are identified by their raw email,
  untrimmed and case-sensitive; ids in the export are attributes only.
* A member is described by its first staged row (lowest ``row_id``) as a whole,
  NULLs included, even when later rows differ.
* Stores and suppliers take their first row *whose geography resolves*; the fact
  then joins on email alone, so a sale with blank geography survives when another
  row of the same email resolves.
* Products are identified by typed id, raw name, category, typed price and raw
  brand, material, colour and size, NULLs comparing equal; ``12.5`` and ``12.50``
  are one product.
* A sale is dropped silently when its date or category is blank, its product id,
  name or price is missing, or its store or supplier never resolves.

Surrogate keys are dense, 1..N in natural-key order (NULLs first), computed by
:func:`salesmart.operators.numbering.dense_number`, so the same input always gives
the same keys.  ``fact_sk`` is the staged ``row_id``, which is already unique.

Dimensions are persisted once built: every later dimension and the fact read
them, and their row counts decide which lookups are broadcast.  The members of
independent dimensions are counted together, three jobs for all nine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_parts
from salesmart.functions.text import blank_to_null, is_blank, trim_spaces
from salesmart.functions.typing import to_date_mdy, to_decimal, to_int
from salesmart.operators.constraints import union_all
from salesmart.operators.dedup import first_per_key
from salesmart.operators.lineage import hold
from salesmart.operators.lookup import sized
from salesmart.operators.numbering import dense_number
from salesmart.schemas import WAREHOUSE, WAREHOUSE_ORDER

PRODUCT_KEY = (
    "source_product_id",
    "product_name",
    "category_sk",
    "list_price",
    "brand",
    "material",
    "color",
    "size_label",
)


@dataclass
class Warehouse:
    """Built warehouse tables with the row counts known from building them.

    ``totals`` holds stored sums and counts of the fact, by the names of :data:`marts.TOTALS`.
    """

    tables: dict[str, DataFrame] = field(default_factory=dict)
    totals: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def lookup(self, name: str) -> DataFrame:
        """The table, marked for broadcast when its counted size allows."""
        return sized(self.tables[name], self.rows.get(name))

    def release(self) -> None:
        """Drop cached dimension data."""
        for df in list(self.tables.values()) + self.cached:
            df.unpersist()


def count_all(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames from one Spark job.

    The counts are one union of global aggregates, so the scheduler runs the
    independent stages side by side instead of one job per frame.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in frames.items()
    ]
    return {r["name"]: r["n"] for r in union_all(parts).collect()}


def _numbered(members: DataFrame, table: str, key_cols, rows: int, start: int = 1) -> DataFrame:
    """Number persisted ``members`` (``rows`` of them) by ``key_cols`` into the table's surrogate key."""
    spec = WAREHOUSE[table]
    numbered = dense_number(members, list(key_cols), spec.surrogate_key, start=start, rows=rows)
    return numbered.select(*spec.columns).transform(hold)


def country_members(staged: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank countries named by customers, sellers, stores or suppliers."""
    roles = ("customer_country", "seller_country", "store_country", "supplier_country")
    names = staged.select(F.explode(F.array(*[trim_spaces(c) for c in roles])).alias("country_name"))
    return names.where(F.col("country_name") != "").distinct()


def city_members(staged: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Distinct (city, state, country_sk) of store addresses and (city, NULL, country_sk) of suppliers."""
    places = staged.select(
        F.inline(
            F.array(
                F.struct(
                    trim_spaces("store_city").alias("city_name"),
                    blank_to_null("store_state").alias("state_name"),
                    trim_spaces("store_country").alias("country_name"),
                ),
                F.struct(
                    trim_spaces("supplier_city").alias("city_name"),
                    F.lit(None).cast("string").alias("state_name"),
                    trim_spaces("supplier_country").alias("country_name"),
                ),
            )
        )
    )
    places = places.where((F.col("city_name") != "") & (F.col("country_name") != "")).distinct()
    return places.join(dim_country, "country_name").select("city_name", "state_name", "country_sk")


def category_members(staged: DataFrame) -> DataFrame:
    """Distinct (trimmed category, trimmed pet category or NULL) over rows with a category."""
    return (
        staged.where(~is_blank("product_category"))
        .select(
            trim_spaces("product_category").alias("product_category"),
            blank_to_null("pet_category").alias("pet_category"),
        )
        .distinct()
    )


def date_members(staged: DataFrame) -> DataFrame:
    """Distinct parsed sale dates of rows with a sale date; an unparseable one gives a NULL member."""
    dates = staged.where(~is_blank("sale_date")).select(to_date_mdy("sale_date").alias("full_date")).distinct()
    return dates.select("full_date", *date_parts("full_date"))


def customer_members(staged: DataFrame, dim_country: DataFrame) -> DataFrame:
    rows = staged.select(
        "row_id",
        F.col("customer_email").alias("email"),
        to_int("sale_customer_id").alias("source_customer_id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        to_int("customer_age").alias("age"),
        blank_to_null("customer_postal_code").alias("postal_code"),
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_breed").alias("pet_breed"),
        trim_spaces("customer_country").alias("country_name"),
    )
    first = first_per_key(rows, ["email"])
    return first.join(dim_country, "country_name", "left")


def seller_members(staged: DataFrame, dim_country: DataFrame) -> DataFrame:
    rows = staged.select(
        "row_id",
        F.col("seller_email").alias("email"),
        to_int("sale_seller_id").alias("source_seller_id"),
        F.col("seller_first_name").alias("first_name"),
        F.col("seller_last_name").alias("last_name"),
        blank_to_null("seller_postal_code").alias("postal_code"),
        trim_spaces("seller_country").alias("country_name"),
    )
    first = first_per_key(rows, ["email"])
    return first.join(dim_country, "country_name", "left")


def _product_keys(staged: DataFrame, *more: str) -> DataFrame:
    """What identifies the product of every row with a category, and columns ``more`` as they are."""
    return staged.where(~is_blank("product_category")).select(
        "row_id",
        to_int("sale_product_id").alias("source_product_id"),
        F.col("product_name"),
        trim_spaces("product_category").alias("product_category"),
        blank_to_null("pet_category").alias("pet_category"),
        to_decimal("product_price").alias("list_price"),
        F.col("product_brand").alias("brand"),
        F.col("product_material").alias("material"),
        F.col("product_color").alias("color"),
        F.col("product_size").alias("size_label"),
        *more,
    )


def _product_attributes() -> list[Column]:
    return [
        to_int("product_quantity").alias("stock_quantity"),
        to_decimal("product_weight").alias("weight"),
        F.col("product_description").alias("description"),
        to_decimal("product_rating", 4, 2).alias("rating"),
        to_int("product_reviews").alias("reviews_count"),
        to_date_mdy("product_release_date").alias("release_date"),
        to_date_mdy("product_expiry_date").alias("expiry_date"),
    ]


_RAW_ATTRIBUTES = (
    "product_quantity", "product_weight", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
)


def product_rows(staged: DataFrame) -> DataFrame:
    """Typed product attributes of every row with a category, with the raw text of id and price."""
    rows = _product_keys(staged, *_RAW_ATTRIBUTES, "sale_product_id", "product_price")
    return rows.select(
        *[c for c in rows.columns if c not in (*_RAW_ATTRIBUTES, "sale_product_id", "product_price")],
        *_product_attributes(),
        F.col("sale_product_id").alias("raw_product_id"),
        F.col("product_price").alias("raw_price"),
    )


def _category_join(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach category_sk by (category, pet category), pet categories matching NULL to NULL."""
    c = categories.select(
        F.col("category_sk"),
        F.col("product_category").alias("_pc"),
        F.col("pet_category").alias("_pet"),
    )
    cond = (df["product_category"] == c["_pc"]) & df["pet_category"].eqNullSafe(c["_pet"])
    return df.join(c, cond).drop("_pc", "_pet")


def product_members(staged: DataFrame, dim_category: DataFrame) -> DataFrame:
    rows = _product_keys(staged, *_RAW_ATTRIBUTES)
    # The (category, pet category) pair maps one-to-one to category_sk, so deduplicate first.
    first = first_per_key(
        rows,
        [
            "source_product_id",
            "product_name",
            "product_category",
            "pet_category",
            "list_price",
            "brand",
            "material",
            "color",
            "size_label",
        ],
    )
    # Only the rows that describe a product are typed, not every sale of it.
    typed = first.select(*[c for c in first.columns if c not in _RAW_ATTRIBUTES], *_product_attributes())
    return _category_join(typed, dim_category)


def store_members(staged: DataFrame, dim_country: DataFrame, dim_city: DataFrame) -> DataFrame:
    rows = staged.select(
        "row_id",
        F.col("store_email").alias("email"),
        "store_name",
        "store_location",
        F.col("store_phone").alias("phone"),
        trim_spaces("store_city").alias("city_name"),
        blank_to_null("store_state").alias("state_name"),
        trim_spaces("store_country").alias("country_name"),
    )
    # First row per (email, place) before resolving: few distinct places per email.
    per_place = first_per_key(rows, ["email", "city_name", "state_name", "country_name"], keep_order=True)
    city = dim_city.select(
        "city_sk",
        F.col("city_name").alias("_city"),
        F.col("state_name").alias("_state"),
        F.col("country_sk").alias("_csk"),
    )
    resolved = per_place.join(dim_country, "country_name").join(
        city,
        (F.col("city_name") == F.col("_city"))
        & F.col("state_name").eqNullSafe(F.col("_state"))
        & (F.col("country_sk") == F.col("_csk")),
    )
    cand = resolved.select("row_id", "email", "store_name", "store_location", "city_sk", "phone")
    return first_per_key(cand, ["email"])


def supplier_members(staged: DataFrame, dim_country: DataFrame, dim_city: DataFrame) -> DataFrame:
    rows = staged.select(
        "row_id",
        F.col("supplier_email").alias("email"),
        "supplier_name",
        F.col("supplier_contact").alias("contact_name"),
        F.col("supplier_phone").alias("phone"),
        F.col("supplier_address").alias("address"),
        trim_spaces("supplier_city").alias("city_name"),
        trim_spaces("supplier_country").alias("country_name"),
    )
    per_place = first_per_key(rows, ["email", "city_name", "country_name"], keep_order=True)
    stateless = dim_city.where(F.col("state_name").isNull()).select(
        "city_sk", F.col("city_name").alias("_city"), F.col("country_sk").alias("_csk")
    )
    resolved = per_place.join(dim_country, "country_name").join(
        stateless,
        (F.col("city_name") == F.col("_city")) & (F.col("country_sk") == F.col("_csk")),
        "left",
    )
    cand = resolved.select(
        "row_id", "email", "supplier_name", "contact_name", "phone", "address", "city_sk", "country_sk"
    )
    return first_per_key(cand, ["email"])


# Dimensions in build order: each level reads only the levels before it.
LEVELS = (
    ("dim_country", "dim_product_category", "dim_date"),
    ("dim_city", "dim_customer", "dim_seller", "dim_product"),
    ("dim_store", "dim_supplier"),
)

NATURAL_KEYS = {
    "dim_country": ("country_name",),
    "dim_city": ("city_name", "state_name", "country_sk"),
    "dim_product_category": ("product_category", "pet_category"),
    "dim_date": ("full_date",),
    "dim_customer": ("email",),
    "dim_seller": ("email",),
    "dim_product": PRODUCT_KEY,
    "dim_store": ("email",),
    "dim_supplier": ("email",),
}


def members_of(name: str, staged: DataFrame, wh: Warehouse) -> DataFrame:
    """The unnumbered members of dimension ``name``; its parents must already be in ``wh``."""
    if name == "dim_country":
        return country_members(staged)
    if name == "dim_city":
        return city_members(staged, wh.lookup("dim_country"))
    if name == "dim_product_category":
        return category_members(staged)
    if name == "dim_date":
        return date_members(staged)
    if name == "dim_customer":
        return customer_members(staged, wh.lookup("dim_country"))
    if name == "dim_seller":
        return seller_members(staged, wh.lookup("dim_country"))
    if name == "dim_product":
        return product_members(staged, wh.lookup("dim_product_category"))
    if name == "dim_store":
        return store_members(staged, wh.lookup("dim_country"), wh.lookup("dim_city"))
    if name == "dim_supplier":
        return supplier_members(staged, wh.lookup("dim_country"), wh.lookup("dim_city"))
    raise KeyError(name)


def build_dimensions(staged: DataFrame, only: set[str] | None = None) -> Warehouse:
    """Build the dimensions (all, or ``only`` these and what they depend on), parents first.

    The members of one level are persisted and counted by a single job; the
    counts decide numbering ranges and broadcast lookups, and numbering itself
    stays lazy until a later level, the fact or a caller reads it.
    """
    need = set(WAREHOUSE_ORDER[:-1]) if only is None else _with_parents(only)
    wh = Warehouse()
    for level in LEVELS:
        names = [n for n in level if n in need]
        if not names:
            continue
        members = {n: members_of(n, staged, wh).transform(hold) for n in names}
        counts = count_all(members)
        for n in names:
            wh.cached.append(members[n])
            wh.tables[n] = _numbered(members[n], n, NATURAL_KEYS[n], counts[n])
            wh.rows[n] = counts[n]
    return wh


_PARENTS = {
    "dim_city": {"dim_country"},
    "dim_customer": {"dim_country"},
    "dim_seller": {"dim_country"},
    "dim_product": {"dim_product_category"},
    "dim_store": {"dim_country", "dim_city"},
    "dim_supplier": {"dim_country", "dim_city"},
    "fact_sales": set(WAREHOUSE_ORDER[:-1]),
}


def _with_parents(names: set[str]) -> set[str]:
    out = set()
    todo = list(names)
    while todo:
        n = todo.pop()
        if n not in out:
            out.add(n)
            todo.extend(_PARENTS.get(n, ()))
    return out


def fact_rows(staged: DataFrame) -> DataFrame:
    """The typed columns of staged rows that the fact needs."""
    return staged.select(
        "row_id",
        to_int("id").alias("source_sale_id"),
        to_date_mdy("sale_date").alias("full_date"),
        "customer_email",
        "seller_email",
        "store_email",
        "supplier_email",
        trim_spaces("product_category").alias("product_category"),
        blank_to_null("pet_category").alias("pet_category"),
        to_int("sale_product_id").alias("source_product_id"),
        "product_name",
        to_decimal("product_price").alias("list_price"),
        F.col("product_brand").alias("brand"),
        F.col("product_material").alias("material"),
        F.col("product_color").alias("color"),
        F.col("product_size").alias("size_label"),
        to_int("sale_quantity").alias("sale_quantity"),
        to_decimal("sale_total_price").alias("sale_total_price"),
    )


def build_fact(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """One fact row per staged row whose date, customer, seller, product, store and supplier resolve.

    Lookups marked for broadcast by size go first, so the large side is shuffled
    only for the dimensions that grow with the data (customers, products).
    """
    f = fact_rows(staged)
    date = wh.lookup("dim_date").select("date_sk", "full_date")
    f = f.join(date, "full_date")

    def by_email(table: str, sk: str, email_col: str):
        d = wh.lookup(table).select(F.col(sk), F.col("email").alias(email_col))
        return d

    f = f.join(by_email("dim_seller", "seller_sk", "seller_email"), "seller_email")
    f = f.join(by_email("dim_store", "store_sk", "store_email"), "store_email")
    f = f.join(by_email("dim_supplier", "supplier_sk", "supplier_email"), "supplier_email")
    f = _category_join(f, wh.lookup("dim_product_category"))
    p = wh.lookup("dim_product").select(*[F.col(c).alias(f"_p_{c}") for c in ("product_sk",) + PRODUCT_KEY])
    exact = ("source_product_id", "product_name", "category_sk", "list_price")
    null_safe = ("brand", "material", "color", "size_label")
    cond = None
    for c in exact:
        term = f[c] == p[f"_p_{c}"]
        cond = term if cond is None else cond & term
    for c in null_safe:
        cond = cond & f[c].eqNullSafe(p[f"_p_{c}"])
    f = f.join(p, cond).withColumnRenamed("_p_product_sk", "product_sk")
    f = f.join(by_email("dim_customer", "customer_sk", "customer_email"), "customer_email")
    return f.select(
        F.col("row_id").alias("fact_sk"),
        F.col("row_id").alias("source_row_id"),
        "source_sale_id",
        "date_sk",
        "customer_sk",
        "seller_sk",
        "product_sk",
        "store_sk",
        "supplier_sk",
        "sale_quantity",
        "sale_total_price",
    )


def require_measures(fact: DataFrame) -> DataFrame:
    """The fact, failing when a row with a NULL quantity or total is read."""
    checked = {}
    for c in ("sale_quantity", "sale_total_price"):
        missing = F.raise_error(F.lit(f"fact_sales.{c} must not be NULL")).cast(fact.schema[c].dataType)
        checked[c] = F.coalesce(F.col(c), missing)
    return fact.withColumns(checked)


def build_warehouse_tables(staged: DataFrame) -> Warehouse:
    """All ten tables; the fact is left lazy (it is as large as staging)."""
    wh = build_dimensions(staged)
    wh.tables["fact_sales"] = build_fact(staged, wh)
    return wh
