"""Silver layer: the current row per key, filtered and cleaned.

Each model first picks the current row per key and only then filters, so an
older valid version never rescues a key whose newest row is invalid.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import normalize_email, phone_digits, strip_spaces
from tillroll.operators.latest import latest_per_key
from tillroll.plans.bronze import CUSTOMER_COLUMNS, merge_customers, order_state
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import TableStore
from tillroll.sources.tables import Sources
from tillroll.vocab import COUNTRIES, DROPPED_STATUSES

STG_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "country",
                        "load_date", "update_date", "processed_at")
STG_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount", "tax_amount",
                     "shipping_cost", "discount_amount", "item_count", "status", "processed_at")
STG_ITEM_COLUMNS = ("order_id", "item_sequence", "product_id", "quantity", "unit_price",
                    "line_total", "processed_at")
STG_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory", "unit_price",
                       "processed_at")


def valid_customer(country_list=COUNTRIES):
    """A staged customer has a key, an email, both names and an allowed country (exact match)."""
    return (F.col("customer_id").isNotNull() & F.col("email").isNotNull()
            & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
            & F.col("country").isin(*country_list))


def stage_customers(bronze: DataFrame, run_ts: datetime, keep_loaded_at: bool = False, current: bool = False) -> DataFrame:
    """Current bronze row per customer, kept if valid, then cleaned.

    ``keep_loaded_at`` appends the bronze ``_loaded_at``, which the customer
    summary uses for customers without orders. ``current`` says that ``bronze``
    holds one row per customer, as a merge leaves it, and none is to be picked.
    """
    rows = bronze.select(*CUSTOMER_COLUMNS)
    kept = (rows if current else latest_per_key(rows, ["customer_id"], ["_updated_at"])).where(valid_customer())
    cols = [
        F.col("customer_id"),
        strip_spaces("first_name").alias("first_name"),
        strip_spaces("last_name").alias("last_name"),
        normalize_email("email").alias("email"),
        phone_digits("phone").alias("phone"),
        F.col("country"),
        F.to_date("_loaded_at").alias("load_date"),
        F.to_date("_updated_at").alias("update_date"),
        F.lit(run_ts).alias("processed_at"),
    ]
    if keep_loaded_at:
        cols.append(F.col("_loaded_at"))
    return kept.select(*cols)


def is_live_order():
    """Live status (exact match, not null), and a positive amount."""
    return (F.col("status").isNotNull() & ~F.col("status").isin(*DROPPED_STATUSES)
            & (F.col("order_amount") > 0))


def stage_orders(orders: DataFrame, stg_customers: DataFrame, run_ts: datetime, current: bool = False) -> DataFrame:
    """Current version per order, kept if live, positive and placed by a staged customer.

    ``orders`` are raw change rows or, with ``current``, the state of each order.
    The customer test is a semi join, split by adaptive execution when one
    customer holds a large share of the orders.
    """
    live = (orders if current else order_state(orders)).where(is_live_order())
    staged = live.join(stg_customers.select("customer_id"), "customer_id", "left_semi")
    return staged.select(*STG_ORDER_COLUMNS[:-1], F.lit(run_ts).alias("processed_at"))


def stage_order_items(lines: DataFrame, run_ts: datetime, current: bool = False) -> DataFrame:
    """One current row per (order_id, item_sequence); no value filter. ``current`` says that ``lines`` are that already."""
    cols = ["order_id", "item_sequence", "product_id", "quantity", "unit_price", "line_total",
            "_loaded_at", "_updated_at"]
    rows = lines.select(*cols)
    if not current:
        rows = latest_per_key(rows, ["order_id", "item_sequence"], ["_updated_at", "_loaded_at"])
    return rows.select(*STG_ITEM_COLUMNS[:-1], F.lit(run_ts).alias("processed_at"))


def stage_products(products: DataFrame, run_ts: datetime) -> DataFrame:
    """One current row per product with names stripped of outer spaces."""
    cols = ["product_id", "product_name", "category", "subcategory", "unit_price", "_loaded_at",
            "_updated_at"]
    current = latest_per_key(products.select(*cols), ["product_id"], ["_updated_at", "_loaded_at"])
    return current.select(
        "product_id",
        strip_spaces("product_name").alias("product_name"),
        strip_spaces("category").alias("category"),
        strip_spaces("subcategory").alias("subcategory"),
        "unit_price",
        F.lit(run_ts).alias("processed_at"),
    )


class Staged:
    """Lazy bronze and silver tables of one source folder for one run."""

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: datetime):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.run_ts = run_ts

    @property
    def bronze_customers(self) -> DataFrame:
        return merge_customers(self.src.customer_bronze, self.src.customer_landing, self.run_ts)

    @property
    def bronze_orders(self) -> DataFrame:
        return order_state(self.src.order_landing)

    @property
    def stg_customers(self) -> DataFrame:
        return stage_customers(self.bronze_customers, self.run_ts)

    @property
    def stg_customers_with_load(self) -> DataFrame:
        return stage_customers(self.bronze_customers, self.run_ts, keep_loaded_at=True)

    @property
    def stg_orders(self) -> DataFrame:
        return stage_orders(self.src.order_landing, self.stg_customers, self.run_ts)

    @property
    def stg_order_items(self) -> DataFrame:
        return stage_order_items(self.src.order_lines, self.run_ts)

    @property
    def stg_products(self) -> DataFrame:
        return stage_products(self.src.products, self.run_ts)


def _build(spark: SparkSession, source_dir: str, name: str, pick) -> DataFrame:
    prepare(spark)
    staged = Staged(spark, source_dir, run_clock(spark).run_ts)
    store = TableStore(spark, fresh_folder(spark, name))
    return store.publish(name, pick(staged))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: current bronze row per customer, if complete and in an allowed country, cleaned."""
    return _build(spark, source_dir, "stg_customers", lambda s: s.stg_customers)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: current version per order, if live, positive and with a staged customer."""
    return _build(spark, source_dir, "stg_orders", lambda s: s.stg_orders)


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines: one current row per order and line number."""
    return _build(spark, source_dir, "stg_order_items", lambda s: s.stg_order_items)


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: current catalog row per product, names trimmed."""
    return _build(spark, source_dir, "stg_products", lambda s: s.stg_products)
