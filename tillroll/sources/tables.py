"""Source tables of the nightly retail load, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` dataset under the source folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_BRONZE = "customer_bronze"
CUSTOMER_LANDING = "customer_landing"
ORDER_LANDING = "order_landing"
ORDER_LINES = "order_lines"
PRODUCTS = "products"
CAMPAIGN_LINES = "campaign_lines"
PAYMENT_SEED = "payment_seed"

SOURCE_TABLES = (CUSTOMER_BRONZE, CUSTOMER_LANDING, ORDER_LANDING, ORDER_LINES, PRODUCTS,
                 CAMPAIGN_LINES, PAYMENT_SEED)

# Columns of the customer landing extract and of bronze customers.
CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "country")
ORDER_FIELDS = ("customer_id", "order_date", "order_amount", "tax_amount", "shipping_cost",
                "discount_amount", "item_count", "status")
LINE_FIELDS = ("product_id", "quantity", "unit_price", "line_total")
PRODUCT_FIELDS = ("product_name", "category", "subcategory", "unit_price")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """The source tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def row_count(self, name: str) -> int:
        """Rows of a source table; Parquet answers from file footers."""
        return read_source(self.spark, self.source_dir, name).count()
