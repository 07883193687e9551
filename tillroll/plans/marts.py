"""Gold layer: dimensions, the order fact, the line fact and product reports.

Plan shape of the order fact:

- lines are matched to products through a broadcast of the product
  dimension (a reference table with a proven row bound), so a product on
  a tenth of all lines causes no skewed shuffle;
- lines are aggregated to one row per order before joining the orders, so
  counts and sums cannot fan out;
- the customer's order sequence and running spend come from the skew-safe
  daily-prefix operator instead of one window per customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of_week, week_start
from tillroll.functions.money import add, safe_ratio
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.running import sequence_and_running_sum, top_per_group
from tillroll.plans.staging import Staged
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import TableStore
from tillroll.sources.tables import PRODUCTS, Sources
from tillroll.vocab import COMPLETED

FACT_COLUMNS = ("order_id", "customer_id", "first_name", "last_name", "email", "customer_country",
                "order_date", "order_year", "order_month", "order_quarter", "order_day_of_week",
                "gross_order_amount", "tax_amount", "shipping_cost", "discount_amount",
                "net_order_amount", "total_order_value", "item_count", "distinct_products",
                "product_names", "product_categories", "status", "is_completed_flag",
                "avg_item_price", "discount_rate", "customer_order_sequence",
                "customer_cumulative_spend", "processed_at", "run_timestamp")

COMPLETED_COLUMNS = ("order_id", "customer_id", "first_name", "country", "order_date", "order_year",
                     "order_month", "gross_amount", "discount_amount", "net_amount", "fees", "total_value",
                     "discount_rate", "customer_order_sequence", "customer_cumulative_spend", "processed_at")

LINE_FACT_COLUMNS = ("order_id", "item_sequence", "customer_id", "order_date", "product_id",
                     "product_name", "category", "subcategory", "quantity", "unit_price",
                     "line_total", "processed_at")


def dim_customers_from(stg_customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Current attributes per staged customer (type 1: latest values only)."""
    return stg_customers.select("customer_id", "first_name", "last_name", "email", "country",
                                F.lit(run_ts).alias("processed_at"))


def dim_products_from(stg_products: DataFrame) -> DataFrame:
    """Current name, category, subcategory and price per staged product."""
    return stg_products.select("product_id", "product_name", "category", "subcategory", "unit_price")


def _line_products(stg_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    dim = dim_products.select(F.col("product_id").alias("matched_product_id"), "product_name", "category")
    return stg_items.select("order_id", "item_sequence", "product_id").join(
        dim, F.col("product_id") == F.col("matched_product_id"), "left")


def per_order_products(stg_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per order with lines: distinct matched products; matched names and categories by line order."""
    # Lines meet by order before names are joined, so that only keys are shuffled.
    keys = stg_items.select("order_id", "item_sequence", "product_id").repartition("order_id")
    lines = _line_products(keys, dim_products)
    ordered = F.array_sort(F.collect_list(F.struct("item_sequence", "product_name", "category", "matched_product_id")))
    matched = F.array_compact(F.transform("_lines", lambda x: x["matched_product_id"]))
    return lines.groupBy("order_id").agg(ordered.alias("_lines")).select(
        "order_id", F.size(F.array_distinct(matched)).cast("bigint").alias("distinct_products"),
        F.array_compact(F.transform("_lines", lambda x: x["product_name"])).alias("product_names"),
        F.array_compact(F.transform("_lines", lambda x: x["category"])).alias("product_categories"),
    )


def order_fact(stg_orders: DataFrame, stg_items: DataFrame, dim_customers: DataFrame,
               dim_products: DataFrame, run_ts: datetime, run_ts_text: str) -> DataFrame:
    """One row per staged order, with customer, calendar, money, products, ratios and running figures."""
    return order_fact_from(stg_orders, per_order_products(stg_items, dim_products), dim_customers, run_ts, run_ts_text)


def order_fact_from(stg_orders: DataFrame, products: DataFrame, dim_customers: DataFrame, run_ts: datetime, run_ts_text: str) -> DataFrame:
    """The order fact where ``products`` gives the products of each order already."""
    cust = dim_customers.select("customer_id", "first_name", "last_name", "email",
                                F.col("country").alias("customer_country"))
    # Numbered before names and products are joined, so that these aren't shuffled by customer and day.
    numbered = sequence_and_running_sum(stg_orders.drop("processed_at"), "customer_id", "order_date", ["order_id"], "order_amount",
                                        "customer_order_sequence", "customer_cumulative_spend", "decimal(20,2)")
    o = numbered.join(cust, "customer_id", "left").join(products, "order_id", "left")
    gross = F.col("order_amount")
    net = gross - F.col("discount_amount")
    o = o.select(
        "order_id", "customer_id", "first_name", "last_name", "email", "customer_country", "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        day_of_week("order_date").alias("order_day_of_week"),
        gross.alias("gross_order_amount"), "tax_amount", "shipping_cost", "discount_amount",
        net.alias("net_order_amount"),
        add(net, "tax_amount", "shipping_cost").alias("total_order_value"),
        "item_count", "distinct_products", "product_names", "product_categories", "status",
        F.when(F.col("status") == COMPLETED, 1).otherwise(0).alias("is_completed_flag"),
        safe_ratio(gross, "item_count", 2, 12).alias("avg_item_price"),
        safe_ratio("discount_amount", gross, 4, 8).alias("discount_rate"),
        "customer_order_sequence", "customer_cumulative_spend",
    )
    return o.select(*FACT_COLUMNS[:-2], F.lit(run_ts).alias("processed_at"),
                    F.lit(run_ts_text).alias("run_timestamp"))


def order_values(stg_orders: DataFrame, dim_customers: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged order with the order fact's date parts and total value, and the country if customers are given.

    ``extra`` names further columns of the orders to keep.
    """
    o = stg_orders
    if dim_customers is not None:
        o = o.join(dim_customers.select("customer_id", F.col("country").alias("customer_country")), "customer_id", "left")
    net = F.col("order_amount") - F.col("discount_amount")
    return o.select("order_id", "order_date", *extra, F.year("order_date").alias("order_year"),
                    F.month("order_date").alias("order_month"),
                    add(net, "tax_amount", "shipping_cost").alias("total_order_value"),
                    *[c for c in ("customer_country",) if dim_customers is not None])


def completed_order_fact(stg_orders: DataFrame, dim_customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Completed orders only, filtered before numbering, with fees and running figures."""
    done = stg_orders.where(F.col("status") == COMPLETED)
    cust = dim_customers.select("customer_id", "first_name", "country")
    o = done.join(cust, "customer_id", "left")
    gross = F.col("order_amount")
    net = gross - F.col("discount_amount")
    fees = F.col("tax_amount") + F.col("shipping_cost")
    o = o.select(
        "order_id", "customer_id", "first_name", "country", "order_date",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        gross.alias("gross_amount"), "discount_amount", net.alias("net_amount"), fees.alias("fees"),
        (net + fees).alias("total_value"),
        safe_ratio("discount_amount", gross, 4, 8).alias("discount_rate"),
    )
    o = sequence_and_running_sum(o, "customer_id", "order_date", ["order_id"], "gross_amount",
                                 "customer_order_sequence", "customer_cumulative_spend", "decimal(20,2)")
    return o.select(*COMPLETED_COLUMNS[:-1], F.lit(run_ts).alias("processed_at"))


def order_item_fact(stg_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame,
                    run_ts: datetime) -> DataFrame:
    """One row per staged line of a staged order, with order and product attributes."""
    orders = stg_orders.select("order_id", "customer_id", "order_date")
    dim = dim_products.select(F.col("product_id").alias("_pid"), "product_name", "category", "subcategory")
    j = (stg_items.join(orders, "order_id", "inner")
         .join(dim, F.col("product_id") == F.col("_pid"), "left"))
    return j.select(*LINE_FACT_COLUMNS[:-1], F.lit(run_ts).alias("processed_at"))


def product_sales(dim_products: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Per catalog product: orders, distinct buyers, units, revenue, first and last sale."""
    sales = line_fact.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_total").alias("revenue"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    j = dim_products.select("product_id", "product_name", "category").join(sales, "product_id", "left")
    return j.select(
        "product_id", "product_name", "category",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("distinct_customers", F.lit(0).cast("bigint")).alias("distinct_customers"),
        F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        "first_sale_date", "last_sale_date",
    )


def top_products(line_fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                 by: str = "customer_country") -> DataFrame:
    """Best-selling product by line revenue per customer country (k = 1, ties to the smaller id).

    Lines of unknown products or without a country are left out. Revenue is
    reduced to (country, product) before ranking, so the ranking step sees
    at most one row per product and country.
    """
    countries = dim_customers.select("customer_id", F.col("country").alias(by))
    known = dim_products.select("product_id")
    lines = (line_fact.select("customer_id", "product_id", "line_total")
             .join(known, "product_id", "left_semi")
             .join(countries, "customer_id", "inner")
             .where(F.col(by).isNotNull()))
    revenue = lines.groupBy(by, "product_id").agg(F.sum("line_total").alias("revenue"))
    best = top_per_group(revenue, [by], "revenue", "product_id", ["product_id", "revenue"])
    names = dim_products.select("product_id", "product_name")
    return best.join(names, "product_id", "left").select(by, "product_id", "product_name", "revenue")


def calendar(order_changes: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest order date, inclusive, with calendar parts."""
    span = order_changes.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    days = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        day_of_week("date_day").alias("day_of_week"),
        week_start("date_day").alias("week_start"),
    )


class Gold:
    """Lazy gold tables of one source folder for one run."""

    def __init__(self, spark: SparkSession, source_dir: str):
        prepare(spark)
        self.spark = spark
        self.clock = run_clock(spark)
        self.staged = Staged(spark, source_dir, self.clock.run_ts)
        self.products_bound = Sources(spark, source_dir).row_count(PRODUCTS)

    @property
    def dim_customers(self) -> DataFrame:
        return dim_customers_from(self.staged.stg_customers, self.clock.run_ts)

    @property
    def dim_products(self) -> DataFrame:
        return broadcast_if_bounded(dim_products_from(self.staged.stg_products), self.products_bound)

    @property
    def fct_orders(self) -> DataFrame:
        return order_fact(self.staged.stg_orders, self.staged.stg_order_items, self.dim_customers,
                          self.dim_products, self.clock.run_ts, self.clock.run_ts_text)

    @property
    def fct_completed_orders(self) -> DataFrame:
        return completed_order_fact(self.staged.stg_orders, self.dim_customers, self.clock.run_ts)

    @property
    def fct_order_items(self) -> DataFrame:
        return order_item_fact(self.staged.stg_order_items, self.staged.stg_orders, self.dim_products,
                               self.clock.run_ts)


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark, fresh_folder(spark, name)).publish(name, df)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension: current attributes, one row per staged customer."""
    return _publish(spark, "dim_customers", Gold(spark, source_dir).dim_customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension: current name, category, subcategory and price per staged product."""
    return _publish(spark, "dim_products", Gold(spark, source_dir).dim_products)


def fct_completed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact of completed orders only, with fees and completed-only running figures."""
    return Gold(spark, source_dir).fct_completed_orders


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per catalog product: orders, distinct buyers, units, revenue, first and last sale."""
    g = Gold(spark, source_dir)
    return product_sales(g.dim_products, g.fct_order_items)


def top_product_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling product by line revenue in each customer country."""
    g = Gold(spark, source_dir)
    return top_products(g.fct_order_items, g.dim_customers, g.dim_products)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension across the span of order dates, one row per day."""
    prepare(spark)
    return calendar(Sources(spark, source_dir).order_landing)
