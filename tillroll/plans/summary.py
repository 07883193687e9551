"""Customer order summary: recency, frequency and monetary figures per staged customer.

Orders are aggregated to one row per customer first (partial aggregation
collapses a hot customer map-side) and only then joined to the customers,
so nothing fans out and customers without orders survive the left join.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between, midnight_utc
from tillroll.plans.staging import Staged
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import TableStore
from tillroll.vocab import ACTIVE_DAYS, AT_RISK_DAYS

SUMMARY_COLUMNS = ("customer_id", "first_name", "last_name", "email", "country", "total_orders",
                   "distinct_order_days", "total_spent", "avg_order_value", "max_order_value",
                   "min_order_value", "total_items_ordered", "avg_items_per_order", "last_order_date",
                   "days_since_last_order", "customer_status", "metric_calculated_at")

BUYER_COLUMNS = ("customer_id", "email", "country", "total_orders", "total_spent", "avg_order_value",
                 "last_order_date", "days_since_last_order", "customer_status")


def order_totals(stg_orders: DataFrame) -> DataFrame:
    """Per customer: counts, spend and item figures of its staged orders, and the latest order date."""
    return stg_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("order_date").alias("distinct_order_days"),
        F.sum("order_amount").alias("total_spent"),
        F.avg("order_amount").alias("avg_order_value"),
        F.max("order_amount").alias("max_order_value"),
        F.min("order_amount").alias("min_order_value"),
        F.sum("item_count").alias("total_items_ordered"),
        F.avg("item_count").alias("avg_items_per_order"),
        F.max("order_date").alias("latest_order_date"),
    )


def segment(latest_order_date, as_of: date, active_days: int = ACTIVE_DAYS,
            at_risk_days: int = AT_RISK_DAYS):
    """'Active' within ``active_days`` of ``as_of`` (inclusive), 'At Risk' within ``at_risk_days``, else 'Inactive'."""
    d = F.col(latest_order_date) if isinstance(latest_order_date, str) else latest_order_date
    return (F.when(d >= F.lit(as_of - timedelta(days=active_days)), F.lit("Active"))
            .when(d >= F.lit(as_of - timedelta(days=at_risk_days)), F.lit("At Risk"))
            .otherwise(F.lit("Inactive")))


def summarize(customers: DataFrame, totals: DataFrame, as_of: date, run_ts: datetime) -> DataFrame:
    """Join per-customer totals to customers and derive recency and segment.

    ``customers`` carries the bronze ``_loaded_at``, the fallback last-order
    time of a customer without orders; ``totals`` is ``order_totals``.
    """
    j = customers.join(totals, "customer_id", "left")
    zero = F.lit(0)
    latest = F.col("latest_order_date")
    return j.select(
        "customer_id", "first_name", "last_name", "email", "country",
        F.coalesce("total_orders", zero.cast("bigint")).alias("total_orders"),
        F.coalesce("distinct_order_days", zero.cast("bigint")).alias("distinct_order_days"),
        F.coalesce("total_spent", zero.cast("decimal(20,2)")).alias("total_spent"),
        F.coalesce("avg_order_value", zero.cast("decimal(14,6)")).alias("avg_order_value"),
        F.coalesce("max_order_value", zero.cast("decimal(10,2)")).alias("max_order_value"),
        F.coalesce("min_order_value", zero.cast("decimal(10,2)")).alias("min_order_value"),
        F.coalesce("total_items_ordered", zero.cast("bigint")).alias("total_items_ordered"),
        F.coalesce("avg_items_per_order", zero.cast("double")).alias("avg_items_per_order"),
        F.coalesce(midnight_utc(latest), F.col("_loaded_at")).alias("last_order_date"),
        days_between(latest, F.lit(as_of)).alias("days_since_last_order"),
        segment(latest, as_of).alias("customer_status"),
        F.lit(run_ts).alias("metric_calculated_at"),
    )


def customer_summary(customers: DataFrame, stg_orders: DataFrame, as_of: date,
                     run_ts: datetime) -> DataFrame:
    """One row per staged customer with order counts, spend, items, recency and segment."""
    return summarize(customers, order_totals(stg_orders), as_of, run_ts)


def buyers_only(customers: DataFrame, stg_orders: DataFrame, as_of: date) -> DataFrame:
    """Shorter summary of customers with at least one staged order (inner join)."""
    totals = order_totals(stg_orders)
    j = customers.join(totals, "customer_id", "inner")
    return j.select(
        "customer_id", "email", "country", "total_orders", "total_spent", "avg_order_value",
        F.col("latest_order_date").alias("last_order_date"),
        days_between("latest_order_date", F.lit(as_of)).alias("days_since_last_order"),
        segment("latest_order_date", as_of).alias("customer_status"),
    )


def customer_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged customer: order counts, spend, items, last order, days since it and segment."""
    prepare(spark)
    clock = run_clock(spark)
    staged = Staged(spark, source_dir, clock.run_ts)
    out = customer_summary(staged.stg_customers_with_load, staged.stg_orders, clock.as_of, clock.run_ts)
    store = TableStore(spark, fresh_folder(spark, "customer_orders_summary"))
    return store.publish("customer_orders_summary", out)


def customer_summary_buyers_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shorter customer summary listing only customers with at least one staged order."""
    prepare(spark)
    clock = run_clock(spark)
    staged = Staged(spark, source_dir, clock.run_ts)
    return buyers_only(staged.stg_customers, staged.stg_orders, clock.as_of)
