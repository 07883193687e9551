"""Time-grained metrics over the order fact.

A metric is a small spec (measure, aggregate, time column, allowed grains
and dimensions); ``metric`` applies it as one grouped aggregate and refuses
grains or dimensions the spec does not list. All statuses count.

The jobs here build only the columns of the fact that metrics use; its product
lists and running figures would cost most of the time and change no metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import period_start
from tillroll.plans.marts import Gold, order_values
from tillroll.session import fresh_folder
from tillroll.sources.store import TableStore


@dataclass(frozen=True)
class MetricSpec:
    name: str
    measure: str
    aggregate: str
    time_column: str
    grains: tuple[str, ...]
    dimensions: tuple[str, ...] = ()


TOTAL_REVENUE = MetricSpec("total_revenue", "total_order_value", "sum", "order_date",
                           ("day", "week", "month", "quarter", "year"),
                           ("customer_country", "order_year", "order_month"))
ORDER_COUNT = MetricSpec("order_count", "order_id", "count_distinct", "order_date", ("day", "week", "month"))
AVG_ORDER_VALUE = MetricSpec("avg_order_value", "total_order_value", "average", "order_date",
                             ("day", "month", "year"))
APPROX_ORDER_COUNT = MetricSpec("approx_order_count", "order_id", "approx_count_distinct", "order_date",
                                ("day", "week", "month"))

APPROX_RELATIVE_SD = 0.01
"""Relative standard deviation of the approximate distinct count (HyperLogLog++).

Five standard deviations fit in the stated 5 % bound; small daily counts
are counted nearly exactly by the sparse representation.
"""


def _aggregate(spec: MetricSpec) -> Column:
    m = F.col(spec.measure)
    if spec.aggregate == "sum":
        return F.sum(m)
    if spec.aggregate == "count_distinct":
        return F.count_distinct(m)
    if spec.aggregate == "average":
        return F.avg(m)
    if spec.aggregate == "approx_count_distinct":
        return F.greatest(F.approx_count_distinct(m, APPROX_RELATIVE_SD), F.lit(1)).cast("bigint")
    raise ValueError(f"unknown aggregate {spec.aggregate}")


def metric(fact: DataFrame, spec: MetricSpec, grain: str, dimensions: tuple[str, ...] = (),
           period_column: str = "period_start") -> DataFrame:
    """One row per (period, *dimensions) with rows: the metric's aggregate."""
    if grain not in spec.grains:
        raise ValueError(f"{spec.name} does not allow grain {grain!r}; allowed: {spec.grains}")
    bad = [d for d in dimensions if d not in spec.dimensions]
    if bad:
        raise ValueError(f"{spec.name} does not allow dimensions {bad}; allowed: {spec.dimensions}")
    period = period_start(spec.time_column, grain).alias(period_column)
    return fact.groupBy(period, *dimensions).agg(_aggregate(spec).alias(spec.name))


def metric_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue by month and customer country."""
    gold = Gold(spark, source_dir)
    return metric(order_values(gold.staged.stg_orders, gold.dim_customers), TOTAL_REVENUE, "month", ("customer_country",))


def metric_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders by week (weeks start on Monday)."""
    return metric(order_values(Gold(spark, source_dir).staged.stg_orders), ORDER_COUNT, "week", period_column="week_start")


def metric_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value by day."""
    return metric(order_values(Gold(spark, source_dir).staged.stg_orders), AVG_ORDER_VALUE, "day", period_column="order_date")


def metric_order_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders by day, for dashboards over a very large fact."""
    return metric(order_values(Gold(spark, source_dir).staged.stg_orders), APPROX_ORDER_COUNT, "day", period_column="order_date")


SKETCH_SIZE = 14
"""Binary logarithm of a sketch's registers: 0.8 % standard error, and at most 16 KB for a day."""


def daily_sketches(orders: DataFrame) -> DataFrame:
    """One row per day with sketches of its distinct orders and customers, which longer periods can merge."""
    return orders.groupBy("order_date").agg(F.hll_sketch_agg("order_id", SKETCH_SIZE).alias("orders"),
                                            F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def rollup_sketches(days: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Estimated distinct orders and customers per period, from the days' sketches alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start("order_date", g).alias("period_start")) for g in grains]))
    merged = days.select(starts.alias("p"), "orders", "customers").groupBy("p.grain", "p.period_start").agg(
        F.hll_union_agg("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"))
    return merged.select("grain", "period_start", F.hll_sketch_estimate("orders").alias("approx_order_count"),
                         F.hll_sketch_estimate("customers").alias("approx_customer_count"))


def order_buyer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate orders and distinct buyers per day, week and month from stored daily summaries."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "order_buyer_rollup"))
    return rollup_sketches(store.publish("daily_order_sketches", daily_sketches(g.staged.stg_orders)))
