"""Stage, check, publish: gold tables become current only after their rules pass.

Gold tables are first written to a staging store. The rules run on the
staged copies; if no blocking rule is at error level, the gold store adopts
the staged versions (a commit record, no copy). Otherwise the gate raises
and the gold store keeps its previous versions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.checks import RELATIONSHIPS, UNIQUE, Rule
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.merge import prefer_batch
from tillroll.plans.marts import Gold, dim_customers_from, dim_products_from, order_fact, order_fact_from, per_order_products
from tillroll.plans.staging import stage_orders
from tillroll.plans.quality import GOLD_TABLES, full_suite, graded, keep_failures, silver_gold_rules, suite_tables
from tillroll.session import fresh_folder
from tillroll.sources.store import TableStore

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a blocking rule is at error level; nothing was published. ``report`` has the graded rules."""

    def __init__(self, blocking: list[tuple], report: DataFrame):
        self.blocking, self.report = blocking, report
        super().__init__("gold not published; failing rules: " + "; ".join(
            f"{t}.{c} {k}: {n}" for t, c, k, n in blocking))


def blocking_errors(report: DataFrame, tables: tuple[str, ...] | None = None) -> list[tuple]:
    """Rules at error level that block publishing (optionally only on ``tables``)."""
    errors = report.where((F.col("status") == "error") & F.col("blocking"))
    if tables is not None:
        errors = errors.where(F.col("table_name").isin(*tables))
    return [tuple(r) for r in errors.select("table_name", "column_name", "check_name", "failures").collect()]


def stage_and_gate(staging: TableStore, gold: TableStore, tables: dict[str, DataFrame], rules: list[Rule],
                   publish: tuple[str, ...], gate_on: tuple[str, ...] | None = None) -> DataFrame:
    """Write the tables to publish to staging and grade the rules; returns the report.

    The other tables are written already and graded where they are.
    Publishes ``publish`` if no blocking rule is at error level, else raises
    ``QualityGateError`` and leaves the gold store as it was.
    """
    staged = {name: staging.publish(name, tables[name]) for name in publish}
    report = graded(tables | staged, rules)
    report = staging.publish("_rule_report", report)
    blocking = blocking_errors(report, gate_on)
    if blocking:
        raise QualityGateError(blocking, report)
    for name in publish:
        gold.adopt(name, staging)
    return report


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold order fact, staged, checked by the fact's rules and published only if they pass.

    Returns the staged fact; whether it was published is in the gold store.
    """
    g = Gold(spark, source_dir)
    root = fresh_folder(spark, "fct_orders")
    staging, gold = TableStore(spark, root + "/staging"), TableStore(spark, root + "/gold")
    # Staged customers and orders are written first: the running-figure step joins the
    # orders with their own daily totals, and both sides would repeat the merges behind them.
    run_ts = g.clock.run_ts
    stg_c = staging.publish("stg_customers", g.staged.stg_customers)
    stg_o = staging.publish("stg_orders", stage_orders(g.staged.src.order_landing, stg_c, run_ts))
    dim_p = broadcast_if_bounded(dim_products_from(g.staged.stg_products), g.products_bound)
    dim_c = dim_customers_from(stg_c, run_ts)
    fact = order_fact(stg_o, g.staged.stg_order_items, dim_c, dim_p, run_ts, g.clock.run_ts_text)
    tables = {"fct_orders": fact, "dim_customers": dim_c}
    rules = [r for r in silver_gold_rules(g.clock.as_of) if r.table == "fct_orders"]
    try:
        stage_and_gate(staging, gold, tables, rules, publish=("fct_orders",))
    except QualityGateError as stopped:
        log.warning("%s", stopped)
    return staging.read("fct_orders")


def worth_listing(rules: list[Rule], report: DataFrame) -> list[Rule]:
    """The rules whose failing rows are to be sought after ``report`` counted them.

    Rules that compare rows shuffle the table, so those without failures are left out; the others share one pass.
    """
    failed = {tuple(r) for r in report.where("failures > 0").select("table_name", "column_name", "check_name").collect()}
    return [r for r in rules if r.check not in (UNIQUE, RELATIONSHIPS) or (r.table, r.column, r.check) in failed]


class FactPublisher:
    """Runs of the order fact, of which readers see the last one that passed its rules.

    Each run's fact is written and checked apart. A blocked run leaves the
    published fact as it was, and the failing rows of every rule are kept.
    """

    def __init__(self, spark: SparkSession, root: str, g: Gold):
        self.spark, self.root, self.g = spark, root, g
        self.staging, self.gold = TableStore(spark, f"{root}/staging"), TableStore(spark, f"{root}/gold")
        run_ts = g.clock.run_ts
        people = self.staging.publish("stg_customers", g.staged.stg_customers)
        self.orders = self.staging.publish("stg_orders", stage_orders(g.staged.src.order_landing, people, run_ts))
        self.products = self.staging.publish("order_products", per_order_products(g.staged.stg_order_items, g.dim_products))
        self.customers = self.staging.publish("dim_customers", dim_customers_from(people, run_ts))
        self.rules = [r for r in silver_gold_rules(g.clock.as_of) if r.table == "fct_orders"]

    def publish(self, run: int, orders: DataFrame) -> DataFrame:
        """Build the fact of a run from staged orders and publish it; ``QualityGateError`` if its rules block it."""
        clock = self.g.clock
        fact = order_fact_from(orders, self.products, self.customers, clock.run_ts, clock.run_ts_text)
        tables = {"fct_orders": fact.withColumn("run", F.lit(run)), "dim_customers": self.customers}
        try:
            report, stopped = stage_and_gate(self.staging, self.gold, tables, self.rules, publish=("fct_orders",)), None
        except QualityGateError as error:
            report, stopped = error.report, error
        tables["fct_orders"] = self.staging.read("fct_orders")
        keep_failures(TableStore(self.spark, f"{self.root}/failures/{run}"), tables, worth_listing(self.rules, report))
        if stopped:
            raise stopped
        return report

    def attempt(self, run: int, orders: DataFrame) -> DataFrame:
        """Publish a run if its rules allow; returns their grades, and the run and rows that readers see afterwards."""
        try:
            report = self.publish(run, orders)
        except QualityGateError as stopped:
            log.warning("%s", stopped)
            report = stopped.report
        seen = self.gold.read("fct_orders")
        shown = (None, 0) if seen is None else tuple(seen.agg(F.max("run"), F.count("*")).first())
        return report.select(F.lit(run).alias("run"), "column_name", "check_name", "failures", "status",
                             F.lit(shown[0]).cast("int").alias("published_run"), F.lit(shown[1]).cast("long").alias("published_rows"))


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold line fact, merged into the line fact table on (order_id, item_sequence)."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "fct_order_items"))
    return merge_line_fact(store, g.fct_order_items)


def merge_line_fact(store: TableStore, lines: DataFrame) -> DataFrame:
    """Merge new line-fact rows into the stored line fact; new rows replace same-key rows."""
    current = store.read("fct_order_items")
    if current is None:
        return store.publish("fct_order_items", lines)
    return store.publish("fct_order_items",
                         prefer_batch(current, lines, ["order_id", "item_sequence"], ["processed_at"]))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full suite on staged gold; publish gold only if no blocking rule errors.

    Returns the graded rule report with ``gold_published``, the decision; a
    job that builds on gold calls ``stage_and_gate``, which raises.
    """
    g = Gold(spark, source_dir)
    root = fresh_folder(spark, "quality_gate")
    staging, gold = TableStore(spark, root + "/staging"), TableStore(spark, root + "/gold")
    try:
        report, published = stage_and_gate(staging, gold, suite_tables(g, staging), full_suite(g.clock.as_of), GOLD_TABLES), True
    except QualityGateError as stopped:
        report, published = stopped.report, False
    return report.withColumn("gold_published", F.lit(published))
