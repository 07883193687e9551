"""Rule suites of the lakehouse, single checks and the publishing gate.

Bronze rules report only; silver and gold rules may block publishing. The
full suite has 71 rules over eight tables. The summary's
``days_since_last_order`` not-null rule cannot pass by design (customers
without orders have no recency), so it is lowered to a warning.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import whole_hours_between
from tillroll.operators import checks as C
from tillroll.operators.checks import Rule
from tillroll.plans.bronze import order_state
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.marts import Gold, dim_customers_from, dim_products_from, order_fact
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from tillroll.plans.summary import customer_summary
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import TableStore
from tillroll.sources.tables import (CUSTOMER_BRONZE, ORDER_LANDING, ORDER_LINES, PRODUCTS, Sources)
from tillroll.vocab import (BRONZE_AMOUNT_ERROR_AFTER, COUNTRIES, LIVE_STATUSES, MAX_DISCOUNT_RATE,
                            MAX_ORDER_AMOUNT, MIN_DISCOUNT_RATE, MIN_ORDER_AMOUNT, SEGMENTS, STATUSES)

GOLD_TABLES = ("customer_orders_summary", "fct_orders", "dim_customers", "dim_products")

MONEY_COLUMNS = ("order_amount", "tax_amount", "shipping_cost", "discount_amount")


def bronze_customer_rules(table: str = "bronze_customers") -> list[Rule]:
    """The nine bronze customer rules; they report but never block."""
    nb = dict(blocking=False)
    return [
        Rule(table, "customer_id", C.NOT_NULL, **nb), Rule(table, "customer_id", C.UNIQUE, **nb),
        Rule(table, "first_name", C.NOT_NULL, **nb), Rule(table, "last_name", C.NOT_NULL, **nb),
        Rule(table, "email", C.NOT_NULL, **nb), Rule(table, "email", C.UNIQUE, **nb),
        Rule(table, "country", C.NOT_NULL, **nb), Rule(table, "country", C.ACCEPTED_VALUES, COUNTRIES, **nb),
        Rule(table, "_loaded_at", C.NOT_NULL, **nb),
    ]


def bronze_order_rules(table: str = "bronze_orders", customers: str = "bronze_customers") -> list[Rule]:
    """The eight bronze order rules; the amount rule errors only above 1000 failures."""
    nb = dict(blocking=False)
    return [
        Rule(table, "order_id", C.NOT_NULL, **nb), Rule(table, "order_id", C.UNIQUE, **nb),
        Rule(table, "customer_id", C.NOT_NULL, **nb),
        Rule(table, "customer_id", C.RELATIONSHIPS, (customers, "customer_id"), **nb),
        Rule(table, "order_date", C.NOT_NULL, **nb), Rule(table, "order_amount", C.NOT_NULL, **nb),
        Rule(table, "order_amount", C.EXPRESSION, "order_amount > 0",
             error_after=BRONZE_AMOUNT_ERROR_AFTER, **nb),
        Rule(table, "status", C.ACCEPTED_VALUES, STATUSES, **nb),
    ]


def silver_gold_rules(as_of: date) -> list[Rule]:
    """Rules of staged customers and orders, the summary, the fact and the dimensions."""
    sc, so, su, f, dc, dp = ("stg_customers", "stg_orders", "customer_orders_summary", "fct_orders",
                             "dim_customers", "dim_products")
    return [
        Rule(sc, "customer_id", C.UNIQUE), Rule(sc, "customer_id", C.NOT_NULL),
        Rule(sc, "email", C.UNIQUE), Rule(sc, "email", C.NOT_NULL),
        Rule(sc, "email", C.EXPRESSION, "email LIKE '%@%.%'"),
        Rule(sc, "country", C.NOT_NULL), Rule(sc, "country", C.ACCEPTED_VALUES, COUNTRIES),
        Rule(sc, "processed_at", C.NOT_NULL),
        Rule(so, "order_id", C.UNIQUE), Rule(so, "order_id", C.NOT_NULL),
        Rule(so, "customer_id", C.NOT_NULL), Rule(so, "customer_id", C.RELATIONSHIPS, (sc, "customer_id")),
        Rule(so, "order_amount", C.NOT_NULL), Rule(so, "order_amount", C.EXPRESSION, "order_amount > 0"),
        Rule(so, "status", C.ACCEPTED_VALUES, LIVE_STATUSES),
        Rule(su, "customer_id", C.UNIQUE), Rule(su, "customer_id", C.NOT_NULL),
        Rule(su, "total_orders", C.NOT_NULL), Rule(su, "total_orders", C.EXPRESSION, "total_orders >= 0"),
        Rule(su, "total_spent", C.NOT_NULL), Rule(su, "total_spent", C.EXPRESSION, "total_spent >= 0"),
        Rule(su, "customer_status", C.ACCEPTED_VALUES, SEGMENTS),
        # Customers without orders have no recency by design: warn only.
        Rule(su, "days_since_last_order", C.NOT_NULL, blocking=False),
        Rule(su, "days_since_last_order", C.EXPRESSION, "days_since_last_order >= 0"),
        Rule(f, "order_id", C.UNIQUE), Rule(f, "order_id", C.NOT_NULL),
        Rule(f, "customer_id", C.NOT_NULL), Rule(f, "customer_id", C.RELATIONSHIPS, (dc, "customer_id")),
        Rule(f, "order_date", C.NOT_NULL),
        Rule(f, "order_date", C.EXPRESSION, f"order_date <= DATE'{as_of.isoformat()}'"),
        Rule(f, "gross_order_amount", C.NOT_NULL),
        Rule(f, "gross_order_amount", C.EXPRESSION, "gross_order_amount > 0"),
        Rule(f, "net_order_amount", C.NOT_NULL),
        Rule(f, "total_order_value", C.NOT_NULL),
        Rule(f, "total_order_value", C.EXPRESSION, "total_order_value >= net_order_amount"),
        Rule(f, "discount_rate", C.NOT_NULL),
        Rule(f, "discount_rate", C.EXPRESSION, "discount_rate BETWEEN 0 AND 1"),
        Rule(f, "is_completed_flag", C.ACCEPTED_VALUES, (0, 1)),
        Rule(f, "customer_order_sequence", C.NOT_NULL),
        Rule(f, "customer_order_sequence", C.EXPRESSION, "customer_order_sequence >= 1"),
        Rule(f, "customer_cumulative_spend", C.NOT_NULL),
        Rule(f, "customer_cumulative_spend", C.EXPRESSION, "customer_cumulative_spend >= gross_order_amount"),
        Rule(dc, "customer_id", C.UNIQUE), Rule(dc, "customer_id", C.NOT_NULL),
        Rule(dc, "email", C.UNIQUE), Rule(dc, "country", C.NOT_NULL),
        Rule(dc, "country", C.ACCEPTED_VALUES, COUNTRIES),
        Rule(dp, "product_id", C.UNIQUE), Rule(dp, "product_id", C.NOT_NULL),
        Rule(dp, "product_name", C.UNIQUE), Rule(dp, "product_name", C.NOT_NULL),
        Rule(dp, "category", C.NOT_NULL), Rule(dp, "unit_price", C.NOT_NULL),
        Rule(dp, "unit_price", C.EXPRESSION, "unit_price > 0"),
    ]


def full_suite(as_of: date) -> list[Rule]:
    """All 71 rules: bronze (report only), silver and gold."""
    return bronze_customer_rules() + bronze_order_rules() + silver_gold_rules(as_of)


def graded(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    return C.grade(C.run_rules(tables, rules), rules)


# ---- single checks over the source tables -------------------------------------------------


def known_customers(src: Sources) -> DataFrame:
    """Customer ids of bronze after the landing merge: bronze ids and non-null landing ids."""
    return (src.customer_bronze.select("customer_id")
            .unionByName(src.customer_landing.select("customer_id").where(F.col("customer_id").isNotNull())))


def orphaned_customer_count(current_orders: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of current orders unknown to bronze customers."""
    ids = current_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    missing = ids.join(known.distinct(), "customer_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("orphaned_orders"))


def future_order_count(current_orders: DataFrame, as_of: date) -> DataFrame:
    return current_orders.agg(F.count_if(F.col("order_date") > F.lit(as_of)).cast("bigint")
                              .alias("future_orders"))


def negative_order_count(current_orders: DataFrame) -> DataFrame:
    return current_orders.agg(F.count_if(F.col("order_amount") < 0).cast("bigint").alias("negative_orders"))


def value_bound_failures(current_orders: DataFrame) -> DataFrame:
    """Current orders with amount outside 0.01..100000, or discount rate outside 0..1 (nulls pass)."""
    amount = F.col("order_amount")
    rate = F.try_divide(F.col("discount_amount"), F.nullif(amount, F.lit(0)))
    amount_out = ~amount.between(F.lit(MIN_ORDER_AMOUNT).cast("decimal(10,2)"),
                                 F.lit(MAX_ORDER_AMOUNT).cast("decimal(10,2)"))
    rate_out = ~rate.between(F.lit(MIN_DISCOUNT_RATE).cast("decimal(10,2)"),
                             F.lit(MAX_DISCOUNT_RATE).cast("decimal(10,2)"))
    row = current_orders.agg(F.count_if(F.coalesce(amount_out, F.lit(False))).alias("a"),
                             F.count_if(F.coalesce(rate_out, F.lit(False))).alias("r"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("order_amount").alias("bound_name"), F.col("a").cast("bigint").alias("failures")),
        F.struct(F.lit("discount_rate").alias("bound_name"), F.col("r").cast("bigint").alias("failures")))))


def stale_tables(tables: dict[str, DataFrame], run_ts: datetime, max_hours: int = 24) -> DataFrame:
    """Tables whose newest ``_loaded_at`` is more than ``max_hours`` whole hours old; empty is stale."""
    parts = [df.agg(F.max("_loaded_at").alias("last_update")).select(F.lit(name).alias("table_name"),
                                                                       "last_update")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    hours = whole_hours_between("last_update", F.lit(run_ts)).cast("bigint")
    out = union.select("table_name", "last_update", hours.alias("hours_since_update"))
    return out.where(F.col("last_update").isNull() | (F.col("hours_since_update") > max_hours))


def check_orphaned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer ids of current orders that no bronze customer has."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return orphaned_customer_count(order_state(src.order_landing), known_customers(src))


def check_future_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders dated after the run date."""
    prepare(spark)
    return future_order_count(order_state(Sources(spark, source_dir).order_landing), run_clock(spark).as_of)


def check_negative_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with a negative amount."""
    prepare(spark)
    return negative_order_count(order_state(Sources(spark, source_dir).order_landing))


def check_value_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose amount or discount rate lies outside the configured bounds."""
    prepare(spark)
    return value_bound_failures(order_state(Sources(spark, source_dir).order_landing))


def check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tables whose newest load is more than 24 whole hours old at run time."""
    prepare(spark)
    src = Sources(spark, source_dir)
    tables = {name: getattr(src, name) for name in (CUSTOMER_BRONZE, ORDER_LANDING, ORDER_LINES, PRODUCTS)}
    return stale_tables(tables, run_clock(spark).run_ts)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null values per required column of bronze customers."""
    prepare(spark)
    df = Sources(spark, source_dir).customer_bronze
    cols = ("customer_id", "first_name", "last_name", "email", "country", "_loaded_at")
    return C.row_level_counts(df, [Rule(CUSTOMER_BRONZE, c, C.NOT_NULL) for c in cols])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated values per unique column of bronze customers."""
    prepare(spark)
    df = Sources(spark, source_dir).customer_bronze
    return (C.unique_count(df, CUSTOMER_BRONZE, "customer_id")
            .unionByName(C.unique_count(df, CUSTOMER_BRONZE, "email")))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the allowed list, one row per distinct bad value."""
    prepare(spark)
    return C.values_outside(Sources(spark, source_dir).order_landing, "status", STATUSES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose non-null customer is unknown to bronze customers."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return C.relationships_count(src.order_landing, ORDER_LANDING, "customer_id", known_customers(src),
                                 "customer_id")


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows where ``order_amount > 0`` is false (null passes)."""
    prepare(spark)
    return C.row_level_counts(Sources(spark, source_dir).order_landing,
                              [Rule(ORDER_LANDING, "order_amount", C.EXPRESSION, "order_amount > 0")])


def check_no_negative_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative values in each money column of the order change rows."""
    prepare(spark)
    return C.row_level_counts(Sources(spark, source_dir).order_landing,
                              [Rule(ORDER_LANDING, c, C.NO_NEGATIVE) for c in MONEY_COLUMNS])


# ---- suites and reports ---------------------------------------------------------------------


def bronze_order_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight bronze order rules, graded; report only."""
    s = Gold(spark, source_dir).staged
    store = TableStore(spark, fresh_folder(spark, "bronze_order_checks"))
    tables = {"bronze_orders": store.publish("bronze_orders", s.bronze_orders),
              "bronze_customers": known_customers(s.src)}
    return graded(tables, bronze_order_rules()).drop("blocking")


def bronze_customer_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine bronze customer rules, graded; report only."""
    store = TableStore(spark, fresh_folder(spark, "bronze_customer_checks"))
    customers = store.publish("bronze_customers", Gold(spark, source_dir).staged.bronze_customers)
    return graded({"bronze_customers": customers}, bronze_customer_rules()).drop("blocking")


def customer_rule_failures(bronze: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of each bronze customer rule: check, column, customer and the bad value as text."""
    def rows(df: DataFrame, check: str, column: str, bad) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                         "customer_id", bad.cast("string").alias("bad_value"))

    out = {}
    for column in ("customer_id", "first_name", "last_name", "email", "country", "_loaded_at"):
        out[f"not_null_{column}"] = rows(bronze.where(F.col(column).isNull()), C.NOT_NULL, column,
                                         F.lit(None))
    for column in ("customer_id", "email"):
        dup = C.duplicate_values(bronze, column).select(column)
        out[f"unique_{column}"] = rows(bronze.join(dup, column, "left_semi"), C.UNIQUE, column, F.col(column))
    bad_country = bronze.where(F.col("country").isNotNull() & ~F.col("country").isin(*COUNTRIES))
    out["accepted_values_country"] = rows(bad_country, C.ACCEPTED_VALUES, "country", F.col("country"))
    return out


def store_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows of every bronze customer rule, one table per rule, returned together."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "check_failures"))
    customers = store.publish("bronze_customers", g.staged.bronze_customers)
    written = [store.publish(name, df) for name, df in customer_rule_failures(customers).items()]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


GOLD_KEYS = {"fct_orders": "order_id", "dim_customers": "customer_id", "dim_products": "product_id"}


def keep_failures(store: TableStore, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Write the failing rows of the rules, those of each rule to a folder of its own; returns them together."""
    rows = C.failing_rows(tables, rules, GOLD_KEYS)
    kept = store.publish("check_failures", rows, partition_by=("table_name", "column_name", "check_name"))
    return kept.select(*rows.columns)


def gold_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows of every declared rule on the order fact and the dimensions, with the bad value."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "gold_check_failures"))
    tables = suite_tables(g, store)
    tables = {name: store.publish(name, tables[name]) for name in GOLD_KEYS}
    return keep_failures(store, tables, [r for r in silver_gold_rules(g.clock.as_of) if r.table in GOLD_KEYS])


def suite_tables(g: Gold, store: TableStore) -> dict[str, DataFrame]:
    """The eight tables of the full suite: bronze and silver as written to ``store``, gold still to be written.

    Each layer is built from the written copy of the one before, so every merge runs once.
    """
    src, run_ts = g.staged.src, g.clock.run_ts
    bronze_c = store.publish("bronze_customers", g.staged.bronze_customers)
    bronze_o = store.publish("bronze_orders", g.staged.bronze_orders)
    stg_c = store.publish("stg_customers", stage_customers(bronze_c, run_ts, keep_loaded_at=True, current=True))
    stg_o = store.publish("stg_orders", stage_orders(bronze_o, stg_c, run_ts, current=True))
    dim_c = dim_customers_from(stg_c, run_ts)
    dim_p = broadcast_if_bounded(dim_products_from(stage_products(src.products, run_ts)), g.products_bound)
    return {
        "bronze_customers": bronze_c, "bronze_orders": bronze_o,
        "stg_customers": stg_c.drop("_loaded_at"), "stg_orders": stg_o,
        "customer_orders_summary": customer_summary(stg_c, stg_o, g.clock.as_of, run_ts),
        "fct_orders": order_fact(stg_o, stage_order_items(src.order_lines, run_ts), dim_c, dim_p, run_ts,
                                 g.clock.run_ts_text),
        "dim_customers": dim_c, "dim_products": dim_p,
    }


def contract_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 71 declared rules over bronze, silver and gold, with failure counts and grades.

    Tables are written once and the rules read the written copies, so the
    models are computed once for all rules.
    """
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "contract_suite"))
    tables = suite_tables(g, store)
    tables |= {name: store.publish(name, tables[name]) for name in GOLD_TABLES}
    return graded(tables, full_suite(g.clock.as_of))
