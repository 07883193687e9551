"""The nightly refresh: land, merge into bronze, rebuild silver and gold, check, publish.

Steps run in a fixed order as plain function calls; each layer is written
and the next layer reads the written copy, so a failure leaves earlier
layers committed and later ones on their previous versions. Gold is staged,
graded by the full rule suite and published only when no blocking rule
errors; bronze rules report but never block. Customer rows are taken by the
time of their extract, so a change that arrives late is loaded too; that mark
moves as soon as bronze is written, whether or not gold is published, so no row
is merged again under a later run time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.bronze import BRONZE_ORDERS, load_customers, order_state
from tillroll.plans.marts import (dim_customers_from, dim_products_from, order_fact, order_item_fact)
from tillroll.plans.publish import GOLD_TABLES, QualityGateError, stage_and_gate
from tillroll.plans.quality import full_suite
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from tillroll.plans.summary import customer_summary
from tillroll.session import RunClock, fresh_folder, prepare, run_clock
from tillroll.sources.campaign import append_campaign_lines
from tillroll.sources.store import CheckpointStore, TableStore, newest
from tillroll.sources.tables import PRODUCTS, Sources

RUN_MARK = "nightly_run"
ARRIVAL_MARK = "customer_arrival"


def nightly_refresh(spark: SparkSession, src: Sources, root: str, clock: RunClock,
                    initial_bronze: DataFrame | None = None) -> dict[str, DataFrame]:
    """One nightly run under ``root``; returns the tables it wrote.

    If the rules block publishing, ``QualityGateError`` is raised with the
    tables written so far as ``written``; gold and the run mark stay as they were.
    """
    lake = TableStore(spark, f"{root}/lake")
    staging = TableStore(spark, f"{root}/staging")
    gold = TableStore(spark, f"{root}/gold")
    marks = CheckpointStore(spark, root)
    run_ts = clock.run_ts

    # Land: campaign files once each, and the customer extract since the last checkpoint.
    append_campaign_lines(spark, f"{root}/landing/campaigns", f"{root}/landing/campaign_rejects",
                          f"{root}/landing/campaign_files", src.campaign_lines)
    landed = lake.publish("customer_extract", landing_since(src.customer_landing, marks.get(ARRIVAL_MARK)))

    # Bronze: merge customers (partitioned by load date), fold order changes into order state.
    bronze_c = load_customers(lake, marks, landed, run_ts, initial=initial_bronze)
    marks.advance(ARRIVAL_MARK, newest(landed, "extracted_at"))
    bronze_o = lake.publish(BRONZE_ORDERS, order_state(src.order_landing))

    # Silver.
    stg_c = lake.publish("stg_customers", stage_customers(bronze_c, run_ts, keep_loaded_at=True, current=True))
    stg_o = lake.publish("stg_orders", stage_orders(bronze_o, stg_c, run_ts, current=True))
    stg_i = lake.publish("stg_order_items", stage_order_items(src.order_lines, run_ts))
    stg_p = lake.publish("stg_products", stage_products(src.products, run_ts))

    # Gold, staged and graded before publishing.
    dim_c = dim_customers_from(stg_c, run_ts)
    dim_p = broadcast_if_bounded(dim_products_from(stg_p), src.row_count(PRODUCTS))
    tables = {
        "bronze_customers": bronze_c, "bronze_orders": bronze_o,
        "stg_customers": stg_c.drop("_loaded_at"), "stg_orders": stg_o,
        "customer_orders_summary": customer_summary(stg_c, stg_o, clock.as_of, run_ts),
        "fct_orders": order_fact(stg_o, stg_i, dim_c, dim_p, run_ts, clock.run_ts_text),
        "dim_customers": dim_c, "dim_products": dim_p,
    }
    lines = staging.publish("fct_order_items", order_item_fact(stg_i, stg_o, dim_p, run_ts))
    written = {"bronze_customers": bronze_c, "bronze_orders": bronze_o, "stg_customers": stg_c,
               "stg_orders": stg_o, "stg_order_items": stg_i, "stg_products": stg_p,
               "fct_order_items_staged": lines}
    try:
        written["rule_report"] = stage_and_gate(staging, gold, tables, full_suite(clock.as_of), publish=GOLD_TABLES)
    except QualityGateError as stopped:
        stopped.written = written | {"rule_report": stopped.report}
        raise
    gold.adopt("fct_order_items", staging)
    marks.set(RUN_MARK, run_ts)
    return written | {name: gold.read(name) for name in GOLD_TABLES}


def landing_since(landing: DataFrame, arrival: datetime | None) -> DataFrame:
    """Customer rows extracted after the last ones that bronze took."""
    return landing if arrival is None else landing.where(F.col("extracted_at") > F.lit(arrival))


def run_log(written: dict[str, DataFrame], published: bool, run_ts: datetime) -> DataFrame:
    """One row per written table: its name, rows and whether gold was published this run."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", F.lit(published).alias("gold_published"),
                      F.lit(run_ts).alias("run_ts"))


def medallion_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run end to end; returns the run log of written tables."""
    prepare(spark)
    src = Sources(spark, source_dir)
    clock = run_clock(spark)
    root = fresh_folder(spark, "nightly")
    try:
        written, published = nightly_refresh(spark, src, root, clock, initial_bronze=src.customer_bronze), True
    except QualityGateError as stopped:
        written, published = stopped.written, False
    return run_log(written, published, clock.run_ts.astimezone(timezone.utc))
