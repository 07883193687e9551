"""Incremental model runs: recompute only what a batch touched, from full history.

- Silver customers: restage the customers merged since the previous run;
  a restaged customer that now fails the rules is removed.
- Customer summary: recompute customers whose bronze row or any order row
  arrived, from all their orders, then refresh recency for everyone (a
  customer ages into another segment without any new row).
- Order fact: replace every fact row of customers touched by new or changed
  orders (including an order's previous customer), lines or dimension rows,
  so sequence numbers and running spend are renumbered correctly.

Changed keys are taken from bronze, before any filter, so a key that stops
passing a filter is still seen and removed. Every run writes its tables
and the next run reads the written copies, which keeps plans short.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.bronze import (BRONZE_CUSTOMERS, CUSTOMER_CHANGES, CUSTOMER_COLUMNS, CUSTOMER_EXTRACT_MARK,
                                   fold_customer_changes, load_customers, merge_customers, with_merge_column)
from tillroll.plans.marts import dim_customers_from, dim_products_from, order_fact
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from tillroll.plans.summary import customer_summary, segment
from tillroll.session import fresh_folder, prepare, run_clock, utc
from tillroll.sources.store import CheckpointStore, TableStore, newest
from tillroll.sources.tables import PRODUCTS, Sources

STAGED_RUN_MARK = "stg_customers_run"


def keys_of(*frames: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-null keys found in any of the frames."""
    out = None
    for f in frames:
        k = f.select(key).where(F.col(key).isNotNull())
        out = k if out is None else out.unionByName(k)
    return out.distinct()


def restage_customers(staged: DataFrame | None, bronze: DataFrame, since: datetime | None,
                      run_ts: datetime) -> DataFrame:
    """Staged customers after restaging those merged into bronze after ``since``.

    A missing target or mark means a full load.
    """
    if staged is None or since is None:
        return stage_customers(bronze, run_ts)
    changed = bronze.where(F.col("_merged_at") > F.lit(since)).select("customer_id").distinct()
    fresh = stage_customers(bronze.join(changed, "customer_id", "left_semi"), run_ts)
    return staged.join(changed, "customer_id", "left_anti").unionByName(fresh)


def incremental_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers staged incrementally over two nightly runs.

    Run 1 stages bronze customers alone; run 2 merges the landing extract
    into bronze and restages only the customers it inserted or updated.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    root = fresh_folder(spark, "incremental_stg_customers")
    store, marks = TableStore(spark, root), CheckpointStore(spark, root)
    run1, run2 = utc("2026-12-31 02:00"), run_clock(spark).run_ts
    bronze1 = with_merge_column(src.customer_bronze)
    store.publish("stg_customers", restage_customers(None, bronze1, None, run1))
    marks.set(STAGED_RUN_MARK, run1)
    bronze2 = load_customers(store, marks, src.customer_landing, run2, initial=bronze1)
    since = marks.get(STAGED_RUN_MARK)
    out = store.publish("stg_customers", restage_customers(store.read("stg_customers"), bronze2, since, run2))
    marks.set(STAGED_RUN_MARK, run2)
    return out


def refresh_recency(summary: DataFrame, as_of: date) -> DataFrame:
    """Re-derive days since the last order and the segment of every customer for ``as_of``."""
    latest = F.when(F.col("total_orders") > 0, F.to_date("last_order_date"))
    return (summary.withColumn("days_since_last_order", days_between(latest, F.lit(as_of)))
            .withColumn("customer_status", segment(latest, as_of)))


def orders_of(order_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Every change row of the orders that have any row placed by one of ``customers``."""
    touched = order_rows.join(customers, "customer_id", "left_semi").select("order_id").distinct()
    return order_rows.join(touched, "order_id", "left_semi")


def update_summary(previous: DataFrame, staged_customers: DataFrame, order_rows: DataFrame,
                   affected: DataFrame, as_of: date, run_ts: datetime) -> DataFrame:
    """Summary with affected customers recomputed from full history and recency refreshed for all."""
    customers = staged_customers.join(affected, "customer_id", "left_semi")
    staged_orders = stage_orders(orders_of(order_rows, affected), staged_customers, run_ts)
    fresh = customer_summary(customers, staged_orders.join(affected, "customer_id", "left_semi"), as_of, run_ts)
    kept = (previous.join(affected, "customer_id", "left_anti")
            .join(staged_customers.select("customer_id"), "customer_id", "left_semi"))
    return refresh_recency(kept.unionByName(fresh), as_of)


def incremental_customer_summary(spark: SparkSession, source_dir: str, cut: str = "2026-12-01") -> DataFrame:
    """Customer summary built in two batches split at ``cut`` by load time."""
    prepare(spark)
    src = Sources(spark, source_dir)
    root = fresh_folder(spark, "incremental_customer_summary")
    store = TableStore(spark, root)
    at = F.lit(utc(cut))
    clock = run_clock(spark)
    run1 = utc(cut + " 02:00")
    bronze_all, orders_all = src.customer_bronze, src.order_landing
    bronze1 = bronze_all.where(F.col("_loaded_at") < at)
    orders1 = orders_all.where(F.col("_loaded_at") < at)
    staged1 = stage_customers(bronze1, run1, keep_loaded_at=True)
    first = store.publish("customer_orders_summary",
                          customer_summary(staged1, stage_orders(orders1, staged1, run1), run1.date(), run1))
    # Batch 2: the remaining bronze rows and the landing extract, and the remaining order rows.
    bronze2 = store.publish("bronze_customers", merge_customers(bronze_all, src.customer_landing, clock.run_ts))
    staged2 = store.publish("stg_customers", stage_customers(bronze2, clock.run_ts, keep_loaded_at=True))
    new_orders = orders_all.where(F.col("_loaded_at") >= at)
    affected = keys_of(
        bronze_all.where(F.col("_loaded_at") >= at),
        bronze2.where(F.col("_merged_at") == F.lit(clock.run_ts)),
        orders_of(orders_all, keys_of(new_orders)).select("customer_id"),
        orders_all.join(new_orders.select("order_id").distinct(), "order_id", "left_semi").select("customer_id"),
    )
    return store.publish("customer_orders_summary",
                         update_summary(first, staged2, orders_all, affected, clock.as_of, clock.run_ts))


def incremental_fct_orders(spark: SparkSession, source_dir: str, cut: str = "2026-07-01") -> DataFrame:
    """Order fact built in two batches split at ``cut`` by load time; batch 2 replaces affected customers."""
    prepare(spark)
    src = Sources(spark, source_dir)
    root = fresh_folder(spark, "incremental_fct_orders")
    store = TableStore(spark, root)
    at = F.lit(utc(cut))
    clock = run_clock(spark)
    run1 = utc(cut + " 02:00")
    bound = src.row_count(PRODUCTS)
    orders_all, lines_all = src.order_landing, src.order_lines
    dim_p = broadcast_if_bounded(dim_products_from(stage_products(src.products, run1)), bound)

    # Run 1: everything loaded before the cut.
    # Staged orders are written first, since the fact reads them more than once.
    stg_c1 = stage_customers(with_merge_column(src.customer_bronze), run1)
    stg_o1 = store.publish("stg_orders", stage_orders(orders_all.where(F.col("_loaded_at") < at), stg_c1, run1))
    items1 = stage_order_items(lines_all.where(F.col("_loaded_at") < at), run1)
    fact1 = store.publish("fct_orders", order_fact(stg_o1, items1, dim_customers_from(stg_c1, run1), dim_p,
                                                   run1, run1.strftime("%Y-%m-%d %H:%M:%S")))

    # Run 2: merge the landing extract, find affected customers, rebuild their rows.
    bronze2 = store.publish(BRONZE_CUSTOMERS, merge_customers(src.customer_bronze, src.customer_landing,
                                                              clock.run_ts))
    stg_c2 = store.publish("stg_customers", stage_customers(bronze2, clock.run_ts, current=True))
    new_orders = orders_all.where(F.col("_loaded_at") >= at)
    new_lines = lines_all.where(F.col("_loaded_at") >= at)
    changed_orders = keys_of(new_orders, new_lines, key="order_id")
    affected = keys_of(
        orders_all.join(changed_orders, "order_id", "left_semi"),
        bronze2.where(F.col("_merged_at") == F.lit(clock.run_ts)),
    )
    affected = store.publish("affected_customers", affected)
    rows = orders_of(orders_all, affected)
    stg_o2 = store.publish("stg_orders", stage_orders(rows, stg_c2, clock.run_ts).join(affected, "customer_id", "left_semi"))
    items2 = stage_order_items(lines_all.join(stg_o2.select("order_id"), "order_id", "left_semi"), clock.run_ts)
    fresh = order_fact(stg_o2, items2, dim_customers_from(stg_c2, clock.run_ts), dim_p, clock.run_ts,
                       clock.run_ts_text)
    kept = fact1.join(affected, "customer_id", "left_anti")
    return store.publish("fct_orders", kept.unionByName(fresh).select(*fresh.columns))


def late_data_backfill(spark: SparkSession, source_dir: str, replay_from: str = "2026-12-10",
                       replay_to: str = "2026-12-20") -> DataFrame:
    """Apply each nightly customer extract in order, then replay a past range of extracts.

    Each extract is folded into the stored changes before the checkpoint
    advances to the greatest time that the source gave. A replayed range
    changes nothing. A row without change time counts as of its extract, and a
    new customer's load time is that of the first extract with a row of it.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    root = fresh_folder(spark, "late_data_backfill")
    store, marks = TableStore(spark, root), CheckpointStore(spark, root)
    landing = src.customer_landing
    # One time for each night; whole microseconds don't depend on the driver's time zone.
    nights = sorted(r[0] for r in landing.select(F.unix_micros("extracted_at")).distinct().collect())
    lo, hi = (int(utc(text).timestamp()) * 1_000_000 for text in (replay_from, replay_to + " 23:59:59"))
    for night in nights + [n for n in nights if lo <= n < hi + 1_000_000]:
        batch = landing.where((F.col("extracted_at") == F.timestamp_micros(F.lit(night))) & F.col("customer_id").isNotNull())
        fold_customer_changes(store, batch.withColumn("_updated_at", F.coalesce("_updated_at", "extracted_at")))
        marks.advance(CUSTOMER_EXTRACT_MARK, newest(batch, "_updated_at"))
    changes, run_ts = store.read(CUSTOMER_CHANGES), run_clock(spark).run_ts
    if changes is None:
        return store.publish(BRONZE_CUSTOMERS, src.customer_bronze).select(*CUSTOMER_COLUMNS)
    merged = merge_customers(with_merge_column(src.customer_bronze), changes.drop("_first_extract"), run_ts)
    inserted = (F.col("_operation") == "INSERT") & F.coalesce(F.col("_merged_at") == F.lit(run_ts), F.lit(False))
    merged = merged.join(changes.select("customer_id", "_first_extract"), "customer_id", "left").withColumn(
        "_loaded_at", F.when(inserted, F.col("_first_extract")).otherwise(F.col("_loaded_at")))
    return store.publish(BRONZE_CUSTOMERS, merged.select(*CUSTOMER_COLUMNS, "_merged_at")).select(*CUSTOMER_COLUMNS)
