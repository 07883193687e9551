"""Bronze layer: merge nightly extracts into current-state customer and order tables.

Customers: the landing extract is upserted into bronze customers; a strictly
newer source version updates a row, a new key is inserted, nothing is
deleted (``merge_customers``). Orders: every change row is applied to the
order's state; the newest version wins and the first load time is kept
(``order_state``). Both results are independent of arrival order and of
repeated rows, so replays are harmless.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.latest import latest_per_key
from tillroll.operators.merge import current_versions, guard_schema, upsert_newer
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import CheckpointStore, TableStore, newest
from tillroll.sources.tables import CUSTOMER_FIELDS, Sources

BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_ORDERS = "bronze_orders"
CUSTOMER_CHANGES = "customer_changes"
CUSTOMER_EXTRACT_MARK = "customer_extract"

CUSTOMER_COLUMNS = ("customer_id", *CUSTOMER_FIELDS, "_loaded_at", "_updated_at", "_operation")

BRONZE_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in CUSTOMER_FIELDS],
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_updated_at", T.TimestampType()),
    T.StructField("_operation", T.StringType()),
    T.StructField("_merged_at", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
])

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount", "tax_amount",
                 "shipping_cost", "discount_amount", "item_count", "status", "_loaded_at",
                 "_updated_at")

# Order of change rows of one order: newest change, then latest load, then status.
ORDER_VERSION_ORDER = ("_updated_at", "_loaded_at", "status")
# Order of landing rows of one customer: newest change, then latest extract.
CUSTOMER_CHANGE_ORDER = ("_updated_at", "extracted_at")


def stamp_audit(landing: DataFrame, run_ts: datetime) -> DataFrame:
    """Incoming customer rows with audit columns: source time, or the run time when missing.

    Rows without a key cannot be merged and are left out.
    """
    return (landing.where(F.col("customer_id").isNotNull())
            .withColumn("_updated_at", F.coalesce(F.col("_updated_at"), F.lit(run_ts))))


def merge_customers(bronze: DataFrame, landing: DataFrame, run_ts: datetime, replace_all: bool = False,
                    fields: tuple[str, ...] = CUSTOMER_FIELDS) -> DataFrame:
    """New bronze customer state after applying one landing extract, which gives ``fields``.

    ``replace_all`` replaces the whole row of an updated key, audit columns
    included (``_loaded_at = run_ts``), and drops the merge-time column.
    """
    changes = stamp_audit(landing, run_ts)
    merged = upsert_newer(bronze, changes, ["customer_id"], fields, version="_updated_at",
                          change_order=list(CUSTOMER_CHANGE_ORDER), run_ts=run_ts,
                          replace_all=replace_all, merged_col=None if replace_all else "_merged_at")
    return merged


def fold_customer_changes(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add a batch to the stored changes, of which each customer's winning one and first extract are kept.

    A maximum doesn't depend on order, split or repetition, so merging the
    result into the first bronze state always gives what one merge of all
    changes would. Rows of ``batch`` have a key and a change time.
    """
    rows = batch.withColumn("_first_extract", F.col("extracted_at"))
    kept = store.read(CUSTOMER_CHANGES)
    if kept is not None:
        rows = kept.unionByName(rows)
    return store.publish(CUSTOMER_CHANGES, latest_per_key(rows, ["customer_id"], list(CUSTOMER_CHANGE_ORDER),
                                                          extra_aggs=[F.min("_first_extract").alias("_first_extract")]))


def fold_order_changes(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add a batch of order changes to the stored state and return the orders as ``order_state`` gives them.

    The winning version keeps its own load time, which decides later ties;
    the first load time stands beside it.
    """
    rows = batch.select(*ORDER_COLUMNS).withColumn("_first_load", F.col("_loaded_at"))
    current = store.read(BRONZE_ORDERS)
    if current is not None:
        rows = current.unionByName(rows)
    store.publish(BRONZE_ORDERS, latest_per_key(rows, ["order_id"], list(ORDER_VERSION_ORDER),
                                                extra_aggs=[F.min("_first_load").alias("_first_load")]))
    return folded_orders(store)


def folded_orders(store: TableStore) -> DataFrame:
    return store.read(BRONZE_ORDERS).withColumn("_loaded_at", F.col("_first_load")).select(*ORDER_COLUMNS)


def order_state(order_changes: DataFrame) -> DataFrame:
    """One row per order: its current version and its first load time."""
    return current_versions(order_changes.select(*ORDER_COLUMNS), ["order_id"],
                            list(ORDER_VERSION_ORDER))


def with_merge_column(bronze: DataFrame) -> DataFrame:
    """Bronze customers with the merge-time column, null where never merged."""
    if "_merged_at" in bronze.columns:
        return bronze
    return bronze.withColumn("_merged_at", F.lit(None).cast("timestamp"))


def load_customers(store: TableStore, marks: CheckpointStore, landing: DataFrame,
                   run_ts: datetime, replace_all: bool = False,
                   initial: DataFrame | None = None) -> DataFrame:
    """Nightly bronze customer load; returns the committed new state.

    Creates the typed table when missing, merges the extract, writes the new
    state beside the old one partitioned by load date, commits it, and only
    then advances the extract checkpoint to the greatest time that the source gave
    (not the run time that stands in for a missing one).
    ``initial`` is the state to start from when the table has no version
    yet (a bronze snapshot left by earlier loads).
    """
    if initial is not None and not store.exists(BRONZE_CUSTOMERS):
        current = with_merge_column(initial).select(*CUSTOMER_COLUMNS, "_merged_at")
    else:
        current = store.ensure(BRONZE_CUSTOMERS, BRONZE_CUSTOMER_SCHEMA, partition_by=("load_date",))
        current = current.drop("load_date")
    merged = merge_customers(current, landing, run_ts, replace_all=replace_all)
    merged = with_merge_column(merged).select(*CUSTOMER_COLUMNS, "_merged_at")
    guard_schema(merged, current)
    written = store.publish(BRONZE_CUSTOMERS, merged.withColumn("load_date", F.to_date("_loaded_at")),
                            partition_by=("load_date",), cluster_by=("customer_id",))
    marks.advance(CUSTOMER_EXTRACT_MARK, newest(landing.where(F.col("customer_id").isNotNull()), "_updated_at"))
    return written.drop("load_date")


def bronze_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the nightly customer landing extract into bronze customers."""
    prepare(spark)
    clock = run_clock(spark)
    src = Sources(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "bronze_customer_upsert"))
    marks = CheckpointStore(spark, store.root)
    return load_customers(store, marks, src.customer_landing, clock.run_ts, initial=src.customer_bronze)


def bronze_customer_upsert_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant merge that replaces the whole row of an updated customer, audit columns included."""
    prepare(spark)
    clock = run_clock(spark)
    src = Sources(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "bronze_customer_upsert_all_columns"))
    target = src.customer_bronze
    merged = merge_customers(target, src.customer_landing, clock.run_ts, replace_all=True)
    store.publish(BRONZE_CUSTOMERS, merged.select(*CUSTOMER_COLUMNS))
    return store.read(BRONZE_CUSTOMERS)


def bronze_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all order change rows to an empty bronze orders table; current state per order."""
    prepare(spark)
    src = Sources(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "bronze_order_upsert"))
    return store.publish(BRONZE_ORDERS, order_state(src.order_landing))
