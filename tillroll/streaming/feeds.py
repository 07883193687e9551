"""Structured Streaming versions of the change feeds and the campaign file load.

Each stream applies its micro-batches with ``foreachBatch`` to a versioned
table. Progress lives in the stream checkpoint; the state lives in the
table. The batch functions are the batch merges, which are idempotent and
independent of arrival order: a replayed batch or a restart after a stop
changes nothing, and late rows are never dropped (no watermark), because a
late change must still win when it is the newest version.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.bronze import (BRONZE_CUSTOMERS, BRONZE_ORDERS, CUSTOMER_COLUMNS, ORDER_COLUMNS,
                                   fold_customer_changes, fold_order_changes, folded_orders, merge_customers,
                                   stamp_audit, with_merge_column)
from tillroll.plans.marts import order_values
from tillroll.plans.nightly import ORDERS, fold_orders, keys
from tillroll.plans.staging import Staged, stage_orders
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.campaign import append_campaign_lines
from tillroll.sources.lake import Keyed, Lake
from tillroll.sources.store import TableStore
from tillroll.sources.tables import CAMPAIGN_LINES, CUSTOMER_LANDING, ORDER_LANDING, Sources, read_source


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table read as a stream of its files (new files are picked up as they land)."""
    schema = read_source(spark, source_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a folder or a pattern; this pattern matches the table's own name alone.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def run_stream(changes: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Start ``foreachBatch`` over ``changes`` with progress kept in ``checkpoint``."""
    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def customer_cdc_batch(store: TableStore, base: DataFrame, run_ts: datetime):
    """Batch function: merge all changes so far into ``base``, the bronze state before the stream began."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = fold_customer_changes(store, stamp_audit(batch, run_ts))
        merged = merge_customers(base, changes.drop("_first_extract"), run_ts)
        store.publish(BRONZE_CUSTOMERS, with_merge_column(merged).select(*CUSTOMER_COLUMNS, "_merged_at"))
    return apply


def order_status_batch(store: TableStore):
    """Batch function: fold one batch of order change rows into the current order state."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        fold_order_changes(store, batch)
    return apply


def campaign_files_batch(spark: SparkSession, root: str):
    """Batch function: append the files of one batch of landed lines, each file once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_campaign_lines(spark, f"{root}/campaigns", f"{root}/campaign_rejects", f"{root}/campaign_files",
                              batch)
    return apply


ORDER_SALES = Keyed("order_sales", ("order_id",), "order_id")
DAILY_SALES = Keyed("daily_sales", ("order_date", "customer_country"), "order_date")


def daily_sales_batch(spark: SparkSession, root: str, staged_customers: DataFrame, run_ts: datetime):
    """Batch function: bring daily sales up to date with one batch of order changes.

    The stored amounts of the changed orders are replaced, and then the days on
    which one of them was or is dated are added up anew. A repeated batch finds nothing changed.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        lake = Lake(spark, root)
        orders = lake.keep(keys(fold_orders(lake, batch).rows, "order_id"), "orders")
        changed = lake.read(ORDERS.name).join(orders, "order_id", "left_semi")
        sales = order_values(stage_orders(changed, staged_customers, run_ts), staged_customers)
        sales = lake.replace(ORDER_SALES, sales.select("order_id", "order_date", "customer_country", "total_order_value"), orders)
        days = lake.keep(keys(sales.rows, "order_date"), "days")
        totals = lake.read(ORDER_SALES.name).join(days, "order_date", "left_semi").groupBy(*DAILY_SALES.keys).agg(
            F.count("*").alias("order_count"), F.sum("total_order_value").cast("decimal(23,2)").alias("revenue"))
        lake.replace(DAILY_SALES, totals, days)
        lake.commit()
    return apply


def landed_file_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The lines of text files as they land in a folder, with the file's path, its modification time and line numbers.

    A file is read as one value, since its lines are numbered; campaign files are far smaller than the 2 GB that a value holds.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"),
                                       F.col("_metadata.file_modification_time").alias("file_modified_at"), "value")
    lines = files.select("file_name", "file_modified_at", F.posexplode(F.split("value", "\n")).alias("place", "line"))
    return lines.select("file_name", "file_modified_at", (F.col("place") + 1).alias("line_no"), "line")


def ingest_landed_files(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Load the campaign files that landed since the last call, each once, and return the whole campaign table."""
    run_stream(landed_file_lines(spark, folder, max_files), campaign_files_batch(spark, root), f"{root}/_stream").awaitTermination()
    return spark.read.parquet(f"{root}/campaigns")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per customer country, kept current from the stream of order changes."""
    prepare(spark)
    root, run_ts = fresh_folder(spark, "daily_sales_stream"), run_clock(spark).run_ts
    customers = TableStore(spark, f"{root}/customers").publish("stg_customers", Staged(spark, source_dir, run_ts).stg_customers)
    run_stream(stream_table(spark, source_dir, ORDER_LANDING), daily_sales_batch(spark, root, customers, run_ts), f"{root}/_stream").awaitTermination()
    return Lake(spark, root).read(DAILY_SALES.name)


def stream_customer_cdc_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the customer change stream to bronze customers in micro-batches, idempotently."""
    prepare(spark)
    root = fresh_folder(spark, "customer_cdc_stream")
    store = TableStore(spark, root)
    base = with_merge_column(Sources(spark, source_dir).customer_bronze).select(*CUSTOMER_COLUMNS, "_merged_at")
    store.publish(BRONZE_CUSTOMERS, base)
    q = run_stream(stream_table(spark, source_dir, CUSTOMER_LANDING),
                   customer_cdc_batch(store, base, run_clock(spark).run_ts), f"{root}/_stream")
    q.awaitTermination()
    return store.read(BRONZE_CUSTOMERS).select(*CUSTOMER_COLUMNS)


def stream_order_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order from the stream of order change rows."""
    prepare(spark)
    root = fresh_folder(spark, "order_status_stream")
    store = TableStore(spark, root)
    q = run_stream(stream_table(spark, source_dir, ORDER_LANDING), order_status_batch(store), f"{root}/_stream")
    q.awaitTermination()
    return folded_orders(store)


def stream_campaign_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest landed campaign lines as a stream, each file once across restarts, into the campaign table."""
    prepare(spark)
    root = fresh_folder(spark, "campaign_stream")
    q = run_stream(stream_table(spark, source_dir, CAMPAIGN_LINES), campaign_files_batch(spark, root),
                   f"{root}/_stream")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/campaigns")
