"""Customer changes: an audit of changed attributes, and deletions carried through to gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.nightly import CUSTOMERS, ORDERS, merge_changes
from tillroll.plans.staging import stage_customers, stage_orders
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.lake import Change, Lake
from tillroll.sources.store import TableStore
from tillroll.sources.tables import CUSTOMER_FIELDS, Sources


def changed_attributes(rows: DataFrame) -> DataFrame:
    """One row per customer and attribute that differs between ``old`` and ``new``; for new customers, that has a value.

    Values are compared exactly, null being equal to null.
    """
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                                 for c in CUSTOMER_FIELDS])).alias("f")
    operation = F.when(F.col("old").isNull(), "INSERT").otherwise("UPDATE").alias("operation")
    out = rows.select("new.customer_id", operation, F.col("new._updated_at").alias("updated_at"), fields)
    return (out.where(~F.equal_null("f.old_value", "f.new_value"))
            .select("customer_id", "f.column_name", "operation", "f.old_value", "f.new_value", "updated_at"))


def audited_merge(spark: SparkSession, root: str, landing: DataFrame, run_ts: datetime, snapshot: DataFrame | None = None) -> DataFrame:
    """Merge an extract into the bronze customers below ``root`` and store and return the list of changes.

    Only the parts of the table that hold a changed customer are written.
    ``snapshot`` is the state to start from when the table doesn't exist.
    """
    lake = Lake(spark, root)
    landing = landing.withColumn("_deleted", F.lit(False))
    if CUSTOMERS.name not in lake.tables:
        merge_changes(lake, landing.limit(0), run_ts, snapshot)
    change = merge_changes(lake, landing, run_ts)
    audit = TableStore(spark, f"{root}/log").publish("customer_changes", changed_attributes(change.rows))
    lake.commit()
    return audit


def customer_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the customer extract into bronze and list every changed attribute with its old and new value."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return audited_merge(spark, fresh_folder(spark, "customer_audit"), src.customer_landing, run_clock(spark).run_ts, src.customer_bronze)


def deleted_customers(lake: Lake, change: Change, run_ts: datetime) -> DataFrame:
    """The customers whom a run found deleted, and the orders that leave the staged ones with each."""
    gone = change.rows.where("new._deleted and not coalesce(old._deleted, false)").select(
        "new.customer_id", F.col("new._updated_at").alias("deleted_at"), F.col("old").isNotNull().alias("was_in_bronze"))
    gone = lake.keep(gone, "deleted")
    ids = broadcast_if_bounded(gone.select("customer_id"), gone.count())
    people = stage_customers(lake.read(CUSTOMERS.name).join(ids, "customer_id", "left_semi"), run_ts)
    orders = stage_orders(lake.read(ORDERS.name).join(ids, "customer_id", "left_semi"), people, run_ts, current=True)
    removed = orders.groupBy("customer_id").agg(F.count("*").alias("orders_removed"))
    return gone.join(removed, "customer_id", "left").na.fill(0, ["orders_removed"])
