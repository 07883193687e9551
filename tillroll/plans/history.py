"""Customer history models and key-merge jobs.

- ``scd1_customer_overwrite``: latest attributes per customer (type 1).
- ``scd2_customer_snapshot``: every version with its validity interval (type 2).
- ``high_water_mark_filter``, ``incremental_merge_*``: the building blocks
  of incremental model runs.
- ``schema_change_guard``: refuse a merge whose columns differ from the target's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.history import rebuild_touched, scd1, scd2
from tillroll.operators.latest import latest_per_key
from tillroll.operators.merge import (SchemaChangeError, at_or_after_mark, guard_schema, prefer_batch,
                                      replace_by_key, schema_differences)
from tillroll.session import fresh_folder, prepare, utc
from tillroll.sources.store import TableStore
from tillroll.sources.tables import CUSTOMER_FIELDS, Sources

HISTORY_COLUMNS = ("customer_id", *CUSTOMER_FIELDS, "valid_from", "valid_to")
LINE_COLUMNS = ("order_id", "item_sequence", "product_id", "quantity", "unit_price", "line_total",
                "_loaded_at", "_updated_at")


def customer_versions(bronze: DataFrame, landing: DataFrame, landing_time_fallback: bool) -> DataFrame:
    """Bronze and landing customer rows as versions, with their source rank and extract time.

    Landing rows without a key are left out. With ``landing_time_fallback``
    a landing row without ``_updated_at`` counts at its extract time;
    otherwise it is left out.
    """
    b = bronze.select("customer_id", *CUSTOMER_FIELDS, "_updated_at",
                      F.lit(1).alias("_bronze"), F.lit(None).cast("timestamp").alias("extracted_at"))
    lnd = landing.where(F.col("customer_id").isNotNull())
    if landing_time_fallback:
        lnd = lnd.withColumn("_updated_at", F.coalesce("_updated_at", "extracted_at"))
    else:
        lnd = lnd.where(F.col("_updated_at").isNotNull())
    lnd = lnd.select("customer_id", *CUSTOMER_FIELDS, "_updated_at", F.lit(0).alias("_bronze"), "extracted_at")
    return b.unionByName(lnd)


def latest_customers(bronze: DataFrame, landing: DataFrame) -> DataFrame:
    """Type 1: per customer the newest version; on a tie a landing row beats a bronze row, then the later extract."""
    v = customer_versions(bronze, landing, landing_time_fallback=True)
    won = scd1(v, ["customer_id"], ["_updated_at", (1 - F.col("_bronze")), "extracted_at"])
    return won.select("customer_id", *CUSTOMER_FIELDS, "_updated_at")


def _history(versions: DataFrame) -> DataFrame:
    """History rows (plus the hidden ranking columns) from version rows."""
    return scd2(versions, ["customer_id"], "_updated_at", ["_bronze", "extracted_at"])


def _versions_of(history: DataFrame) -> DataFrame:
    return history.drop("valid_to").withColumnRenamed("valid_from", "_updated_at")


def customer_history(bronze: DataFrame, landing: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Type 2 history; with ``previous`` only the keys receiving versions are rebuilt.

    Rows of one customer and time form one version: a bronze row wins, then
    the later extract, then the other columns as text.
    """
    new_versions = customer_versions(bronze, landing, landing_time_fallback=False)
    return rebuild_touched(previous, new_versions, ["customer_id"], _history, _versions_of)


def scd1_customer_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 customer dimension: latest known attributes per customer, no history."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return latest_customers(src.customer_bronze, src.customer_landing)


def scd2_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer history: bronze versions first, then landing versions arriving late.

    The snapshot is written after each step; the second step rebuilds the
    intervals of every customer that received a version.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "customer_history"))
    empty_landing = src.customer_landing.limit(0)
    first = store.publish("customer_history", customer_history(src.customer_bronze, empty_landing))
    second = customer_history(src.customer_bronze.limit(0), src.customer_landing, previous=first)
    final = store.publish("customer_history", second)
    return final.select(*HISTORY_COLUMNS)


def high_water_mark_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows at or after the newest change time of bronze customers (inclusive mark)."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return at_or_after_mark(src.customer_landing, src.customer_bronze, "_updated_at")


def reduced_landing(landing: DataFrame) -> DataFrame:
    """One landing row per customer: newest change (null lowest), then latest extract."""
    keyed = landing.where(F.col("customer_id").isNotNull())
    return latest_per_key(keyed, ["customer_id"], ["_updated_at", "extracted_at"])


def incremental_merge_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unconditional key merge: each batch customer replaces the target row, newer or not."""
    prepare(spark)
    src = Sources(spark, source_dir)
    cols = ["customer_id", *CUSTOMER_FIELDS, "_updated_at"]
    return replace_by_key(src.customer_bronze.select(*cols), reduced_landing(src.customer_landing).select(*cols),
                          ["customer_id"])


def incremental_merge_order_items(spark: SparkSession, source_dir: str, cut: str = "2026-12-01") -> DataFrame:
    """Composite-key merge of lines loaded from ``cut`` on into earlier lines on (order_id, item_sequence)."""
    prepare(spark)
    lines = Sources(spark, source_dir).order_lines.select(*LINE_COLUMNS)
    at = F.lit(utc(cut))
    return prefer_batch(lines.where(F.col("_loaded_at") < at), lines.where(F.col("_loaded_at") >= at),
                        ["order_id", "item_sequence"], ["_updated_at", "_loaded_at"])


def schema_change_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the landing extract's columns with bronze customers; refuse the merge on any difference.

    Returns one row per differing column; when there is any, the guarded
    merge raised and nothing was written.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    source, target = src.customer_landing, src.customer_bronze
    rows = schema_differences(source, target)
    store = TableStore(spark, fresh_folder(spark, "guarded_merge"))
    try:
        guard_schema(source, target)
        store.publish("customers", source)
    except SchemaChangeError:
        pass
    return spark.createDataFrame(rows, "column_name string, change string, source_type string, target_type string")
