"""Incremental extracts against a stored checkpoint, and bronze retention.

An extract reads only source rows changed strictly after the checkpoint.
The checkpoint moves to the newest change loaded only after the extract was
written, so a failure between the two repeats the extract instead of losing
rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import CheckpointStore, TableStore, newest
from tillroll.sources.tables import Sources
from tillroll.vocab import RETENTION_DAYS


def changed_since(source: DataFrame, checkpoint: datetime | None, column: str = "_updated_at") -> DataFrame:
    """Rows with ``column`` strictly after the checkpoint (all non-null rows without one).

    The filter is pushed into the Parquet scan (or the JDBC query).
    """
    if checkpoint is None:
        return source.where(F.col(column).isNotNull())
    return source.where(F.col(column) > F.lit(checkpoint))


def extract_increment(store: TableStore, marks: CheckpointStore, name: str, source: DataFrame,
                      default_checkpoint: datetime | None, column: str = "_updated_at") -> DataFrame:
    """Write the rows changed since the stored checkpoint, then advance it; returns the written rows."""
    checkpoint = marks.get(name, default_checkpoint)
    written = store.publish(name, changed_since(source, checkpoint, column))
    marks.set(name, newest(written, column) or checkpoint)
    return written


def incremental_extract_customers(spark: SparkSession, source_dir: str,
                                  checkpoint: datetime = datetime(2026, 12, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Customer source rows changed strictly after the stored checkpoint; the checkpoint then advances."""
    prepare(spark)
    store = TableStore(spark, fresh_folder(spark, "customer_extract"))
    marks = CheckpointStore(spark, store.root)
    return extract_increment(store, marks, "customer_extract", Sources(spark, source_dir).customer_landing,
                             checkpoint)


def retention_tier(df: DataFrame, as_of: date, days: int = RETENTION_DAYS, column: str = "_loaded_at"):
    """'archive' for rows loaded before ``as_of - days`` (00:00 UTC), else 'hot'."""
    cut = datetime.combine(as_of - timedelta(days=days), datetime.min.time(), tzinfo=timezone.utc)
    return F.when(F.col(column) < F.lit(cut), F.lit("archive")).otherwise(F.lit("hot"))


def split_by_age(store: TableStore, rows: DataFrame, as_of: date, days: int = RETENTION_DAYS) -> DataFrame:
    """Write hot and archive rows to their own tables; the input is not touched.

    Both writes are committed before anything could remove the input, and
    each is a filter on the same tier expression, so no row is lost or
    written twice. Returns both tables together with their tier.
    """
    tiered = rows.withColumn("tier", retention_tier(rows, as_of, days))
    hot = store.publish("hot", tiered.where(F.col("tier") == "hot"))
    archive = store.publish("archive", tiered.where(F.col("tier") == "archive"))
    return hot.unionByName(archive)


def bronze_retention_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split bronze order rows into hot and archive sets by 90-day load age, each written apart."""
    prepare(spark)
    store = TableStore(spark, fresh_folder(spark, "order_retention"))
    return split_by_age(store, Sources(spark, source_dir).order_landing, run_clock(spark).as_of)
