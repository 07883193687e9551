"""The latest earlier record for each key and day, without comparing every pair.

Both sides are first reduced to one row per key and day. A window then carries
the latest record forward over these rows, whose number per key is bounded by
the calendar and not by the data. Joining the result back on key and day spreads
a key with very many events over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_through_day(events: DataFrame, records: DataFrame, key: str, day: str, record: str) -> DataFrame:
    """For each distinct ``(key, day)`` of ``events`` the latest ``record`` dated on or before that day.

    ``records`` has ``key``, ``day`` and ``record`` (any orderable type); of several
    on one day the greatest counts. Returns ``key``, ``day`` and ``record`` (null if none is
    that early). Null keys find nothing and are left out.
    """
    asked = events.where(F.col(key).isNotNull()).select(key, day).distinct()
    known = records.where(F.col(key).isNotNull()).groupBy(key, day).agg(F.max(record).alias(record))
    both = known.withColumn("_asked", F.lit(0)).unionByName(asked.withColumn("_asked", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.select(key, day, "_asked", F.last(record, ignorenulls=True).over(before).alias(record))
    return found.where(F.col("_asked") == 1).drop("_asked")
