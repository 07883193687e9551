"""Join helpers: broadcast only a side whose size is proven small.

A dimension is broadcast when an upper bound of its row count, taken from
its source table (Parquet answers ``count()`` from file footers), is below
the limit; otherwise the join stays a shuffle join, where adaptive
execution still converts it at runtime if the measured side is small, and
splits skewed partitions when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 5_000_000
"""Rows of a dimension that may be broadcast (a few hundred MB at most for narrow rows)."""


def broadcast_if_bounded(dim: DataFrame, row_bound: int | None,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when ``row_bound`` (its rows at most) is within ``limit``."""
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(dim)
    return dim
