"""Per-entity sequence numbers, running totals and next versions without hot windows.

A window partitioned by customer sends all of a customer's rows to one task;
a guest account with a third of all orders would then be sorted by a single
core. These operators split the work by calendar day instead:

1. aggregate rows per (entity, day): count and sum, a map-side reduction;
2. run the per-entity window over those daily rows only, whose number is
   bounded by the calendar span, not by the data volume;
3. join the daily prefix back on (entity, day) and finish with a window
   partitioned by (entity, day), which spreads a hot entity over its days.

The result equals the plain per-entity window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_and_running_sum(df: DataFrame, entity: str, day: str, tie: Sequence[str], amount: str,
                             seq_col: str, total_col: str, total_type: str | None = None) -> DataFrame:
    """Add the entity's row number by (day, *tie) and its running sum of ``amount``.

    ``seq_col`` numbers the entity's rows from 1 in (day, tie) order.
    ``total_col`` sums ``amount`` over the entity's rows dated on or before
    the row's day, so rows of one day share one total (a RANGE frame over
    the day). Null amounts are skipped; the total is null only when every
amount so far is null. ``total_type`` is its type, if not that of a sum.
    """
    daily = df.groupBy(entity, day).agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_s"))
    by_day = Window.partitionBy(entity).orderBy(day)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    through = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = daily.select(
        entity, day,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(through).alias("_s_through"),
    )
    within_day = Window.partitionBy(entity, day).orderBy(*tie)
    joined = df.join(prefix, [entity, day], "inner")
    return (joined
            .withColumn(seq_col, (F.col("_n_before") + F.row_number().over(within_day)).cast("int"))
            .withColumn(total_col, F.col("_s_through").cast(total_type) if total_type else F.col("_s_through"))
            .drop("_n_before", "_s_through"))


def next_version_time(df: DataFrame, entity: str, ts: str, out_col: str) -> DataFrame:
    """Add the entity's next greater ``ts`` (null for its newest row).

    Rows of an entity are distinct in ``ts``. The next value within the same
    day comes from a window over (entity, day); the first row of a day takes
    the first time of the entity's next day with rows, found by a window over
    per-day minima.
    """
    day = F.to_date(F.col(ts))
    with_day = df.withColumn("_day", day)
    in_day = Window.partitionBy(entity, "_day").orderBy(ts)
    firsts = with_day.groupBy(entity, "_day").agg(F.min(ts).alias("_first"))
    by_day = Window.partitionBy(entity).orderBy("_day")
    next_day = firsts.select(entity, "_day", F.lead("_first").over(by_day).alias("_next_day_first"))
    return (with_day
            .withColumn("_next_in_day", F.lead(ts).over(in_day))
            .join(next_day, [entity, "_day"], "inner")
            .withColumn(out_col, F.coalesce("_next_in_day", "_next_day_first"))
            .drop("_day", "_next_in_day", "_next_day_first"))


def top_per_group(df: DataFrame, group: Sequence[str], score: Column | str, prefer_small: str,
                  payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``score`` per group, ties to the smaller ``prefer_small``.

    One partial aggregate: ``max(struct(score, -id, payload))``; a null score
    ranks lowest.
    """
    s = F.col(score) if isinstance(score, str) else score
    best = F.max(F.struct(s.alias("_score"), (-F.col(prefer_small)).alias("_neg"),
                          *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col("_best")[c].alias(c) for c in payload])
