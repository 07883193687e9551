"""Campaign credit against brute force, and merged daily sketches against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tillroll.functions.dates import period_start
from tillroll.plans import buyers, metrics
from tillroll.session import prepare


def test_an_order_is_credited_to_the_latest_message_alone(spark):
    prepare(spark)
    random = np.random.default_rng(8)
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    messages = [(int(random.integers(1, 5)), str(random.choice(["email", "push", "ä"])), int(c) if c else None,
                 start + timedelta(hours=12 * int(random.integers(0, 160))), Decimal("0.1500"), bool(random.random() < 0.3))
                for c in random.integers(0, 6, 120)]
    orders = [(i, int(random.integers(1, 8)), date(2026, 1, 1) + timedelta(days=int(random.integers(0, 130))),
               None if i % 9 == 0 else Decimal(f"{i}.25")) for i in range(300)]
    sent = spark.createDataFrame(messages, "campaign_id long, channel string, customer_id long, sent_at timestamp, cost_usd decimal(10,4), converted boolean")
    placed = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, total_order_value decimal(13,2)")
    credited, revenue = defaultdict(int), defaultdict(Decimal)
    for _, customer, day, value in orders:
        before = [m for m in messages if m[2] == customer and day - timedelta(days=30) <= m[3].date() <= day]
        if before:
            best = min(before, key=lambda m: (-m[3].timestamp(), m[0], m[1].encode()))[:2]
            credited[best] += 1
            revenue[best] += value or 0
    got = {(r["campaign_id"], r["channel"]): r for r in buyers.attribution(sent, placed).collect()}
    assert got.keys() == {m[:2] for m in messages}
    for key, r in got.items():
        own = [m for m in messages if m[:2] == key]
        assert (r["messages"], r["customers_reached"], r["cost_usd"], r["conversions"]) == (
            len(own), len({m[2] for m in own} - {None}), sum(m[4] for m in own), sum(m[5] for m in own))
        assert (r["credited_orders"], r["credited_revenue"]) == (credited[key], revenue[key])


def test_merged_sketches_stay_within_five_percent(spark):
    orders = spark.range(60_000).select(F.col("id").alias("order_id"), F.pmod(F.xxhash64("id"), F.lit(9000)).alias("customer_id"),
                                        F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 90).cast("int")).alias("order_date"))
    got = metrics.rollup_sketches(metrics.daily_sketches(orders))
    exact = None
    for grain in ("day", "week", "month"):
        part = orders.groupBy(F.lit(grain).alias("grain"), period_start("order_date", grain).alias("period_start")).agg(
            F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"))
        exact = part if exact is None else exact.unionByName(part)
    rows = exact.join(got, ["grain", "period_start"], "full_outer").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert abs(r["approx_order_count"] / r["orders"] - 1) <= 0.05 and abs(r["approx_customer_count"] / r["customers"] - 1) <= 0.05
