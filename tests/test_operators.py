"""Edge cases of the operators and models on small rows built here (all values are made up)."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import checks as C
from tillroll.operators.checks import Rule
from tillroll.operators.latest import latest_per_key, winner_struct
from tillroll.operators.merge import at_or_after_mark, upsert_newer
from tillroll.operators.running import next_version_time, sequence_and_running_sum
from tillroll.plans.marts import order_fact, per_order_products
from tillroll.plans.publish import worth_listing
from tillroll.plans.quality import orphaned_customer_count, stale_tables
from tillroll.plans.staging import stage_customers
from tillroll.plans.summary import segment

UTC = timezone.utc
RUN = datetime(2027, 1, 1, 2, 0, tzinfo=UTC)


def ts(*a):
    return datetime(*a, tzinfo=UTC)


CUST = ("customer_id bigint, first_name string, last_name string, email string, phone string, country string, "
        "_loaded_at timestamp, _updated_at timestamp, _operation string")


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [(1, "b", ts(2026, 1, 1)), (1, "a", ts(2026, 1, 1)), (1, "z", ts(2025, 1, 1)), (2, None, ts(2026, 1, 1))]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, "k bigint, v string, t timestamp")
        got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t"]).collect()}
        assert got == {1: "b", 2: None}


def test_stage_customers_cleans_and_filters_after_picking_the_newest(spark):
    rows = [
        (1, " Ann ", "Lee", " A@X.COM ", "+1 (555) 010-9", "US", ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
        (2, "Bo", "Ng", "b@x.io", None, "us", ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
        (3, "Cy", "Oh", "c@x.io", None, "GB", ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
        (4, "Di", "Po", "d@x.io", None, None, ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
        (5, "Ed", "Qu", "e@x.io", None, "DE", ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
        (5, "Ed", "Qu", None, None, "DE", ts(2026, 1, 1), ts(2026, 2, 1), "UPDATE"),
        (6, "\tFay", "Ro", "f@x.io", "\t555", "FR", ts(2026, 1, 1), ts(2026, 1, 1), "INSERT"),
    ]
    got = {r.customer_id: r for r in stage_customers(spark.createDataFrame(rows, CUST), RUN).collect()}
    assert set(got) == {1, 6}
    assert (got[1].first_name, got[1].email, got[1].phone) == ("Ann", "a@x.com", "+15550109")
    assert got[6].first_name == "\tFay" and got[6].phone == "555"


def test_segments_at_their_inclusive_bounds(spark):
    as_of = date(2027, 1, 1)
    days = [30, 31, 90, 91]
    df = spark.createDataFrame([(date.fromordinal(as_of.toordinal() - d),) for d in days] + [(None,)], "d date")
    got = [r.s for r in df.select(segment("d", as_of).alias("s")).collect()]
    assert got == ["Active", "At Risk", "At Risk", "Inactive", "Inactive"]


ORDERS = ("order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), "
          "tax_amount decimal(10,2), shipping_cost decimal(10,2), discount_amount decimal(10,2), item_count int, "
          "status string, processed_at timestamp")


def _fact(spark, orders, items=None, products=None):
    o = spark.createDataFrame(orders, ORDERS)
    i = spark.createDataFrame(items or [], "order_id bigint, item_sequence int, product_id bigint, quantity int, "
                                           "unit_price decimal(10,2), line_total decimal(10,2), processed_at timestamp")
    p = spark.createDataFrame(products or [], "product_id bigint, product_name string, category string, "
                                              "subcategory string, unit_price decimal(10,2)")
    c = spark.createDataFrame([(7, "A", "B", "a@b.c", "US", RUN)], "customer_id bigint, first_name string, "
                              "last_name string, email string, country string, processed_at timestamp")
    return {r.order_id: r for r in order_fact(o, i, c, p, RUN, "2027-01-01 02:00:00").collect()}


def test_fact_money_ratios_and_nulls(spark):
    d = date(2026, 5, 1)
    got = _fact(spark, [
        (1, 7, d, Decimal("100"), Decimal("8"), Decimal("5"), Decimal("10"), 3, "COMPLETED", RUN),
        (2, 7, d, Decimal("50"), Decimal("1"), Decimal("1"), Decimal("1"), 0, "PENDING", RUN),
        (3, 7, d, Decimal("50"), Decimal("1"), Decimal("1"), None, 2, "SHIPPED", RUN),
        (4, 7, d, Decimal("1.00"), Decimal("0"), Decimal("0"), Decimal("0"), 8, "SHIPPED", RUN),
    ])
    one = got[1]
    assert (one.net_order_amount, one.total_order_value) == (Decimal("90.00"), Decimal("103.00"))
    assert (one.avg_item_price, one.discount_rate, one.is_completed_flag) == (Decimal("33.33"), Decimal("0.1000"), 1)
    assert got[2].avg_item_price is None and got[2].is_completed_flag == 0
    assert got[3].net_order_amount is None and got[3].total_order_value is None and got[3].discount_rate is None
    assert got[4].avg_item_price == Decimal("0.13")


def test_sequence_and_running_spend_share_a_day(spark):
    d1, d2 = date(2026, 5, 1), date(2026, 5, 2)
    z = Decimal("0")
    got = _fact(spark, [
        (11, 7, d1, Decimal("10"), z, z, z, 1, "SHIPPED", RUN),
        (12, 7, d1, Decimal("20"), z, z, z, 1, "SHIPPED", RUN),
        (13, 7, d2, Decimal("5"), z, z, z, 1, "SHIPPED", RUN),
    ])
    assert [got[k].customer_order_sequence for k in (11, 12, 13)] == [1, 2, 3]
    assert [got[k].customer_cumulative_spend for k in (11, 12, 13)] == [Decimal("30.00"), Decimal("30.00"),
                                                                       Decimal("35.00")]


def test_skew_safe_running_figures_equal_a_plain_window(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), date(2026, 1, 1 + rnd.randrange(20)),
             None if rnd.random() < 0.1 else Decimal(rnd.randrange(1, 999))) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, c bigint, d date, a decimal(10,2)")
    fast = sequence_and_running_sum(df, "c", "d", ["id"], "a", "seq", "tot")
    w = Window.partitionBy("c").orderBy("d", "id")
    rng = Window.partitionBy("c").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    slow = df.withColumn("seq", F.row_number().over(w)).withColumn("tot", F.sum("a").over(rng))
    assert sorted(fast.collect()) == sorted(slow.select(*fast.columns).collect())


def test_next_version_equals_lead(spark):
    rnd = random.Random(3)
    rows = {(rnd.choice([1, 2, 2, 2]), ts(2026, 1, 1 + rnd.randrange(5), rnd.randrange(24))) for _ in range(200)}
    df = spark.createDataFrame(sorted(rows), "k bigint, t timestamp")
    fast = next_version_time(df, "k", "t", "nxt")
    slow = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(fast.collect()) == sorted(slow.select(*fast.columns).collect())


def test_product_lists_keep_repeats_and_skip_unknown(spark):
    items = spark.createDataFrame([(1, 1, 10), (1, 2, 10), (1, 3, 99), (2, 1, 99)],
                                  "order_id bigint, item_sequence int, product_id bigint")
    dim = spark.createDataFrame([(10, "A", "cat")], "product_id bigint, product_name string, category string")
    got = {r.order_id: r for r in per_order_products(items, dim).collect()}
    assert got[1].distinct_products == 1 and got[1].product_names == ["A", "A"]
    assert got[2].distinct_products == 0 and got[2].product_names == []


def test_upsert_newer_cases(spark):
    target = spark.createDataFrame([
        (1, "old", "x", "x", "x", "US", ts(2026, 1, 1), ts(2026, 1, 5), "INSERT"),
        (2, "old", "x", "x", "x", "US", ts(2026, 1, 1), ts(2026, 1, 5), "INSERT"),
        (3, "old", "x", "x", "x", "US", ts(2026, 1, 1), ts(2026, 1, 5), "INSERT"),
    ], CUST)
    changes = spark.createDataFrame([
        (1, "new", "x", "x", "x", "US", ts(2026, 1, 6), RUN),
        (2, "new", "x", "x", "x", "US", ts(2026, 1, 5), RUN),
        (3, "new", "x", "x", "x", "US", ts(2026, 1, 4), RUN),
        (4, "new", "x", "x", "x", "US", ts(2026, 1, 4), RUN),
    ], "customer_id bigint, first_name string, last_name string, email string, phone string, country string, "
       "_updated_at timestamp, extracted_at timestamp")
    fields = ("first_name", "last_name", "email", "phone", "country")
    out = upsert_newer(target, changes, ["customer_id"], fields, version="_updated_at",
                       change_order=["_updated_at", "extracted_at"], run_ts=RUN)
    got = {r.customer_id: r for r in out.collect()}
    assert [got[k].first_name for k in (1, 2, 3, 4)] == ["new", "old", "old", "new"]
    assert [got[k]._operation for k in (1, 2, 3, 4)] == ["UPDATE", "INSERT", "INSERT", "INSERT"]
    assert got[1]._loaded_at == datetime(2026, 1, 1) and got[4]._loaded_at == datetime(2027, 1, 1, 2)
    assert got[2]._merged_at is None and got[1]._merged_at is not None
    again = upsert_newer(out, changes, ["customer_id"], fields, version="_updated_at",
                         change_order=["_updated_at", "extracted_at"], run_ts=RUN)
    assert sorted(again.drop("_merged_at").collect()) == sorted(out.drop("_merged_at").collect())


def test_high_water_mark_is_inclusive_and_empty_target_keeps_all(spark):
    src = spark.createDataFrame([(1, ts(2026, 1, 1)), (2, ts(2026, 1, 2)), (3, None)], "k bigint, t timestamp")
    tgt = spark.createDataFrame([(9, ts(2026, 1, 2))], "k bigint, t timestamp")
    assert [r.k for r in at_or_after_mark(src, tgt, "t").collect()] == [2]
    assert at_or_after_mark(src, tgt.limit(0), "t").count() == 3


def test_unique_orphans_and_grading(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert C.unique_count(df, "t", "v").collect()[0].failures == 1
    orders = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 1)], "order_id bigint, customer_id bigint")
    known = spark.createDataFrame([(1,)], "customer_id bigint")
    assert orphaned_customer_count(orders, known).collect()[0][0] == 1
    assert C.relationships_count(orders, "o", "customer_id", known, "customer_id").collect()[0].failures == 3
    report = spark.createDataFrame([("t", c, "not_null", n) for c, n in zip("abcd", (0, 1, 10, 11))],
                                   C.REPORT_SCHEMA)
    rules = [Rule("t", c, C.NOT_NULL) for c in "abcd"]
    got = {r.column_name: r.status for r in C.grade(report, rules).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error"}


def test_freshness_boundary(spark):
    fresh = spark.createDataFrame([(ts(2026, 12, 31, 1, 1),)], "_loaded_at timestamp")
    stale = spark.createDataFrame([(ts(2026, 12, 31, 1),)], "_loaded_at timestamp")
    empty = spark.createDataFrame([], "_loaded_at timestamp")
    got = {r.table_name: r for r in stale_tables({"fresh": fresh, "stale": stale, "empty": empty}, RUN).collect()}
    assert set(got) == {"stale", "empty"}
    assert got["stale"].hours_since_update == 25 and got["empty"].last_update is None


def test_a_merge_carries_each_column_once_and_ties_are_still_decided_as_text(spark):
    df = spark.createDataFrame([(1, 5, 9, 1.5, "a"), (1, 5, 10, 2.5, "b")], "k long, at long, n long, x double, s string").withColumn(
        "x", F.col("x").cast("decimal(10,2)"))
    carried = df.select(winner_struct(df, ["k"], ["at"]).alias("w")).schema["w"].dataType.names
    assert carried == ["at", "n", "x", "s"]
    won = latest_per_key(df, ["k"], ["at"])
    assert won.schema == df.schema and [tuple(r) for r in won.collect()] == [(1, 5, 9, Decimal("1.50"), "a")]


def test_lines_are_shuffled_once_to_list_the_products_of_an_order(spark):
    items = spark.createDataFrame([(1, 2, 7), (1, 1, 7), (1, 3, 9), (2, 1, None)], "order_id long, item_sequence int, product_id long")
    goods = F.broadcast(spark.createDataFrame([(7, "Mug", "c"), (8, "Cup", "c")], "product_id long, product_name string, category string"))
    out = per_order_products(items, goods)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(map(str, r)) for r in out.collect()} == {("1", "1", "['Mug', 'Mug']", "['c', 'c']"), ("2", "0", "[]", "[]")}


def test_rules_that_compare_rows_are_listed_only_with_failures(spark):
    rules = [Rule("t", "a", "unique"), Rule("t", "b", "unique"), Rule("t", "a", "relationships", ("p", "a")), Rule("t", "a", "not_null")]
    report = spark.createDataFrame([("t", "a", "unique", 0), ("t", "b", "unique", 2), ("t", "a", "relationships", 0), ("t", "a", "not_null", 0)],
                                   "table_name string, column_name string, check_name string, failures long")
    assert worth_listing(rules, report) == [rules[1], rules[3]]
