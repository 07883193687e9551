"""Nightly runs over tables split by key hash: only changed parts are written, and nothing is lost or doubled."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from tillroll.plans import nightly
from tillroll.plans.changes import audited_merge, deleted_customers
from tillroll.session import fresh_folder, prepare, utc
from tillroll.sources.lake import Keyed, Lake

STATE = "_loaded_at timestamp, _updated_at timestamp"
PERSON = "customer_id long, first_name string, last_name string, email string, phone string, country string, "
NIGHT1, NIGHT2, NIGHT3 = (utc(f"2026-12-{d} 02:00") for d in (29, 30, 31))


def _people(spark, rows, bronze=False):
    """Invented customers: (id, first name, change time[, deleted])."""
    made = [(i, n, "l", f"{i}@x.y", "1", "US", at) for i, n, at, *_ in rows]
    if bronze:
        return spark.createDataFrame([(*r[:6], r[6], r[6], "INSERT") for r in made], PERSON + STATE + ", _operation string")
    deleted = [r[3] if len(r) > 3 else False for r in rows]
    return spark.createDataFrame([(*r, NIGHT1, d) for r, d in zip(made, deleted)], PERSON + "_updated_at timestamp, extracted_at timestamp, _deleted boolean")


def _arrivals(spark, people=(), orders=(), lines=(), products=(), snapshot=None):
    money = "order_amount decimal(10,2), tax_amount decimal(10,2), shipping_cost decimal(10,2), discount_amount decimal(10,2)"
    o = spark.createDataFrame(orders, "order_id long, customer_id long, day string, amount double, status string, at timestamp").select(
        "order_id", "customer_id", F.to_date("day").alias("order_date"), F.col("amount").alias("order_amount"),
        *[F.lit(0).alias(c) for c in ("tax_amount", "shipping_cost", "discount_amount")], F.lit(1).alias("item_count"), "status",
        F.col("at").alias("_loaded_at"), F.col("at").alias("_updated_at")).to(
        spark.createDataFrame([], f"order_id long, customer_id long, order_date date, {money}, item_count int, status string, {STATE}").schema)
    i = spark.createDataFrame(lines, "order_id long, item_sequence int, product_id long, quantity int, at timestamp").select(
        "order_id", "item_sequence", "product_id", "quantity", *[F.lit(1).cast("decimal(10,2)").alias(c) for c in ("unit_price", "line_total")],
        F.col("at").alias("_loaded_at"), F.col("at").alias("_updated_at"))
    p = spark.createDataFrame(products, "product_id long, product_name string, at timestamp").select(
        "product_id", "product_name", F.lit("c").alias("category"), F.lit("s").alias("subcategory"), F.lit(1).cast("decimal(10,2)").alias("unit_price"),
        F.col("at").alias("_loaded_at"), F.col("at").alias("_updated_at"))
    return nightly.Arrivals(_people(spark, people), o, i, p, snapshot)


def _counts(done):
    return {t.name: (c.row_count, c.inserted, c.updated, c.removed) for t in nightly.REPORTED for c in [done[t.name]]}


def test_nights_propagate_changes_survive_failures_and_equal_a_rebuild(spark, monkeypatch):
    prepare(spark)
    root = fresh_folder(spark, "test")
    first = _arrivals(spark, orders=[(1, 1, "2026-12-01", 10.0, "PENDING", NIGHT1), (2, 1, "2026-12-02", 20.0, "PENDING", NIGHT1), (3, 2, "2026-12-02", 5.0, "PENDING", NIGHT1)],
                      lines=[(1, 1, 7, 1, NIGHT1), (3, 1, 7, 1, NIGHT1)], products=[(7, "Mug", NIGHT1)],
                      snapshot=_people(spark, [(1, "a", NIGHT1), (2, "b", NIGHT1)], bronze=True))
    assert _counts(nightly.run_night(spark, root, first, NIGHT1))["fct_orders"] == (3, 3, 0, 0)
    # The first order is cancelled, which renumbers its customer's other one; the product gets a new name.
    second = _arrivals(spark, orders=[(1, 1, "2026-12-01", 10.0, "CANCELLED", NIGHT2)], products=[(7, "Cup", NIGHT2)])
    with monkeypatch.context() as broken:
        broken.setattr(nightly, "order_fact", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.run_night(spark, root, second, NIGHT2)
    assert Lake(spark, root).mark == NIGHT1 and Lake(spark, root).read("stg_orders").count() == 3
    done = _counts(nightly.run_night(spark, root, second, NIGHT2))
    assert done["stg_orders"] == (2, 0, 0, 1) and done["fct_orders"] == (2, 0, 2, 1) and done["fct_order_items"] == (1, 0, 1, 1)
    fact = {r["order_id"]: r for r in Lake(spark, root).read("fct_orders").collect()}
    assert fact[2]["customer_order_sequence"] == 1 and fact[3]["product_names"] == ["Cup"]
    for forced in (False, True):
        again = _counts(nightly.run_night(spark, root, second, NIGHT3, full_refresh=forced))
        assert all(c[1:] == (0, 0, 0) for c in again.values()), again


def test_a_change_that_the_fact_does_not_show_leaves_its_rows_alone(spark, monkeypatch):
    prepare(spark)
    root = fresh_folder(spark, "test")
    first = _arrivals(spark, orders=[(1, 1, "2026-12-01", 10.0, "PENDING", NIGHT1), (2, 2, "2026-12-01", 10.0, "PENDING", NIGHT1)],
                      snapshot=_people(spark, [(1, "a", utc("2026-01-01")), (2, "b", utc("2026-01-01"))], bronze=True))
    nightly.run_night(spark, root, first, NIGHT1)
    rebuilt, build = [], nightly.order_fact

    def recorded(orders, *rest):
        rebuilt.extend(r["customer_id"] for r in orders.collect())
        return build(orders, *rest)

    monkeypatch.setattr(nightly, "order_fact", recorded)
    # The first customer has only a newer change time, the second a new name.
    done = nightly.run_night(spark, root, _arrivals(spark, people=[(1, "a", utc("2026-06-01")), (2, "c", utc("2026-06-01"))]), NIGHT2)
    assert done["stg_customers"].updated == 2 and done["fct_orders"].updated == 1 and rebuilt == [2]


def test_a_deletion_reaches_gold_and_an_older_version_does_not_undo_it(spark):
    prepare(spark)
    root = fresh_folder(spark, "test")
    first = _arrivals(spark, orders=[(1, 1, "2026-12-01", 10.0, "PENDING", NIGHT1), (2, 2, "2026-12-01", 10.0, "PENDING", NIGHT1)],
                      snapshot=_people(spark, [(1, "a", utc("2026-01-01")), (2, "b", utc("2026-01-01"))], bronze=True))
    nightly.run_night(spark, root, first, NIGHT1)
    done = nightly.run_night(spark, root, _arrivals(spark, people=[(1, "a", utc("2026-06-01"), True), (9, "z", utc("2026-06-01"), True)]), NIGHT2)
    gone = {r["customer_id"]: r for r in deleted_customers(Lake(spark, root), done["bronze_customers"], NIGHT2).collect()}
    assert gone[1]["was_in_bronze"] and gone[1]["orders_removed"] == 1 and not gone[9]["was_in_bronze"]
    assert [r["order_id"] for r in Lake(spark, root).read("fct_orders").collect()] == [2]
    late = _arrivals(spark, people=[(1, "late", utc("2026-03-01")), (9, "late", utc("2026-03-01"))])
    assert nightly.run_night(spark, root, late, NIGHT3)["bronze_customers"].updated == 0
    back = nightly.run_night(spark, root, _arrivals(spark, people=[(1, "back", utc("2026-07-01"))]), NIGHT3)
    assert back["stg_customers"].inserted == 1 and back["fct_orders"].inserted == 1


def test_a_merge_writes_only_parts_with_changes(spark):
    root = fresh_folder(spark, "test")
    start = _people(spark, [(i, "same", utc("2026-01-01")) for i in range(200)], bronze=True)
    landing = _people(spark, [(5, "new", utc("2026-02-01")), (6, "old", utc("2025-02-01")), (7, "same", utc("2026-02-01"))]).drop("_deleted")
    audited_merge(spark, root, landing.limit(0), NIGHT1, start)
    before = Lake(spark, root).files("bronze_customers")
    audit = audited_merge(spark, root, landing, NIGHT2)
    after = Lake(spark, root).files("bronze_customers")
    assert [(r["customer_id"], r["column_name"], r["old_value"], r["new_value"]) for r in audit.collect()] == [(5, "first_name", "same", "new")]
    assert len(before) == 16 and 1 <= sum(before[p] != after[p] for p in before) <= 2
    assert audited_merge(spark, root, landing, NIGHT3).isEmpty() and Lake(spark, root).files("bronze_customers") == after


def test_a_part_without_rows_and_a_row_that_moves(spark):
    lake = Lake(spark, fresh_folder(spark, "test"), parts=4)
    table = Keyed("t", ("id",), "owner", unseen=("stamp",))
    rows = "id long, owner long, value string, stamp int"
    lake.replace(table, spark.createDataFrame([(1, 1, None, 0), (2, 2, "x", 0)], rows))
    scope = spark.createDataFrame([(1,), (3,)], "owner long")
    moved = lake.replace(table, spark.createDataFrame([(1, 3, None, 1)], rows), scope)
    assert (moved.row_count, moved.inserted, moved.updated, moved.removed) == (2, 0, 1, 0)
    gone = lake.replace(table, spark.createDataFrame([], rows), spark.createDataFrame([(2,), (3,)], "owner long"))
    assert gone.removed == 2 and lake.read("t").count() == 0 and lake.files("t") == {}
    assert Lake(spark, lake.root).read("t") is None
    lake.commit()
    assert spark_rows(Lake(spark, lake.root).read("t"))[1] == []


def test_few_changes_stand_beside_a_table_until_they_are_many(spark):
    lake = Lake(spark, fresh_folder(spark, "test"), parts=4)
    table, rows = Keyed("t", ("id",), "owner"), "id long, owner long, value string"
    lake.replace(table, spark.createDataFrame([(i, i, "a") for i in range(50)], rows))
    folders = dict(lake.tables["t"]["parts"])

    def put(ids, value):
        return lake.replace(table, spark.createDataFrame([(i, i, value) for i in ids], rows), spark.createDataFrame([(i,) for i in (*ids, 49)], "owner long"))

    assert (put([1, 2], "b").updated, put([2, 60], "c").inserted) == (2, 1)
    assert lake.tables["t"]["parts"] == folders
    expected = {i: "a" for i in range(49)} | {1: "b", 2: "c", 60: "c"}
    assert sorted(map(tuple, lake.read("t").collect())) == [(i, i, v) for i, v in sorted(expected.items())]
    assert put(range(20), "d").updated == 20 and lake.tables["t"]["parts"] != folders
    expected |= {i: "d" for i in range(20)}
    assert sorted(map(tuple, lake.read("t").collect())) == [(i, i, v) for i, v in sorted(expected.items())]
    whole = lake.replace(table, lake.read("t").withColumn("value", F.when(F.col("id") != 60, F.col("value"))))
    assert (whole.row_count, whole.inserted, whole.updated, whole.removed) == (50, 0, 1, 0)
