"""Incremental models against full builds in reference SQL, and jobs whose result SQL states only in part."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import diff, duck, duck_rows
from pyspark.sql import functions as F

from tillroll.operators.merge import SchemaChangeError, guard_schema
from tillroll.plans import customer_sql as CS
from tillroll.plans import history, incremental, metrics, quality
from tillroll.plans import sql as S
from tillroll.plans.bronze import load_customers
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.store import CheckpointStore, TableStore
from tillroll.sources.tables import Sources


@pytest.mark.parametrize("query,sql,run_columns", [
    (incremental.incremental_stg_customers, S.STG_CUSTOMERS, ("processed_at",)),
    (incremental.incremental_customer_summary, S.CUSTOMER_ORDERS_SUMMARY, ("metric_calculated_at",)),
    (incremental.incremental_fct_orders, S.FCT_ORDERS, ("processed_at", "run_timestamp")),
], ids=["customers", "summary", "fact"])
def test_incremental_runs_equal_a_full_build(spark, data_root, query, sql, run_columns):
    source = f"{data_root}/odd"
    got, wanted = query(spark, source).drop(*run_columns), f"SELECT * EXCLUDE ({', '.join(run_columns)}) FROM ({sql})"
    if "last_order_date" in got.columns:
        # Without orders this is the first load, which a customer seen in an earlier run keeps.
        got = got.withColumn("last_order_date", F.when(F.col("total_orders") > 0, F.col("last_order_date")))
        wanted = f"SELECT * REPLACE (CASE WHEN total_orders > 0 THEN last_order_date END AS last_order_date) FROM ({wanted})"
    assert diff(got, duck(source), wanted) is None


def test_a_merge_of_other_columns_is_refused(spark, data_root):
    target = spark.createDataFrame([], "id long, name string, gone int")
    source = spark.createDataFrame([], "id string, name string, fresh int")
    guard_schema(target, target)
    with pytest.raises(SchemaChangeError):
        guard_schema(source, target)
    found = {r["column_name"] for r in history.schema_change_guard(spark, f"{data_root}/odd").collect()}
    src = Sources(spark, f"{data_root}/odd")
    assert found == set(src.customer_landing.columns) ^ set(src.customer_bronze.columns)


def test_first_load_creates_the_customer_table(spark, data_root):
    prepare(spark)
    store = TableStore(spark, fresh_folder(spark, "first-load"))
    landing = Sources(spark, f"{data_root}/odd").customer_landing
    loaded = load_customers(store, CheckpointStore(spark, store.root), landing, run_clock(spark).run_ts)
    assert loaded.count() == landing.where("customer_id is not null").select("customer_id").distinct().count()
    assert {r[0] for r in loaded.select("_operation").distinct().collect()} == {"INSERT"}


def test_approximate_order_count_is_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = {r[0]: r[1] for r in metrics.metric_order_count_approx(spark, source).collect()}
    exact = dict(duck(source).execute(S.MODELS_CTE + " SELECT order_date, count(*) FROM stg_orders GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[day] / n - 1) <= 0.05 for day, n in exact.items())


def test_suite_counts_the_missing_values_of_gold(spark, data_root):
    source = f"{data_root}/odd"
    _, failing = duck_rows(duck(source), CS.GOLD_CHECK_FAILURES)
    wanted = Counter(row[:2] for row in failing if row[2] == "not_null")
    report = quality.contract_suite(spark, source).where("check_name = 'not_null' and failures > 0").collect()
    gold = {"fct_orders", "dim_customers", "dim_products"}
    assert {(r["table_name"], r["column_name"]): r["failures"] for r in report if r["table_name"] in gold} == wanted
