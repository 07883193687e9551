"""State that survives retries, replays, other batch splits and a blocked publication."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from tillroll.operators import checks as C
from tillroll.operators.checks import Rule
from tillroll.plans import incremental, marts, refresh
from tillroll.plans.bronze import (BRONZE_CUSTOMERS, CUSTOMER_COLUMNS, CUSTOMER_EXTRACT_MARK, folded_orders, load_customers,
                                   merge_customers, order_state, with_merge_column)
from tillroll.plans.publish import QualityGateError, stage_and_gate
from tillroll.session import fresh_folder, prepare, run_clock, utc
from tillroll.sources.store import CheckpointStore, TableStore, newest
from tillroll.sources.tables import Sources
from tillroll.streaming.feeds import customer_cdc_batch, order_status_batch

LANDING = ("customer_id long, first_name string, last_name string, email string, phone string, country string, "
           "_updated_at timestamp, extracted_at timestamp")
BRONZE_CUSTOMER = LANDING.replace("_updated_at timestamp, extracted_at timestamp", "_loaded_at timestamp, _updated_at timestamp, _operation string")


@pytest.fixture
def src(spark, data_root):
    prepare(spark)
    return Sources(spark, f"{data_root}/odd")


def _state(df):
    return sorted(map(str, spark_rows(df.select(*CUSTOMER_COLUMNS))[1]))


def _batches(df, n=3):
    """The rows in n batches, the last first and the first once more at the end."""
    parts = [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i) for i in range(n)]
    return [*reversed(parts), parts[0]]


def test_customer_batches_in_any_order_equal_one_merge(spark, src):
    run_ts, store = run_clock(spark).run_ts, TableStore(spark, fresh_folder(spark, "test"))
    base = with_merge_column(src.customer_bronze)
    apply = customer_cdc_batch(store, base, run_ts)
    for i, batch in enumerate(_batches(src.customer_landing)):
        apply(batch, i)
    assert _state(store.read(BRONZE_CUSTOMERS)) == _state(merge_customers(base, src.customer_landing, run_ts))


def test_order_batches_in_any_order_equal_one_merge(spark, src):
    store = TableStore(spark, fresh_folder(spark, "test"))
    for i, batch in enumerate(_batches(src.order_landing)):
        order_status_batch(store)(batch, i)
    assert sorted(map(str, spark_rows(folded_orders(store))[1])) == sorted(map(str, spark_rows(order_state(src.order_landing))[1]))


def test_marks_keep_microseconds_and_ignore_stamped_times(spark, src):
    store = TableStore(spark, fresh_folder(spark, "test"))
    marks = CheckpointStore(spark, store.root)
    load_customers(store, marks, src.customer_landing, run_clock(spark).run_ts, initial=src.customer_bronze)
    assert marks.get(CUSTOMER_EXTRACT_MARK) == newest(src.customer_landing.where("customer_id is not null"), "_updated_at")
    moment = datetime(2026, 3, 4, 5, 6, 7, 123457, tzinfo=timezone.utc)
    marks.set("m", moment)
    marks.advance("m", moment - timedelta(days=1))
    assert marks.get("m") == moment


def test_backfill_does_not_depend_on_the_time_zone(spark, data_root, src, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = incremental.late_data_backfill(spark, f"{data_root}/odd")
        dated = src.customer_landing.withColumn("_updated_at", F.coalesce("_updated_at", "extracted_at"))
        want = merge_customers(src.customer_bronze, dated, run_clock(spark).run_ts)
        columns = [c for c in CUSTOMER_COLUMNS if c != "_loaded_at"]
        assert got.select(*columns).exceptAll(want.select(*columns)).isEmpty() and got.count() == want.count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_blocked_night_loses_no_change_and_revives_no_old_one(spark):
    """Two nights whose gold is blocked, with an undated row, a newer change and a late one, equal one merge a night."""
    bronze = spark.createDataFrame([(1, "a", "l", "a@x.y", None, "US", utc("2026-01-01"), utc("2026-01-01"), "INSERT")], BRONZE_CUSTOMER)
    rows = [(1, "undated", "l", "a@x.y", None, "US", None, utc("2026-12-30 02:00")), (2, "b", "l", "b@x.y", None, "US", utc("2026-12-29"), utc("2026-12-30 02:00")),
            (1, "newest", "l", "a@x.y", None, "US", utc("2026-12-30 12:00"), utc("2026-12-31 02:00")),
            (3, "late", "l", "c@x.y", None, "US", utc("2026-02-01"), utc("2026-12-31 02:00"))]
    landing = spark.createDataFrame(rows, LANDING)
    taken, mark = bronze, None
    for night in ("2026-12-30 02:00", "2026-12-31 02:00"):
        seen = landing.where(F.col("extracted_at") <= F.lit(utc(night)))
        batch = refresh.landing_since(seen, mark)
        taken, mark = merge_customers(taken, batch, utc(night)), newest(batch, "extracted_at")
    assert {r["customer_id"]: r["first_name"] for r in taken.collect()} == {1: "newest", 2: "b", 3: "late"}


def test_a_blocked_run_keeps_the_previous_gold(spark):
    root = fresh_folder(spark, "test")
    staging, gold = TableStore(spark, root + "/staging"), TableStore(spark, root + "/gold")
    rules = [Rule("fct_orders", "order_id", C.NOT_NULL, error_after=0)]
    good, bad = spark.createDataFrame([(1,), (2,)], "order_id long"), spark.createDataFrame([(3,), (None,)], "order_id long")
    stage_and_gate(staging, gold, {"fct_orders": good}, rules, ("fct_orders",))
    with pytest.raises(QualityGateError) as stopped:
        stage_and_gate(staging, gold, {"fct_orders": bad}, rules, ("fct_orders",))
    assert stopped.value.blocking and stopped.value.report.count() == 1
    assert {r[0] for r in gold.read("fct_orders").collect()} == {1, 2}


def test_incremental_fact_has_the_columns_of_the_full_one(spark, data_root):
    got = incremental.incremental_fct_orders(spark, f"{data_root}/sf0.001")
    assert got.columns == list(marts.FACT_COLUMNS)
    assert got.schema["customer_cumulative_spend"].dataType.simpleString() == "decimal(20,2)"


def test_nightly_run_loads_every_customer_row(spark, data_root):
    log = {r["table_name"]: r for r in refresh.medallion_daily_refresh(spark, f"{data_root}/odd").collect()}
    src = Sources(spark, f"{data_root}/odd")
    assert log["bronze_customers"]["rows"] == merge_customers(src.customer_bronze, src.customer_landing, run_clock(spark).run_ts).count()
