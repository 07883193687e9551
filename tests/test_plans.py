"""Physical plans of the heavy models: no Python UDFs, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from tillroll.plans.marts import Gold
from tillroll.plans.staging import Staged
from tillroll.session import run_clock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("model", ["fct_orders", "fct_order_items", "fct_completed_orders"])
def test_gold_plans_stay_in_the_jvm(spark, data_root, model):
    plan = _plan(getattr(Gold(spark, f"{data_root}/sf0.001"), model))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_reach_the_scan(spark, data_root):
    staged = Staged(spark, f"{data_root}/sf0.001", run_clock(spark).run_ts)
    plan = _plan(staged.src.customer_landing.where("_updated_at > timestamp'2026-12-15 00:00:00'").select("customer_id"))
    assert "PushedFilters: [IsNotNull(_updated_at), GreaterThan(_updated_at" in plan
    assert "ReadSchema: struct<customer_id:bigint,_updated_at:timestamp>" in plan
