"""Each model against its reference SQL in DuckDB, on the smallest tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from tillroll.plans import (baskets, bronze, buyers, changes, history, households, marts, metrics, publish, quality, reconcile, staging,
                            summary)
from tillroll.plans import customer_sql as CS
from tillroll.plans import sql as S
from tillroll.sources import campaign, extract
from tillroll.sources import sql as SS
from tillroll.streaming import feeds

CASES = [
    (bronze.bronze_customer_upsert, S.BRONZE_CUSTOMER_UPSERT),
    (bronze.bronze_customer_upsert_all_columns, S.BRONZE_CUSTOMER_UPSERT_ALL_COLUMNS),
    (bronze.bronze_order_upsert, S.BRONZE_ORDER_UPSERT),
    (staging.stg_customers, S.STG_CUSTOMERS),
    (staging.stg_orders, S.STG_ORDERS),
    (staging.stg_order_items, S.STG_ORDER_ITEMS),
    (staging.stg_products, S.STG_PRODUCTS),
    (summary.customer_orders_summary, S.CUSTOMER_ORDERS_SUMMARY),
    (summary.customer_summary_buyers_only, S.CUSTOMER_SUMMARY_BUYERS_ONLY),
    (marts.dim_customers, S.DIM_CUSTOMERS),
    (marts.dim_products, S.DIM_PRODUCTS),
    (marts.dim_date, S.DIM_DATE),
    (publish.fct_orders, S.FCT_ORDERS),
    (marts.fct_completed_orders, S.FCT_COMPLETED_ORDERS),
    (publish.fct_order_items, S.FCT_ORDER_ITEMS),
    (marts.product_performance, S.PRODUCT_PERFORMANCE),
    (marts.top_product_by_country, S.TOP_PRODUCT_BY_COUNTRY),
    (metrics.metric_total_revenue, S.METRIC_TOTAL_REVENUE),
    (metrics.metric_order_count, S.METRIC_ORDER_COUNT),
    (metrics.metric_avg_order_value, S.METRIC_AVG_ORDER_VALUE),
    (quality.check_orphaned_orders, S.CHECK_ORPHANED_ORDERS),
    (quality.check_future_orders, S.CHECK_FUTURE_ORDERS),
    (quality.check_negative_orders, S.CHECK_NEGATIVE_ORDERS),
    (quality.check_value_bounds, S.CHECK_VALUE_BOUNDS),
    (quality.check_freshness, S.CHECK_FRESHNESS),
    (quality.check_not_null, S.CHECK_NOT_NULL),
    (quality.check_unique, S.CHECK_UNIQUE),
    (quality.check_accepted_values, S.CHECK_ACCEPTED_VALUES),
    (quality.check_relationships, S.CHECK_RELATIONSHIPS),
    (quality.check_expression, S.CHECK_EXPRESSION),
    (quality.check_no_negative_amounts, S.CHECK_NO_NEGATIVE_AMOUNTS),
    (quality.bronze_order_check_report, S.BRONZE_ORDER_CHECK_REPORT),
    (quality.bronze_customer_check_report, S.BRONZE_CUSTOMER_CHECK_REPORT),
    (quality.store_check_failures, S.STORE_CHECK_FAILURES),
    (campaign.new_campaign_file_scan, SS.NEW_CAMPAIGN_FILE_SCAN),
    (extract.incremental_extract_customers, SS.INCREMENTAL_EXTRACT_CUSTOMERS),
    (extract.bronze_retention_split, SS.BRONZE_RETENTION_SPLIT),
    (history.high_water_mark_filter, S.HIGH_WATER_MARK_FILTER),
    (history.incremental_merge_customers, S.INCREMENTAL_MERGE_CUSTOMERS),
    (history.incremental_merge_order_items, S.INCREMENTAL_MERGE_ORDER_ITEMS),
    (history.scd1_customer_overwrite, S.SCD1_CUSTOMER_OVERWRITE),
    (history.scd2_customer_snapshot, S.SCD2_CUSTOMER_SNAPSHOT),
    (changes.customer_change_audit, CS.CUSTOMER_CHANGE_AUDIT),
    (quality.gold_check_failures, CS.GOLD_CHECK_FAILURES),
    (buyers.order_customer_as_of, CS.ORDER_CUSTOMER_AS_OF),
    (buyers.customer_cohort_value, CS.CUSTOMER_COHORT_VALUE),
    (feeds.stream_daily_sales, CS.DAILY_SALES),
    (buyers.customer_segment_moves, CS.CUSTOMER_SEGMENT_MOVES),
    (households.household_accounts, households.HOUSEHOLD_ACCOUNTS),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER),
    (reconcile.order_line_reconciliation, reconcile.ORDER_LINE_RECONCILIATION),
    (reconcile.revenue_restatement, reconcile.REVENUE_RESTATEMENT),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    source = f"{data_root}/{folder}"
    problem = diff(query(spark, source), duck(source), sql)
    assert problem is None, problem
