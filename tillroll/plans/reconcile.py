"""Reports that hold figures against each other: orders against their lines, and past months against today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_utc, period_start
from tillroll.functions.money import add
from tillroll.operators.latest import winner_struct, won_columns
from tillroll.plans.bronze import ORDER_COLUMNS, ORDER_VERSION_ORDER
from tillroll.plans.marts import Gold
from tillroll.plans.sql import MODELS_CTE, ORDER_VERSIONS
from tillroll.plans.staging import is_live_order


def line_differences(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose amount or item count differs from their lines, or that only one side has.

    Both sides hold current rows alone. Null differs from every value but null.
    """
    sums = lines.groupBy("order_id").agg(F.sum("line_total").cast("decimal(20,2)").alias("lines_amount"),
                                         F.sum("quantity").cast("long").alias("lines_quantity"), F.lit(True).alias("has_lines"))
    heads = orders.select("order_id", "order_amount", "item_count", F.lit(True).alias("has_order"))
    amount = ~F.col("order_amount").eqNullSafe(F.col("lines_amount"))
    items = ~F.col("item_count").eqNullSafe(F.col("lines_quantity"))
    issue = (F.when(F.col("has_order").isNull(), "order missing").when(F.col("has_lines").isNull(), "lines missing")
             .when(amount & items, "both").when(amount, "amount").when(items, "item count"))
    return heads.join(sums, "order_id", "full_outer").withColumn("issue", issue).where("issue is not null").select(
        "order_id", "issue", "order_amount", "lines_amount", "item_count", "lines_quantity")


def order_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order that disagrees with its lines, or exists on one side only."""
    staged = Gold(spark, source_dir).staged
    return line_differences(staged.bronze_orders, staged.stg_order_items)


ORDER_LINE_RECONCILIATION = MODELS_CTE + """,
line AS (
  SELECT order_id AS line_order, CAST(sum(line_total) AS DECIMAL(20,2)) AS lines_amount, CAST(sum(quantity) AS BIGINT) AS lines_quantity
  FROM stg_order_items GROUP BY 1),
both_sides AS (
  SELECT *, order_amount IS DISTINCT FROM lines_amount AS amount, item_count IS DISTINCT FROM lines_quantity AS items
  FROM bronze_orders FULL JOIN line ON order_id = line_order)
SELECT COALESCE(order_id, line_order) AS order_id,
       CASE WHEN order_id IS NULL THEN 'order missing' WHEN line_order IS NULL THEN 'lines missing'
            WHEN amount AND items THEN 'both' WHEN amount THEN 'amount' ELSE 'item count' END AS issue,
       order_amount, lines_amount, item_count, lines_quantity
FROM both_sides WHERE order_id IS NULL OR line_order IS NULL OR amount OR items"""


CLOSE_HOUR = 2
"""Hour (UTC) on the first day of the next month at which a month's books close."""


def order_values_at_close(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order and month its value in the fact at the month's close (``reported``) and in today's (``current``).

    A value is null where that fact has no such order in that month. An order
    is looked at only for months that one of its versions is dated in, nearly
    always one, so all closes together cost one pass over the changes.
    """
    month = period_start("order_date", "month")
    rows = changes.select(*ORDER_COLUMNS)
    dated = rows.select("order_id", month.alias("month")).where("month is not null").distinct()
    rows = rows.join(dated, "order_id")
    close = midnight_utc(F.add_months("month", 1)) + F.make_dt_interval(hours=F.lit(CLOSE_HOUR))
    version = winner_struct(rows, ["order_id", "month"], ORDER_VERSION_ORDER)
    states = rows.groupBy("order_id", "month").agg(
        F.max(F.when(F.col("_loaded_at") <= close, version)).alias("reported"), F.max(version).alias("current"))
    sides = F.explode(F.create_map(F.lit("reported"), "reported", F.lit("current"), "current")).alias("side", "version")
    staged = (states.select("order_id", "month", sides).select("order_id", "month", "side", *[value.alias(c) for c, value in won_columns(rows, ["order_id", "month"], F.col("version")).items()])
              .where(is_live_order() & (month == F.col("month")))
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    value = F.coalesce(add(F.col("order_amount") - F.col("discount_amount"), "tax_amount", "shipping_cost"), F.lit(0))
    return staged.groupBy("order_id", "month").agg(
        *[F.max(F.when(F.col("side") == side, value)).alias(side) for side in ("reported", "current")])


def restatement(values: DataFrame) -> DataFrame:
    """Per month the reported and the current revenue, and the orders that were added, removed or revalued between."""
    reported, current = F.col("reported"), F.col("current")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(23,2)")

    return values.groupBy("month").agg(
        F.count(reported).alias("reported_orders"), total(reported).alias("reported_revenue"),
        F.count_if(reported.isNull()).alias("added_orders"), total(F.when(reported.isNull(), current)).alias("added_revenue"),
        F.count_if(current.isNull()).alias("removed_orders"), total(F.when(current.isNull(), reported)).alias("removed_revenue"),
        total(current - reported).alias("revalued_revenue"),
        F.count(current).alias("current_orders"), total(current).alias("current_revenue"))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as reported at its close, and as the order fact has it now."""
    staged = Gold(spark, source_dir).staged
    return restatement(order_values_at_close(staged.src.order_landing, staged.stg_customers))


_VALUE = "COALESCE(order_amount - discount_amount + tax_amount + shipping_cost, 0)"

REVENUE_RESTATEMENT = MODELS_CTE + f""",
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_landing),
at_close AS (
  SELECT *, row_number() OVER (PARTITION BY month, order_id ORDER BY {ORDER_VERSIONS}) AS rn
  FROM months JOIN order_landing ON _loaded_at <= timezone('UTC', month + INTERVAL 1 MONTH + INTERVAL 2 HOUR)),
r AS (
  SELECT month, order_id, {_VALUE} AS value FROM at_close
  WHERE rn = 1 AND date_trunc('month', order_date) = month AND status NOT IN ('CANCELLED', 'RETURNED') AND order_amount > 0
    AND customer_id IN (SELECT customer_id FROM stg_customers)),
c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_id, {_VALUE} AS value FROM stg_orders),
j AS (
  SELECT COALESCE(r.month, c.month) AS month, r.value AS reported, c.value AS current
  FROM r FULL JOIN c ON r.month = c.month AND r.order_id = c.order_id)
SELECT month, count(reported) AS reported_orders, COALESCE(sum(reported), 0) AS reported_revenue,
       count(*) - count(reported) AS added_orders, COALESCE(sum(current) FILTER (reported IS NULL), 0) AS added_revenue,
       count(*) - count(current) AS removed_orders, COALESCE(sum(reported) FILTER (current IS NULL), 0) AS removed_revenue,
       COALESCE(sum(current - reported), 0) AS revalued_revenue,
       count(current) AS current_orders, COALESCE(sum(current), 0) AS current_revenue
FROM j GROUP BY month"""
