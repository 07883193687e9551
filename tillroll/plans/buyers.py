"""What customers do over time: attributes at the time of an order, campaign credit, cohorts and segment moves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between, midnight_utc
from tillroll.functions.money import safe_ratio
from tillroll.operators.asof import latest_through_day
from tillroll.plans.history import HISTORY_COLUMNS, customer_history
from tillroll.plans.marts import Gold, order_values
from tillroll.session import fresh_folder
from tillroll.sources.campaign import FILE_KEY, distinct_file_lines, good_rows, parse_lines
from tillroll.sources.store import TableStore
from tillroll.vocab import ACTIVE_DAYS, AT_RISK_DAYS, SEGMENTS

CREDIT_DAYS = 30
"""Days after a campaign message in which an order is credited to it."""


def with_customer_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders with the customer version that was current at 00:00 UTC of the order date.

    ``history`` has one row per customer and ``valid_from``. An order from before
    its customer's first version takes that one and has ``before_history``; an
    order without any version keeps its row, with nulls.
    """
    start = F.to_date("valid_from")
    # A version that starts during a day is current from the next midnight on.
    current_from = F.when(midnight_utc(start) == F.col("valid_from"), start).otherwise(F.date_add(start, 1))
    versions = history.select("customer_id", current_from.alias("order_date"), "valid_from")
    found = latest_through_day(orders, versions, "customer_id", "order_date", "valid_from")
    firsts = history.groupBy("customer_id").agg(F.min("valid_from").alias("first_from"))
    found = found.join(firsts, "customer_id").select(
        "customer_id", "order_date", F.coalesce("valid_from", "first_from").alias("valid_from"), F.col("valid_from").isNull().alias("before_history"))
    attributes = history.select(*[c for c in HISTORY_COLUMNS if c != "valid_to"])
    found = found.join(attributes, ["customer_id", "valid_from"])
    return orders.join(found, ["customer_id", "order_date"], "left").withColumn("before_history", F.coalesce("before_history", F.lit(False)))


def order_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged order with its customer's attributes when it was placed, and the present country."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "order_customer_as_of"))
    orders = store.publish("stg_orders", g.staged.stg_orders)
    history = store.publish("customer_history", customer_history(g.staged.src.customer_bronze, g.staged.src.customer_landing))
    now = g.dim_customers.select("customer_id", F.col("country").alias("current_country"))
    out = with_customer_as_of(orders.select("order_id", "customer_id", "order_date", "order_amount"), history).join(now, "customer_id", "left")
    return out.select("order_id", "customer_id", "order_date", "order_amount", "first_name", "last_name", "email", "phone", "country",
                      "valid_from", "before_history", "current_country")


def current_messages(lines: DataFrame) -> DataFrame:
    """Campaign messages of the newest upload under each file name, even if that has no good line."""
    landed = distinct_file_lines(lines)
    newest = landed.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at"))
    return good_rows(parse_lines(landed)).join(newest, list(FILE_KEY), "left_semi")


def attribution(messages: DataFrame, orders: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per campaign and channel: its messages, and the orders and revenue that followed them.

    An order is credited to its customer's latest message of at most ``days``
    days before the order date, ties going to the smaller campaign and channel.
    ``orders`` has ``customer_id``, ``order_date`` and ``total_order_value``.
    """
    campaign = ["campaign_id", "channel"]
    sent = messages.where(F.col("customer_id").isNotNull()).withColumn("order_date", F.to_date("sent_at"))
    # The greatest record is the latest message, then the smallest campaign; the channel breaks the last tie.
    sent = sent.groupBy("customer_id", "order_date", "sent_at", "campaign_id").agg(F.min("channel").alias("channel"))
    sent = sent.select("customer_id", "order_date", F.struct("sent_at", (-F.col("campaign_id")).alias("minus_campaign"), "channel").alias("message"))
    credit = latest_through_day(orders, sent, "customer_id", "order_date", "message")
    credit = credit.where(days_between(F.to_date("message.sent_at"), "order_date") <= days).select(
        "customer_id", "order_date", (-F.col("message.minus_campaign")).alias("campaign_id"), "message.channel")
    sales = orders.join(credit, ["customer_id", "order_date"]).groupBy(*campaign).agg(
        F.count("*").alias("credited_orders"), F.sum("total_order_value").alias("credited_revenue"))
    totals = messages.groupBy(*campaign).agg(
        F.count("*").alias("messages"), F.count_distinct("customer_id").alias("customers_reached"),
        F.sum("cost_usd").cast("decimal(20,4)").alias("cost_usd"), F.count_if("converted").alias("conversions"))
    return totals.join(sales, campaign, "left").select(
        *totals.columns, F.coalesce("credited_orders", F.lit(0)).cast("long").alias("credited_orders"),
        F.coalesce("credited_revenue", F.lit(0)).cast("decimal(23,2)").alias("credited_revenue"))


def campaign_sales_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, reach, cost and conversions per campaign and channel, and the sales credited to them."""
    g = Gold(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "campaign_sales"))
    placed = g.staged.stg_orders
    orders = store.publish("orders", order_values(placed, extra=("customer_id",)))
    messages = store.publish("messages", current_messages(g.staged.src.campaign_lines))
    return attribution(messages, orders)


def cohort_value(orders: DataFrame) -> DataFrame:
    """Monthly cohorts of new buyers: who ordered again, and lifetime value so far.

    Orders are reduced to one row per customer and month first, so a customer
    with very many orders costs no more than others.
    """
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("order_amount").alias("revenue"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    rows = monthly.join(cohorts, "customer_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    through = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("cohort_customers", F.first("active_customers").over(through)).withColumn(
        "cumulative_revenue", F.sum("revenue").over(through).cast("decimal(20,2)"))
    members = F.col("cohort_customers").cast("decimal(18,0)")
    return rows.select("cohort_month", "months_since", "cohort_customers", "active_customers", "order_count", "revenue", "cumulative_revenue",
                       safe_ratio(F.col("active_customers").cast("decimal(18,0)"), members, 4, 8).alias("retention_rate"),
                       safe_ratio("cumulative_revenue", members, 2, 20).alias("lifetime_value"))


def customer_cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention, revenue and lifetime value of each monthly cohort of new buyers."""
    return cohort_value(Gold(spark, source_dir).staged.stg_orders.select("customer_id", "order_date", "order_amount"))


def segment_moves(orders: DataFrame, through: date) -> DataFrame:
    """How many customers have which segment at each month end, and had at the one before.

    A customer's segment changes only with an order or by age, so each customer
    has one row per month from the first order on; orders are reduced to
    the latest of each month before.
    """
    latest = orders.groupBy("customer_id", F.last_day("order_date").alias("month_end")).agg(F.max("order_date").alias("latest"))
    since = Window.partitionBy("customer_id").orderBy("month_end")
    # A row holds until the customer's next month with orders.
    until = F.coalesce(F.add_months(F.lead("month_end").over(since), -1), F.lit(through))
    spans = latest.where(F.col("month_end") <= F.lit(through)).withColumn("until", until)
    ends = F.transform(F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    rows = spans.select("customer_id", "latest", F.explode(ends).alias("month_end"))
    age = days_between("latest", "month_end")
    active, at_risk, inactive = SEGMENTS
    status = F.when(age <= ACTIVE_DAYS, active).when(age <= AT_RISK_DAYS, at_risk).otherwise(inactive)
    rows = rows.select("customer_id", "month_end", status.alias("to_status"))
    rows = rows.withColumn("from_status", F.coalesce(F.lag("to_status").over(since), F.lit("New")))
    return rows.groupBy("month_end", "from_status", "to_status").agg(F.count("*").alias("customers"))


def customer_segment_moves(spark: SparkSession, source_dir: str, through: date = date(2026, 12, 31)) -> DataFrame:
    """Customers that move between Active, At Risk and Inactive from one month end to the next."""
    return segment_moves(Gold(spark, source_dir).staged.stg_orders.select("customer_id", "order_date"), through)
