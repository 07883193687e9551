"""Households: customer accounts that share contact details, which explain failures of the unique-email rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.plans.marts import Gold
from tillroll.plans.sql import MODELS_CTE
from tillroll.session import fresh_folder
from tillroll.sources.store import TableStore


def contact_links(customers: DataFrame) -> DataFrame:
    """Links between accounts with the same email, or the same phone and last name; null or empty ones link nothing.

    Each account is linked to the smallest one that has the same detail, so a
    detail shared by many accounts gives one link for each and not one per pair.
    """
    def detail(kind: str, value: str, name):
        return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), name.alias("name"))

    details = F.array(detail("email", "email", F.lit("")), detail("phone", "phone", F.lower("last_name")))
    known = customers.select("customer_id", F.explode(details).alias("detail")).where(
        (F.col("detail.value") != "") & F.col("detail.name").isNotNull())
    first = known.groupBy("detail").agg(F.min("customer_id").alias("low"))
    return known.join(first, "detail").where("customer_id > low").select(F.col("customer_id").alias("high"), "low")


def households(store: TableStore, customers: DataFrame) -> DataFrame:
    """Each customer with the smallest id of its household, and the number of accounts in that.

    ``customers`` has one row per ``customer_id``, and ``email``, ``phone`` and ``last_name``.
    """
    accounts = store.publish("accounts", customers.select("customer_id", "email", "phone", "last_name"))
    found = connected_components(store, contact_links(accounts)).select(F.col("high").alias("customer_id"), F.col("low").alias("household_id"))
    members = accounts.select("customer_id").join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("household_id", "customer_id").alias("household_id"))
    return members.join(members.groupBy("household_id").agg(F.count("*").alias("accounts")), "household_id").select(
        "customer_id", "household_id", "accounts")


def household_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The household of every staged customer."""
    staged = Gold(spark, source_dir).staged
    return households(TableStore(spark, fresh_folder(spark, "household_accounts")), staged.stg_customers)


HOUSEHOLD_ACCOUNTS = "WITH RECURSIVE " + MODELS_CTE.removeprefix("WITH ") + """,
detail AS (
  SELECT customer_id, 'email' AS kind, email AS value, '' AS name FROM stg_customers WHERE email <> ''
  UNION ALL SELECT customer_id, 'phone', phone, lower(last_name) FROM stg_customers WHERE phone <> ''),
link AS (
  SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, value, name) AS b FROM detail),
near AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM stg_customers
  UNION SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a)
SELECT a AS customer_id, min(b) AS household_id, count(*) AS accounts FROM reached GROUP BY a"""
