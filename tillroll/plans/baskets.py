"""Which products are bought in the same order, for recommendations and placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.marts import Gold
from tillroll.plans.sql import MODELS_CTE
from tillroll.session import fresh_folder
from tillroll.sources.store import TableStore


def product_pairs(baskets: DataFrame, products_bound: int | None = None) -> DataFrame:
    """Every pair of products that some order holds, and how much more often it occurs than by chance.

    ``baskets`` is a written table of distinct ``order_id`` and ``product_id``.
    Products meet by order, so one that is in very many orders is spread over
    these. ``products_bound`` is the most products there can be.
    """
    orders = baskets.select("order_id").distinct().count()
    each = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(broadcast_if_bounded(each.toDF(f"product_{side}", f"orders_{side}"), products_bound), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of catalog products in the staged orders, with their lift."""
    g = Gold(spark, source_dir)
    lines = g.staged.stg_order_items.select("order_id", "product_id")
    sold = lines.join(g.staged.stg_orders.select("order_id"), "order_id", "left_semi").join(
        g.dim_products.select("product_id"), "product_id", "left_semi")
    store = TableStore(spark, fresh_folder(spark, "products_bought_together"))
    return product_pairs(store.publish("baskets", sold.distinct()), g.products_bound)


PRODUCTS_BOUGHT_TOGETHER = MODELS_CTE + """,
basket AS (
  SELECT DISTINCT order_id, product_id FROM stg_order_items
  WHERE order_id IN (SELECT order_id FROM stg_orders) AND product_id IN (SELECT product_id FROM dim_products)),
sold AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY 1),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.orders::DOUBLE * b.orders) AS lift
FROM pair JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""
