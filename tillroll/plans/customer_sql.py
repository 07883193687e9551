"""Reference SQL, for DuckDB, of the models that follow customers over time and of the gold rules' failing rows."""

from __future__ import annotations

from tillroll.plans.sql import (AS_OF, BRONZE_CUSTOMERS_CTE, FCT_ORDERS, MODELS_CTE, SCD2_CUSTOMER_SNAPSHOT, _COUNTRIES)

ORDER_CUSTOMER_AS_OF = MODELS_CTE + f""",
versions AS ({SCD2_CUSTOMER_SNAPSHOT}),
found AS (
  SELECT o.order_id, v.*, v.valid_from > timezone('UTC', CAST(o.order_date AS TIMESTAMP)) AS before_history,
         row_number() OVER (PARTITION BY o.order_id ORDER BY
           v.valid_from <= timezone('UTC', CAST(o.order_date AS TIMESTAMP)) DESC,
           CASE WHEN v.valid_from <= timezone('UTC', CAST(o.order_date AS TIMESTAMP)) THEN -epoch_us(v.valid_from)
                ELSE epoch_us(v.valid_from) END) AS rn
  FROM stg_orders o JOIN versions v ON o.customer_id = v.customer_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_amount, f.first_name, f.last_name, f.email, f.phone, f.country,
       f.valid_from, COALESCE(f.before_history, false) AS before_history, c.country AS current_country
FROM stg_orders o LEFT JOIN (SELECT * FROM found WHERE rn = 1) f ON o.order_id = f.order_id
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""

CUSTOMER_COHORT_VALUE = MODELS_CTE + """,
o AS (
  SELECT customer_id, order_amount, date_trunc('month', order_date) AS month,
         date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort_month FROM stg_orders),
size AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM o GROUP BY 1),
m AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS active,
         count(*) AS orders, sum(order_amount) AS revenue FROM o GROUP BY 1, 2),
c AS (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS total FROM m JOIN size USING (cohort_month))
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, members AS cohort_customers,
       active AS active_customers, orders AS order_count, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(total AS DECIMAL(20,2)) AS cumulative_revenue,
       CAST(((2 * active * 10000 + members) // (2 * members)) / 10000.0 AS DECIMAL(8,4)) AS retention_rate,
       CAST(((2 * CAST(total * 100 AS BIGINT) + members) // (2 * members)) / 100.0 AS DECIMAL(20,2)) AS lifetime_value
FROM c"""

CUSTOMER_SEGMENT_MOVES = MODELS_CTE + """,
ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(
    (SELECT date_trunc('month', min(order_date)) FROM stg_orders), TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT month_end, customer_id, date_diff('day', max(order_date), month_end) AS age
  FROM ends JOIN stg_orders ON order_date <= month_end GROUP BY 1, 2),
n AS (SELECT month_end, customer_id, CASE WHEN age <= 30 THEN 'Active' WHEN age <= 90 THEN 'At Risk' ELSE 'Inactive' END AS status FROM s)
SELECT n.month_end, COALESCE(p.status, 'New') AS from_status, n.status AS to_status, count(*) AS customers
FROM n LEFT JOIN n p ON p.customer_id = n.customer_id AND p.month_end = date_trunc('month', n.month_end) - INTERVAL 1 DAY
GROUP BY ALL"""

CUSTOMER_CHANGE_AUDIT = "WITH " + BRONZE_CUSTOMERS_CTE + "\n" + "\nUNION ALL\n".join(f"""
SELECT n.customer_id, '{c}' AS column_name, CASE WHEN o.customer_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       o.{c} AS old_value, n.{c} AS new_value, n._updated_at AS updated_at
FROM bronze_customers n LEFT JOIN bc_t o ON o.customer_id = n.customer_id
WHERE n._merged_at IS NOT NULL AND n.{c} IS DISTINCT FROM o.{c}""" for c in ("first_name", "last_name", "email", "phone", "country"))


def _failures(table: str, key: str, not_null: tuple = (), unique: tuple = (), true: tuple = ()) -> list[str]:
    head = f"SELECT '{table}' AS table_name, '{{c}}' AS column_name, '{{k}}' AS check_name, {key} AS row_id, {{v}} AS bad_value FROM {table} WHERE "
    parts = [head.format(c=c, k="not_null", v="NULL") + f"{c} IS NULL" for c in not_null]
    parts += [head.format(c=c, k="unique", v=f"CAST({c} AS VARCHAR)") + f"{c} IN (SELECT {c} FROM {table} GROUP BY {c} HAVING count(*) > 1)" for c in unique]
    return parts + [head.format(c=c, k="expression_is_true", v=f"CAST({c} AS VARCHAR)") + f"NOT ({test})" for c, test in true]


GOLD_CHECK_FAILURES = MODELS_CTE + f", fact AS ({FCT_ORDERS}) " + "\nUNION ALL\n".join([
    *[part.replace("FROM fct_orders", "FROM fact") for part in _failures(
        "fct_orders", "order_id",
        ("order_id", "customer_id", "order_date", "gross_order_amount", "net_order_amount", "total_order_value", "discount_rate",
         "customer_order_sequence", "customer_cumulative_spend"), ("order_id",),
        (("order_date", f"order_date <= {AS_OF}"), ("gross_order_amount", "gross_order_amount > 0"),
         ("total_order_value", "total_order_value >= net_order_amount"), ("discount_rate", "discount_rate BETWEEN 0 AND 1"),
         ("customer_order_sequence", "customer_order_sequence >= 1"),
         ("customer_cumulative_spend", "customer_cumulative_spend >= gross_order_amount")))],
    *_failures("dim_customers", "customer_id", ("customer_id", "country"), ("customer_id", "email")),
    *_failures("dim_products", "product_id", ("product_id", "product_name", "category", "unit_price"), ("product_id", "product_name"),
               (("unit_price", "unit_price > 0"),)),
    f"SELECT 'dim_customers', 'country', 'accepted_values', customer_id, country FROM dim_customers WHERE country NOT IN {_COUNTRIES}",
    "SELECT 'fct_orders', 'customer_id', 'relationships', order_id, CAST(customer_id AS VARCHAR) FROM fact "
    "WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)"])

DAILY_SALES = MODELS_CTE + """
SELECT o.order_date, c.country AS customer_country, count(*) AS order_count,
       CAST(sum(order_amount - discount_amount + tax_amount + shipping_cost) AS DECIMAL(23,2)) AS revenue
FROM stg_orders o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY ALL"""
