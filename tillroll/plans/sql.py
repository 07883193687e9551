"""Reference SQL of the models, for DuckDB over the source tables registered as views.

These statements restate what each model returns, in plain SQL with
``row_number`` windows, so tests can compare the Spark plans against an
independent engine. Money ratios and decimal averages use integer cents
with explicit half-up rounding, because DuckDB divides decimals in floating
point. Each constant is named for what it computes; ``WITH`` fragments are
shared by concatenation.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMPTZ '2027-01-01 02:00:00+00'"
AS_OF = "DATE '2027-01-01'"
RUN_TS_TEXT = "'2027-01-01 02:00:00'"


def _desc_text(*cols: str) -> str:
    return ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in cols)


def _half_up(num: str, den: str, scale: int) -> str:
    """round(num / den, scale) half away from zero, num and den in cents, exact."""
    k = 10 ** scale
    return (f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL "
            f"ELSE sign({num}) * sign({den}) * ((2 * abs({num}) * {k} + abs({den})) // (2 * abs({den}))) END)")


BRONZE_CUSTOMERS_CTE = f"""
bc_src AS (
  SELECT customer_id, first_name, last_name, email, phone, country,
         COALESCE(_updated_at, {RUN_TS}) AS _updated_at, extracted_at
  FROM customer_landing WHERE customer_id IS NOT NULL),
bc_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      _updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST,
      {_desc_text('first_name', 'last_name', 'email', 'phone', 'country')}) AS rn
    FROM bc_src) WHERE rn = 1),
bc_t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      _updated_at DESC NULLS LAST,
      {_desc_text('first_name', 'last_name', 'email', 'phone', 'country', '_loaded_at', '_operation')}) AS rn
    FROM customer_bronze) WHERE rn = 1),
bc_j AS (
  SELECT COALESCE(t.customer_id, s.customer_id) AS customer_id, t.customer_id IS NULL AS is_insert,
         t.customer_id IS NOT NULL AND s.customer_id IS NOT NULL AND s._updated_at > t._updated_at AS is_update,
         t.first_name AS t_first_name, t.last_name AS t_last_name, t.email AS t_email, t.phone AS t_phone,
         t.country AS t_country, t._loaded_at AS t_loaded_at, t._updated_at AS t_updated_at,
         t._operation AS t_operation,
         s.first_name AS s_first_name, s.last_name AS s_last_name, s.email AS s_email, s.phone AS s_phone,
         s.country AS s_country, s._updated_at AS s_updated_at
  FROM bc_t t FULL OUTER JOIN bc_s s ON t.customer_id = s.customer_id),
bronze_customers AS (
  SELECT customer_id,
    CASE WHEN is_insert OR is_update THEN s_first_name ELSE t_first_name END AS first_name,
    CASE WHEN is_insert OR is_update THEN s_last_name ELSE t_last_name END AS last_name,
    CASE WHEN is_insert OR is_update THEN s_email ELSE t_email END AS email,
    CASE WHEN is_insert OR is_update THEN s_phone ELSE t_phone END AS phone,
    CASE WHEN is_insert OR is_update THEN s_country ELSE t_country END AS country,
    CASE WHEN is_insert THEN {RUN_TS} ELSE t_loaded_at END AS _loaded_at,
    CASE WHEN is_insert OR is_update THEN s_updated_at ELSE t_updated_at END AS _updated_at,
    CASE WHEN is_insert THEN 'INSERT' WHEN is_update THEN 'UPDATE' ELSE t_operation END AS _operation,
    CASE WHEN is_insert OR is_update THEN {RUN_TS} END AS _merged_at
  FROM bc_j)"""

ORDER_VERSIONS = f"""_updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, status DESC NULLS LAST,
      {_desc_text('customer_id', 'order_date', 'order_amount', 'tax_amount', 'shipping_cost',
                  'discount_amount', 'item_count', 'status')}"""

BRONZE_ORDERS_CTE = f"""
bo_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      {ORDER_VERSIONS}) AS rn,
    min(_loaded_at) OVER (PARTITION BY order_id) AS first_load
  FROM order_landing),
bronze_orders AS (
  SELECT order_id, customer_id, order_date, order_amount, tax_amount, shipping_cost, discount_amount,
         item_count, status, first_load AS _loaded_at, _updated_at
  FROM bo_ranked WHERE rn = 1)"""

STAGING_CTE = f"""
stg_customers AS (
  SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone, country,
         CAST(timezone('UTC', _loaded_at) AS DATE) AS load_date,
         CAST(timezone('UTC', _updated_at) AS DATE) AS update_date,
         {RUN_TS} AS processed_at, _loaded_at
  FROM bronze_customers
  WHERE customer_id IS NOT NULL AND email IS NOT NULL AND first_name IS NOT NULL
    AND last_name IS NOT NULL AND country IN ('US', 'CA', 'MX', 'BR', 'UK', 'DE', 'FR', 'JP', 'AU')),
stg_orders AS (
  SELECT order_id, customer_id, order_date, order_amount, tax_amount, shipping_cost, discount_amount,
         item_count, status, {RUN_TS} AS processed_at
  FROM bronze_orders
  WHERE status IS NOT NULL AND status NOT IN ('CANCELLED', 'RETURNED') AND order_amount > 0
    AND customer_id IN (SELECT customer_id FROM stg_customers)),
stg_order_items AS (
  SELECT order_id, item_sequence, product_id, quantity, unit_price, line_total, {RUN_TS} AS processed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_sequence ORDER BY
          _updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
          {_desc_text('product_id', 'quantity', 'unit_price', 'line_total')}) AS rn
        FROM order_lines) WHERE rn = 1),
stg_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
         trim(subcategory, ' ') AS subcategory, unit_price, {RUN_TS} AS processed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          _updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
          {_desc_text('product_name', 'category', 'subcategory', 'unit_price')}) AS rn
        FROM products) WHERE rn = 1),
dim_customers AS (
  SELECT customer_id, first_name, last_name, email, country, {RUN_TS} AS processed_at FROM stg_customers),
dim_products AS (
  SELECT product_id, product_name, category, subcategory, unit_price FROM stg_products)"""

MODELS_CTE = "WITH " + BRONZE_CUSTOMERS_CTE + "," + BRONZE_ORDERS_CTE + "," + STAGING_CTE

BRONZE_CUSTOMER_UPSERT = "WITH " + BRONZE_CUSTOMERS_CTE + """
SELECT customer_id, first_name, last_name, email, phone, country, _loaded_at, _updated_at, _operation,
       _merged_at FROM bronze_customers"""

BRONZE_CUSTOMER_UPSERT_ALL_COLUMNS = "WITH " + BRONZE_CUSTOMERS_CTE + f"""
SELECT customer_id, first_name, last_name, email, phone, country,
       CASE WHEN _merged_at IS NOT NULL THEN {RUN_TS} ELSE _loaded_at END AS _loaded_at,
       _updated_at, _operation FROM bronze_customers"""

BRONZE_ORDER_UPSERT = "WITH " + BRONZE_ORDERS_CTE + " SELECT * FROM bronze_orders"

STG_CUSTOMERS = MODELS_CTE + " SELECT * EXCLUDE (_loaded_at) FROM stg_customers"
STG_ORDERS = MODELS_CTE + " SELECT * FROM stg_orders"
STG_ORDER_ITEMS = MODELS_CTE + " SELECT * FROM stg_order_items"
STG_PRODUCTS = MODELS_CTE + " SELECT * FROM stg_products"
DIM_CUSTOMERS = MODELS_CTE + " SELECT * FROM dim_customers"
DIM_PRODUCTS = MODELS_CTE + " SELECT * FROM dim_products"

_ORDER_TOTALS = f"""
ot AS (
  SELECT customer_id, count(*) AS total_orders, count(DISTINCT order_date) AS distinct_order_days,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_spent,
         CAST({_half_up('sum(CAST(order_amount * 100 AS HUGEINT))', 'count(*) * 100', 6)} AS DECIMAL(38,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS avg_order_value,
         max(order_amount) AS max_order_value, min(order_amount) AS min_order_value,
         sum(item_count) AS total_items_ordered, avg(item_count) AS avg_items_per_order,
         max(order_date) AS latest
  FROM stg_orders GROUP BY customer_id)"""


def _segment(latest: str) -> str:
    return (f"CASE WHEN {latest} >= {AS_OF} - INTERVAL 30 DAY THEN 'Active' "
            f"WHEN {latest} >= {AS_OF} - INTERVAL 90 DAY THEN 'At Risk' ELSE 'Inactive' END")


CUSTOMER_ORDERS_SUMMARY = MODELS_CTE + "," + _ORDER_TOTALS + f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country,
       CAST(COALESCE(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(distinct_order_days, 0) AS BIGINT) AS distinct_order_days,
       CAST(COALESCE(total_spent, 0) AS DECIMAL(20,2)) AS total_spent,
       CAST(COALESCE(avg_order_value, 0) AS DECIMAL(14,6)) AS avg_order_value,
       CAST(COALESCE(max_order_value, 0) AS DECIMAL(10,2)) AS max_order_value,
       CAST(COALESCE(min_order_value, 0) AS DECIMAL(10,2)) AS min_order_value,
       CAST(COALESCE(total_items_ordered, 0) AS BIGINT) AS total_items_ordered,
       CAST(COALESCE(avg_items_per_order, 0) AS DOUBLE) AS avg_items_per_order,
       COALESCE(CAST(latest AS TIMESTAMP) AT TIME ZONE 'UTC', c._loaded_at) AS last_order_date,
       CAST({AS_OF} - latest AS INTEGER) AS days_since_last_order,
       {_segment('latest')} AS customer_status,
       {RUN_TS} AS metric_calculated_at
FROM stg_customers c LEFT JOIN ot ON c.customer_id = ot.customer_id"""

CUSTOMER_SUMMARY_BUYERS_ONLY = MODELS_CTE + "," + _ORDER_TOTALS + f"""
SELECT c.customer_id, c.email, c.country, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_spent AS DECIMAL(20,2)) AS total_spent,
       CAST(avg_order_value AS DECIMAL(14,6)) AS avg_order_value,
       latest AS last_order_date, CAST({AS_OF} - latest AS INTEGER) AS days_since_last_order,
       {_segment('latest')} AS customer_status
FROM stg_customers c JOIN ot ON c.customer_id = ot.customer_id"""

_FACT_BODY = f"""
lp AS (
  SELECT i.order_id, i.item_sequence, p.product_id AS mpid, p.product_name, p.category
  FROM stg_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id),
op AS (
  SELECT order_id, count(DISTINCT mpid) AS distinct_products,
         COALESCE(list(product_name ORDER BY item_sequence) FILTER (WHERE product_name IS NOT NULL), [])
           AS product_names,
         COALESCE(list(category ORDER BY item_sequence) FILTER (WHERE category IS NOT NULL), [])
           AS product_categories
  FROM lp GROUP BY order_id),
fct_orders AS (
  SELECT o.order_id, o.customer_id, c.first_name, c.last_name, c.email, c.country AS customer_country,
    o.order_date, year(o.order_date) AS order_year, month(o.order_date) AS order_month,
    quarter(o.order_date) AS order_quarter, dayofweek(o.order_date) + 1 AS order_day_of_week,
    o.order_amount AS gross_order_amount, o.tax_amount, o.shipping_cost, o.discount_amount,
    CAST(o.order_amount - o.discount_amount AS DECIMAL(11,2)) AS net_order_amount,
    CAST(o.order_amount - o.discount_amount + o.tax_amount + o.shipping_cost AS DECIMAL(13,2))
      AS total_order_value,
    o.item_count, op.distinct_products, op.product_names, op.product_categories, o.status,
    CASE WHEN o.status = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed_flag,
    CAST({_half_up('CAST(o.order_amount * 100 AS BIGINT)', 'CAST(o.item_count AS BIGINT) * 100', 2)}
         AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS avg_item_price_raw,
    {_half_up('CAST(o.discount_amount * 100 AS BIGINT)', 'CAST(o.order_amount * 100 AS BIGINT)', 4)}
      AS discount_rate_raw,
    CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS INTEGER)
      AS customer_order_sequence,
    CAST(sum(o.order_amount) OVER (PARTITION BY o.customer_id ORDER BY o.order_date
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS customer_cumulative_spend,
    {RUN_TS} AS processed_at, {RUN_TS_TEXT} AS run_timestamp
  FROM stg_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN op ON o.order_id = op.order_id)"""

FCT_ORDERS = MODELS_CTE + "," + _FACT_BODY + """
SELECT order_id, customer_id, first_name, last_name, email, customer_country, order_date, order_year,
  order_month, order_quarter, order_day_of_week, gross_order_amount, tax_amount, shipping_cost,
  discount_amount, net_order_amount, total_order_value, item_count, distinct_products, product_names,
  product_categories, status, is_completed_flag,
  CASE WHEN abs(avg_item_price_raw) < 10000000000 THEN CAST(avg_item_price_raw AS DECIMAL(12,2)) END
    AS avg_item_price,
  CASE WHEN abs(discount_rate_raw) < 100000000
       THEN CAST(CAST(discount_rate_raw AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END
    AS discount_rate,
  customer_order_sequence, customer_cumulative_spend, processed_at, run_timestamp
FROM fct_orders"""

FCT_COMPLETED_ORDERS = MODELS_CTE + f""",
done AS (SELECT * FROM stg_orders WHERE status = 'COMPLETED')
SELECT o.order_id, o.customer_id, c.first_name, c.country, o.order_date,
  year(o.order_date) AS order_year, month(o.order_date) AS order_month,
  o.order_amount AS gross_amount, o.discount_amount,
  CAST(o.order_amount - o.discount_amount AS DECIMAL(11,2)) AS net_amount,
  CAST(o.tax_amount + o.shipping_cost AS DECIMAL(11,2)) AS fees,
  CAST(o.order_amount - o.discount_amount + o.tax_amount + o.shipping_cost AS DECIMAL(12,2)) AS total_value,
  CASE WHEN abs({_half_up('CAST(o.discount_amount * 100 AS BIGINT)', 'CAST(o.order_amount * 100 AS BIGINT)', 4)})
            < 100000000
       THEN CAST(CAST({_half_up('CAST(o.discount_amount * 100 AS BIGINT)', 'CAST(o.order_amount * 100 AS BIGINT)', 4)}
            AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END AS discount_rate,
  CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS INTEGER)
    AS customer_order_sequence,
  CAST(sum(o.order_amount) OVER (PARTITION BY o.customer_id ORDER BY o.order_date
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS customer_cumulative_spend,
  {RUN_TS} AS processed_at
FROM done o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""

_LINE_FACT = f"""
fct_order_items AS (
  SELECT i.order_id, i.item_sequence, o.customer_id, o.order_date, i.product_id, p.product_name,
         p.category, p.subcategory, i.quantity, i.unit_price, i.line_total, {RUN_TS} AS processed_at,
         p.product_id IS NOT NULL AS known_product
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_products p ON i.product_id = p.product_id)"""

FCT_ORDER_ITEMS = MODELS_CTE + "," + _LINE_FACT + " SELECT * EXCLUDE (known_product) FROM fct_order_items"

PRODUCT_PERFORMANCE = MODELS_CTE + "," + _LINE_FACT + """,
s AS (SELECT product_id, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS distinct_customers, sum(quantity) AS units_sold,
             sum(line_total) AS revenue, min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
      FROM fct_order_items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category,
       CAST(COALESCE(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(s.distinct_customers, 0) AS BIGINT) AS distinct_customers,
       CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(20,2)) AS revenue, s.first_sale_date, s.last_sale_date
FROM dim_products p LEFT JOIN s ON p.product_id = s.product_id"""

TOP_PRODUCT_BY_COUNTRY = MODELS_CTE + "," + _LINE_FACT + """,
r AS (SELECT c.country AS customer_country, f.product_id, CAST(sum(f.line_total) AS DECIMAL(20,2)) AS revenue
      FROM fct_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
      WHERE f.known_product AND c.country IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_country
             ORDER BY revenue DESC NULLS LAST, product_id) AS rn FROM r)
SELECT r.customer_country, r.product_id, p.product_name, r.revenue
FROM ranked r JOIN dim_products p ON r.product_id = p.product_id WHERE rn = 1"""

DIM_DATE = """
WITH span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_landing),
days AS (SELECT CAST(d AS DATE) AS date_day FROM span, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT date_day, year(date_day) AS year, quarter(date_day) AS quarter, month(date_day) AS month,
       day(date_day) AS day_of_month, dayofweek(date_day) + 1 AS day_of_week,
       CAST(date_trunc('week', date_day) AS DATE) AS week_start
FROM days"""

_FACT_FOR_METRICS = MODELS_CTE + "," + _FACT_BODY

METRIC_TOTAL_REVENUE = _FACT_FOR_METRICS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, customer_country,
       CAST(sum(total_order_value) AS DECIMAL(23,2)) AS total_revenue
FROM fct_orders GROUP BY 1, 2"""

METRIC_ORDER_COUNT = _FACT_FOR_METRICS + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fct_orders GROUP BY 1"""

METRIC_AVG_ORDER_VALUE = _FACT_FOR_METRICS + f"""
SELECT order_date,
       CAST(CAST({_half_up('sum(CAST(total_order_value * 100 AS HUGEINT))', 'count(total_order_value) * 100', 6)}
            AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(17,6)) AS avg_order_value
FROM fct_orders GROUP BY 1"""

# ---- checks ------------------------------------------------------------------------------

_KNOWN = """
known AS (SELECT customer_id FROM customer_bronze
          UNION SELECT customer_id FROM customer_landing WHERE customer_id IS NOT NULL)"""

CHECK_ORPHANED_ORDERS = "WITH " + BRONZE_ORDERS_CTE + "," + _KNOWN + """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS orphaned_orders FROM bronze_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL)"""

CHECK_FUTURE_ORDERS = "WITH " + BRONZE_ORDERS_CTE + f"""
SELECT CAST(count(*) FILTER (WHERE order_date > {AS_OF}) AS BIGINT) AS future_orders FROM bronze_orders"""

CHECK_NEGATIVE_ORDERS = "WITH " + BRONZE_ORDERS_CTE + """
SELECT CAST(count(*) FILTER (WHERE order_amount < 0) AS BIGINT) AS negative_orders FROM bronze_orders"""

CHECK_VALUE_BOUNDS = "WITH " + BRONZE_ORDERS_CTE + """
SELECT 'order_amount' AS bound_name,
       CAST(count(*) FILTER (WHERE order_amount < 0.01 OR order_amount > 100000) AS BIGINT) AS failures
FROM bronze_orders
UNION ALL
SELECT 'discount_rate', CAST(count(*) FILTER (WHERE order_amount <> 0 AND (
         (order_amount > 0 AND (discount_amount < 0 OR discount_amount > order_amount))
      OR (order_amount < 0 AND (discount_amount > 0 OR discount_amount < order_amount)))) AS BIGINT)
FROM bronze_orders"""

CHECK_FRESHNESS = f"""
WITH t AS (
  SELECT 'customer_bronze' AS table_name, max(_loaded_at) AS last_update FROM customer_bronze
  UNION ALL SELECT 'order_landing', max(_loaded_at) FROM order_landing
  UNION ALL SELECT 'order_lines', max(_loaded_at) FROM order_lines
  UNION ALL SELECT 'products', max(_loaded_at) FROM products)
SELECT table_name, last_update, CAST(date_sub('hour', last_update, {RUN_TS}) AS BIGINT) AS hours_since_update
FROM t WHERE last_update IS NULL OR date_sub('hour', last_update, {RUN_TS}) > 24"""


def _not_null_rows(table: str, label: str, cols: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {table}" for c in cols)


def _unique_rows(table: str, label: str, cols: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS table_name, '{c}' AS column_name, 'unique' AS check_name, "
        f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1)" for c in cols)


_STATUSES = "('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'COMPLETED', 'CANCELLED', 'RETURNED')"
_COUNTRIES = "('US', 'CA', 'MX', 'BR', 'UK', 'DE', 'FR', 'JP', 'AU')"
_CUSTOMER_NOT_NULL = ("customer_id", "first_name", "last_name", "email", "country", "_loaded_at")

CHECK_NOT_NULL = _not_null_rows("customer_bronze", "customer_bronze", _CUSTOMER_NOT_NULL)
CHECK_UNIQUE = _unique_rows("customer_bronze", "customer_bronze", ("customer_id", "email"))

CHECK_ACCEPTED_VALUES = f"""
SELECT status AS bad_value, CAST(count(*) AS BIGINT) AS rows FROM order_landing
WHERE status IS NOT NULL AND status NOT IN {_STATUSES} GROUP BY status"""

CHECK_RELATIONSHIPS = "WITH " + _KNOWN + """
SELECT 'order_landing' AS table_name, 'customer_id' AS column_name, 'relationships' AS check_name,
       CAST(count(*) AS BIGINT) AS failures FROM order_landing o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.customer_id = o.customer_id)"""

CHECK_EXPRESSION = """
SELECT 'order_landing' AS table_name, 'order_amount' AS column_name, 'expression_is_true' AS check_name,
       CAST(count(*) FILTER (WHERE NOT (order_amount > 0)) AS BIGINT) AS failures FROM order_landing"""

CHECK_NO_NEGATIVE_AMOUNTS = "\nUNION ALL\n".join(
    f"SELECT 'order_landing' AS table_name, '{c}' AS column_name, 'no_negative_amounts' AS check_name, "
    f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS failures FROM order_landing"
    for c in ("order_amount", "tax_amount", "shipping_cost", "discount_amount"))


def _graded(inner: str, error_after_case: str = "10") -> str:
    return (f"SELECT table_name, column_name, check_name, failures, CASE WHEN failures > {error_after_case} "
            f"THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM ({inner})")


BRONZE_CUSTOMER_CHECK_REPORT = "WITH " + BRONZE_CUSTOMERS_CTE + " " + _graded(
    _not_null_rows("bronze_customers", "bronze_customers", _CUSTOMER_NOT_NULL) + "\nUNION ALL\n"
    + _unique_rows("bronze_customers", "bronze_customers", ("customer_id", "email")) + f"""
UNION ALL
SELECT 'bronze_customers', 'country', 'accepted_values', CAST(count(DISTINCT country) AS BIGINT)
FROM bronze_customers WHERE country IS NOT NULL AND country NOT IN {_COUNTRIES}""")

BRONZE_ORDER_CHECK_REPORT = "WITH " + BRONZE_CUSTOMERS_CTE + "," + BRONZE_ORDERS_CTE + " " + _graded(
    _not_null_rows("bronze_orders", "bronze_orders", ("order_id", "customer_id", "order_date", "order_amount"))
    + "\nUNION ALL\n" + _unique_rows("bronze_orders", "bronze_orders", ("order_id",)) + f"""
UNION ALL
SELECT 'bronze_orders', 'status', 'accepted_values', CAST(count(DISTINCT status) AS BIGINT)
FROM bronze_orders WHERE status IS NOT NULL AND status NOT IN {_STATUSES}
UNION ALL
SELECT 'bronze_orders', 'customer_id', 'relationships', CAST(count(*) AS BIGINT) FROM bronze_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'bronze_orders', 'order_amount', 'expression_is_true',
       CAST(count(*) FILTER (WHERE NOT (order_amount > 0)) AS BIGINT) FROM bronze_orders""",
    "CASE WHEN check_name = 'expression_is_true' THEN 1000 ELSE 10 END")

STORE_CHECK_FAILURES = "WITH " + BRONZE_CUSTOMERS_CTE + " " + "\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS check_name, '{c}' AS column_name, customer_id, CAST(NULL AS VARCHAR) AS bad_value "
     f"FROM bronze_customers WHERE {c} IS NULL" for c in _CUSTOMER_NOT_NULL]
    + [f"SELECT 'unique', '{c}', customer_id, CAST({c} AS VARCHAR) FROM bronze_customers WHERE {c} IN "
       f"(SELECT {c} FROM bronze_customers WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
       for c in ("customer_id", "email")]
    + [f"SELECT 'accepted_values', 'country', customer_id, country FROM bronze_customers "
       f"WHERE country IS NOT NULL AND country NOT IN {_COUNTRIES}"])

# ---- history and incremental building blocks -------------------------------------------------

HIGH_WATER_MARK_FILTER = """
SELECT * FROM customer_landing
WHERE (SELECT max(_updated_at) FROM customer_bronze) IS NULL
   OR _updated_at >= (SELECT max(_updated_at) FROM customer_bronze)"""

INCREMENTAL_MERGE_CUSTOMERS = f"""
WITH b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _updated_at DESC NULLS LAST,
      extracted_at DESC NULLS LAST, {_desc_text('first_name', 'last_name', 'email', 'phone', 'country')}) AS rn
    FROM customer_landing WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, first_name, last_name, email, phone, country, _updated_at FROM customer_bronze t
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT customer_id, first_name, last_name, email, phone, country, _updated_at FROM b"""

_LINE_ORDER = ("_updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, "
               + _desc_text('product_id', 'quantity', 'unit_price', 'line_total'))

INCREMENTAL_MERGE_ORDER_ITEMS = f"""
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_sequence
             ORDER BY {_LINE_ORDER}) AS rn FROM order_lines
             WHERE _loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_sequence
             ORDER BY {_LINE_ORDER}) AS rn FROM order_lines
             WHERE _loaded_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00') WHERE rn = 1)
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.order_id = t.order_id
                                  AND b.item_sequence = t.item_sequence)"""

_VERSIONS_TEXT = _desc_text('first_name', 'last_name', 'email', 'phone', 'country')

SCD1_CUSTOMER_OVERWRITE = f"""
WITH v AS (
  SELECT customer_id, first_name, last_name, email, phone, country, _updated_at, 1 AS is_landing,
         NULL::TIMESTAMPTZ AS extracted_at
  FROM customer_bronze
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, country, COALESCE(_updated_at, extracted_at), 2,
         extracted_at
  FROM customer_landing WHERE customer_id IS NOT NULL)
SELECT customer_id, first_name, last_name, email, phone, country, _updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _updated_at DESC NULLS LAST,
    is_landing DESC, extracted_at DESC NULLS LAST, {_VERSIONS_TEXT}) AS rn FROM v) WHERE rn = 1"""

SCD2_CUSTOMER_SNAPSHOT = f"""
WITH v AS (
  SELECT customer_id, first_name, last_name, email, phone, country, _updated_at, 2 AS rank_src,
         NULL::TIMESTAMPTZ AS extracted_at
  FROM customer_bronze WHERE _updated_at IS NOT NULL
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, country, _updated_at, 1, extracted_at
  FROM customer_landing WHERE customer_id IS NOT NULL AND _updated_at IS NOT NULL),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, _updated_at ORDER BY rank_src DESC,
    extracted_at DESC NULLS LAST, {_VERSIONS_TEXT}) AS rn FROM v) WHERE rn = 1)
SELECT customer_id, first_name, last_name, email, phone, country, _updated_at AS valid_from,
       lead(_updated_at) OVER (PARTITION BY customer_id ORDER BY _updated_at) AS valid_to
FROM one"""
