"""Reference SQL (DuckDB dialect) stating what the single-load jobs return.

Tests run these over the source tables registered as views under their own names and compare
the results with the Spark jobs. They are written independently of the Spark code: window
``row_number`` picks winners and numbers ids, where the Spark jobs use aggregates and a
distributed numbering. Descending sorts put NULL last, so NULL is lowest.
"""

from __future__ import annotations

STAGED = (
    "order_id, order_created_date, order_completion_date, order_status, "
    "craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, "
    "product_id, product_name, product_description, product_type, product_price, "
    "customer_id, customer_name, customer_address, customer_birthday, customer_email"
)


def _prefixed(prefix_by_group: dict[str, str]) -> str:
    groups = {
        "order": "order_id, order_created_date, order_completion_date, order_status",
        "craftsman": "craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email",
        "product": "product_id, product_name, product_description, product_type, product_price",
        "customer": "customer_id, customer_name, customer_address, customer_birthday, customer_email",
    }
    parts = []
    for group in ("order", "craftsman", "product", "customer"):
        p = prefix_by_group[group]
        parts.append(", ".join(f"{p}.{c.strip()}" for c in groups[group].split(",")))
    return ", ".join(parts)


WIDE_FEED_SQL = f"SELECT {STAGED}, ingested_at FROM craft_market_wide"

CATALOGUE_FEED_SQL = f"""
SELECT {_prefixed({"order": "o", "craftsman": "c", "product": "c", "customer": "o"})}, o.ingested_at
FROM craft_market_orders_customers o
JOIN craft_market_masters_products c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
"""

NORMALISED_FEED_SQL = f"""
SELECT {_prefixed({"order": "o", "craftsman": "m", "product": "o", "customer": "c"})}, o.ingested_at
FROM craft_market_orders o
JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id
JOIN craft_market_customers c ON o.customer_id = c.customer_id
"""

EXTERNAL_FEED_SQL = f"""
SELECT {_prefixed({"order": "o", "craftsman": "o", "product": "o", "customer": "c"})}, o.ingested_at
FROM craft_products_orders o
JOIN external_customers c ON o.customer_id = c.customer_id
"""

STAGED_ORDERS_SQL = f"""
SELECT {STAGED}, max(ingested_at) AS ingested_at
FROM ({WIDE_FEED_SQL}
      UNION ALL {CATALOGUE_FEED_SQL}
      UNION ALL {NORMALISED_FEED_SQL}
      UNION ALL {EXTERNAL_FEED_SQL}) rows
GROUP BY {STAGED}
"""


def _dimension(key: list[str], attrs: list[str], id_col: str) -> str:
    k = ", ".join(key)
    a = ", ".join(attrs)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    order = ", ".join(
        f"{c} DESC NULLS LAST" for c in ["order_created_date", "ingested_at", "order_id", *attrs]
    )
    return f"""
SELECT row_number() OVER (ORDER BY {k}) AS {id_col}, {k}, {a}
FROM (SELECT {k}, {a}, row_number() OVER (PARTITION BY {k} ORDER BY {order}) AS rn
      FROM staged WHERE {not_null}) w
WHERE rn = 1
"""


FULL_LOAD_CTES = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
d_craftsman AS ({_dimension(["craftsman_name", "craftsman_email"], ["craftsman_address", "craftsman_birthday"], "craftsman_id")}),
d_product AS ({_dimension(["product_name", "product_description", "product_price"], ["product_type"], "product_id")}),
d_customer AS ({_dimension(["customer_name", "customer_email"], ["customer_address", "customer_birthday"], "customer_id")}),
resolved AS (
  SELECT s.order_id AS source_order_id, p.product_id, m.craftsman_id, c.customer_id,
         s.order_created_date, s.order_completion_date, s.order_status, s.ingested_at
  FROM staged s
  JOIN d_craftsman m ON s.craftsman_name = m.craftsman_name AND s.craftsman_email = m.craftsman_email
  JOIN d_product p ON s.product_name = p.product_name AND s.product_description = p.product_description
                  AND s.product_price = p.product_price
  JOIN d_customer c ON s.customer_name = c.customer_name AND s.customer_email = c.customer_email
),
f_order AS (
  SELECT row_number() OVER (ORDER BY source_order_id, craftsman_id, customer_id, order_created_date) AS order_id,
         source_order_id, product_id, craftsman_id, customer_id, order_created_date,
         order_completion_date, order_status
  FROM (SELECT *, row_number() OVER (
          PARTITION BY source_order_id, craftsman_id, customer_id, order_created_date
          ORDER BY ingested_at DESC NULLS LAST, order_completion_date DESC NULLS LAST,
                   order_status DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
        FROM resolved) r
  WHERE rn = 1
),
lines AS (
  SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, f.order_created_date,
         f.order_completion_date, f.order_status, p.product_price, p.product_type,
         strftime(f.order_created_date, '%Y-%m') AS report_period,
         datediff('day', f.order_created_date, f.order_completion_date) AS days
  FROM f_order f JOIN d_product p ON f.product_id = p.product_id
),
measures AS (
  SELECT customer_id, report_period,
         sum(product_price) AS money,
         CAST(sum(product_price * 100) AS BIGINT) AS cents,
         count(order_id) AS n,
         count(days) AS completed,
         quantile_cont(days, 0.5) AS med,
         count(*) FILTER (WHERE order_status = 'created') AS c_created,
         count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
         count(*) FILTER (WHERE order_status = 'done') AS c_done,
         count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
  FROM lines GROUP BY customer_id, report_period
),
top_category AS (
  SELECT customer_id, report_period, product_type, cnt FROM (
    SELECT customer_id, report_period, product_type, count(*) AS cnt,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM lines WHERE product_type IS NOT NULL GROUP BY customer_id, report_period, product_type) t
  WHERE rn = 1
),
top_maker AS (
  SELECT customer_id, craftsman_id, cnt FROM (
    SELECT customer_id, craftsman_id, count(*) AS cnt,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM lines GROUP BY customer_id, craftsman_id) t
  WHERE rn = 1
),
report_rows AS (
  SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
         CAST(m.money AS DECIMAL(15,2)) AS customer_money,
         CAST(((m.cents + 5) // 10) / 100.0 AS DECIMAL(15,2)) AS platform_money,
         CAST(m.n AS BIGINT) AS count_order,
         CAST(((2 * m.cents + m.n) // (2 * m.n)) / 100.0 AS DECIMAL(10,2)) AS avg_price_order,
         CAST(m.med AS DECIMAL(10,1)) AS median_time_order_completed,
         tc.product_type AS top_product_category,
         tm.craftsman_id AS top_craftsman_id,
         CAST(m.c_created AS BIGINT) AS count_order_created,
         CAST(m.c_in_progress AS BIGINT) AS count_order_in_progress,
         CAST(m.c_delivery AS BIGINT) AS count_order_delivery,
         CAST(m.c_done AS BIGINT) AS count_order_done,
         CAST(m.c_not_done AS BIGINT) AS count_order_not_done,
         m.report_period
  FROM measures m
  JOIN d_customer c ON m.customer_id = c.customer_id
  LEFT JOIN top_category tc ON m.customer_id = tc.customer_id AND m.report_period = tc.report_period
  LEFT JOIN top_maker tm ON m.customer_id = tm.customer_id
),
report AS (
  SELECT row_number() OVER (ORDER BY report_period, customer_id) AS id, * FROM report_rows
)
"""

BUILD_CUSTOMER_REPORT_SQL = FULL_LOAD_CTES + "SELECT * FROM report"

RESOLVE_FACT_KEYS_SQL = FULL_LOAD_CTES + "SELECT * FROM resolved"

FACT_KEY_REJECTS_SQL = FULL_LOAD_CTES + f"""
SELECT s.*, CASE WHEN m.craftsman_id IS NULL THEN 'craftsman'
                 WHEN p.product_id IS NULL THEN 'product' ELSE 'customer' END AS reason
FROM staged s
LEFT JOIN d_craftsman m ON s.craftsman_name = m.craftsman_name AND s.craftsman_email = m.craftsman_email
LEFT JOIN d_product p ON s.product_name = p.product_name AND s.product_description = p.product_description
                     AND s.product_price = p.product_price
LEFT JOIN d_customer c ON s.customer_name = c.customer_name AND s.customer_email = c.customer_email
WHERE m.craftsman_id IS NULL OR p.product_id IS NULL OR c.customer_id IS NULL
"""

MONTHLY_CUSTOMER_SPEND_SQL = FULL_LOAD_CTES + """
SELECT customer_id, report_period, customer_money, platform_money, count_order, avg_price_order
FROM report_rows
"""

MONTHLY_MEDIAN_COMPLETION_SQL = FULL_LOAD_CTES + """
SELECT customer_id, report_period, CAST(completed AS BIGINT) AS completed_orders,
       CAST(med AS DECIMAL(10,1)) AS median_time_order_completed
FROM measures
"""

MONTHLY_STATUS_COUNTS_SQL = FULL_LOAD_CTES + """
SELECT customer_id, report_period, count_order_created, count_order_in_progress,
       count_order_delivery, count_order_done, count_order_not_done
FROM report_rows
"""

MONTHLY_TOP_CATEGORY_SQL = FULL_LOAD_CTES + """
SELECT m.customer_id, m.report_period, tc.product_type AS top_product_category,
       CAST(coalesce(tc.cnt, 0) AS BIGINT) AS category_orders
FROM measures m
LEFT JOIN top_category tc ON m.customer_id = tc.customer_id AND m.report_period = tc.report_period
"""

CUSTOMER_TOP_CRAFTSMAN_SQL = FULL_LOAD_CTES + """
SELECT customer_id, craftsman_id AS top_craftsman_id, CAST(cnt AS BIGINT) AS craftsman_orders FROM top_maker
"""

REPORT_RECONCILIATION_SQL = FULL_LOAD_CTES + """
SELECT f.report_period, CAST(f.money AS DECIMAL(25,2)) AS fact_money,
       CAST(r.money AS DECIMAL(25,2)) AS report_money,
       CAST(f.n AS BIGINT) AS fact_orders, CAST(r.n AS BIGINT) AS report_orders
FROM (SELECT report_period, sum(product_price) AS money, count(*) AS n FROM lines GROUP BY report_period) f
LEFT JOIN (SELECT report_period, sum(customer_money) AS money, sum(count_order) AS n
           FROM report_rows GROUP BY report_period) r ON f.report_period = r.report_period
"""

EXPORT_FACT_BY_MONTH_SQL = FULL_LOAD_CTES + """
SELECT *, TIMESTAMP '2025-02-01 00:00:00' AS load_dttm, strftime(order_created_date, '%Y-%m') AS order_month
FROM f_order
"""

BY_QUERY = {
    "flatten_wide_feed": WIDE_FEED_SQL,
    "flatten_catalogue_feed": CATALOGUE_FEED_SQL,
    "flatten_normalised_feed": NORMALISED_FEED_SQL,
    "flatten_external_feed": EXTERNAL_FEED_SQL,
    "stage_orders": STAGED_ORDERS_SQL,
    "build_customer_report": BUILD_CUSTOMER_REPORT_SQL,
    "resolve_fact_keys": RESOLVE_FACT_KEYS_SQL,
    "fact_key_rejects": FACT_KEY_REJECTS_SQL,
    "monthly_customer_spend": MONTHLY_CUSTOMER_SPEND_SQL,
    "monthly_median_completion": MONTHLY_MEDIAN_COMPLETION_SQL,
    "monthly_status_counts": MONTHLY_STATUS_COUNTS_SQL,
    "monthly_top_category": MONTHLY_TOP_CATEGORY_SQL,
    "customer_top_craftsman": CUSTOMER_TOP_CRAFTSMAN_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "conform_report_schema": BUILD_CUSTOMER_REPORT_SQL,
    "export_fact_by_month": EXPORT_FACT_BY_MONTH_SQL,
}
