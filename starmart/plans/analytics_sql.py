"""Reference SQL (DuckDB dialect) for the analytics jobs, over a full load's order lines."""

from __future__ import annotations

from starmart.plans.reference_sql import FULL_LOAD_CTES

CUSTOMER_LIFETIME_SUMMARY_SQL = FULL_LOAD_CTES + """
, top AS (
  SELECT customer_id, product_type FROM (
    SELECT customer_id, product_type,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type) AS rn
    FROM lines WHERE product_type IS NOT NULL GROUP BY customer_id, product_type) t WHERE rn = 1)
SELECT l.customer_id, min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       count(*) AS orders, CAST(sum(product_price) AS DECIMAL(25,2)) AS lifetime_money,
       count(DISTINCT report_period) AS active_months, any_value(t.product_type) AS top_product_category,
       CASE WHEN count(*) > 1 THEN datediff('day', min(order_created_date), max(order_created_date)) / (count(*) - 1.0) END
         AS avg_days_between_orders
FROM lines l LEFT JOIN top t ON l.customer_id = t.customer_id
GROUP BY l.customer_id
"""

FIRST_ORDER_COHORT_RETENTION_SQL = FULL_LOAD_CTES + """
, active AS (SELECT DISTINCT customer_id, report_period FROM lines),
cohort AS (SELECT customer_id, min(report_period) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohort GROUP BY cohort),
offs AS (
  SELECT c.cohort,
         CAST((CAST(substr(a.report_period, 1, 4) AS INT) * 12 + CAST(substr(a.report_period, 6, 2) AS INT))
            - (CAST(substr(c.cohort, 1, 4) AS INT) * 12 + CAST(substr(c.cohort, 6, 2) AS INT)) AS INTEGER) AS month_offset
  FROM active a JOIN cohort c ON a.customer_id = c.customer_id)
SELECT o.cohort, o.month_offset, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM offs o JOIN sizes s ON o.cohort = s.cohort
GROUP BY o.cohort, o.month_offset, s.cohort_size
"""

OPEN_ORDER_BACKLOG_SQL = FULL_LOAD_CTES + """
SELECT order_status,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(*) AS orders, CAST(sum(product_price) AS DECIMAL(25,2)) AS money,
       min(order_created_date) AS oldest_created_date
FROM (SELECT *, datediff('day', order_created_date, DATE '2024-12-31') AS age FROM lines
      WHERE order_status IS NULL OR order_status <> 'done') o
GROUP BY 1, 2
"""

COMPLETION_TIME_BY_CATEGORY_SQL = FULL_LOAD_CTES + """
SELECT product_type, count(*) AS completed_orders, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM lines WHERE days IS NOT NULL GROUP BY product_type
"""

CRAFTSMAN_MONTHLY_REPORT_SQL = FULL_LOAD_CTES + """
SELECT craftsman_id, report_period,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS sales_money,
       CAST(((CAST(sum(product_price * 100) AS BIGINT) + 5) // 10) / 100.0 AS DECIMAL(15,2)) AS platform_money,
       count(*) AS count_order,
       CAST(((2 * CAST(sum(product_price * 100) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2))
         AS avg_price_order,
       CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
       count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
       count(DISTINCT customer_id) AS customers
FROM lines GROUP BY craftsman_id, report_period
"""

CATEGORY_MONTHLY_REVENUE_SQL = FULL_LOAD_CTES + """
SELECT product_type, report_period, CAST(revenue AS DECIMAL(25,2)) AS revenue, orders, customers, craftsmen,
       CASE WHEN sum(revenue) OVER (PARTITION BY report_period) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY report_period) AS DOUBLE) END AS share
FROM (SELECT product_type, report_period, sum(product_price) AS revenue, count(*) AS orders,
             count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen
      FROM lines GROUP BY product_type, report_period) t
"""

PLATFORM_MONTHLY_REVENUE_SQL = FULL_LOAD_CTES + """
, firsts AS (SELECT customer_id, min(report_period) AS p FROM lines GROUP BY customer_id)
SELECT r.report_period, CAST(sum(r.customer_money) AS DECIMAL(25,2)) AS gross_money,
       CAST(sum(r.platform_money) AS DECIMAL(25,2)) AS platform_money,
       CAST(sum(r.count_order) AS BIGINT) AS orders, count(*) AS active_customers,
       count(*) FILTER (WHERE f.p = r.report_period) AS new_customers
FROM report_rows r JOIN firsts f ON r.customer_id = f.customer_id
GROUP BY r.report_period
"""

TOP_CRAFTSMEN_BY_MONTH_SQL = FULL_LOAD_CTES + """
SELECT report_period, CAST(rank AS INTEGER) AS rank, craftsman_id, sales_money, count_order FROM (
  SELECT report_period, craftsman_id, CAST(sum(product_price) AS DECIMAL(25,2)) AS sales_money,
         count(*) AS count_order,
         row_number() OVER (PARTITION BY report_period ORDER BY sum(product_price) DESC, craftsman_id) AS rank
  FROM lines GROUP BY report_period, craftsman_id) t
WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_MONTH_SQL = FULL_LOAD_CTES + """
SELECT report_period, CAST(rank AS INTEGER) AS rank, customer_id, customer_money, count_order FROM (
  SELECT report_period, customer_id, customer_money, count_order,
         row_number() OVER (PARTITION BY report_period ORDER BY customer_money DESC, customer_id) AS rank
  FROM report_rows) t
WHERE rank <= 10
"""

REPEAT_CUSTOMER_RATE_BY_CRAFTSMAN_SQL = FULL_LOAD_CTES + """
SELECT craftsman_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM (SELECT craftsman_id, customer_id, count(*) AS n FROM lines GROUP BY 1, 2) t
GROUP BY craftsman_id
"""

CUSTOMER_CRAFTSMAN_AFFINITY_SQL = FULL_LOAD_CTES + """
SELECT customer_id, craftsman_id, orders, money, orders / total AS share FROM (
  SELECT customer_id, craftsman_id, count(*) AS orders, CAST(sum(product_price) AS DECIMAL(25,2)) AS money,
         sum(count(*)) OVER (PARTITION BY customer_id) AS total
  FROM lines GROUP BY 1, 2) t
WHERE orders >= 3
"""

CATEGORY_CROSS_PURCHASE_SQL = FULL_LOAD_CTES + """
, cats AS (SELECT DISTINCT customer_id, product_type FROM lines WHERE product_type IS NOT NULL)
SELECT a.product_type AS category_a, b.product_type AS category_b, count(*) AS customers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM lines) AS support
FROM cats a JOIN cats b ON a.customer_id = b.customer_id AND a.product_type < b.product_type
GROUP BY 1, 2
"""

ROLLING_90_DAY_CUSTOMER_SPEND_SQL = FULL_LOAD_CTES + """
SELECT customer_id, order_date,
       CAST(sum(money) OVER w AS DECIMAL(25,2)) AS spend_90d, CAST(sum(n) OVER w AS BIGINT) AS orders_90d
FROM (SELECT customer_id, order_created_date AS order_date, sum(product_price) AS money, count(*) AS n
      FROM lines GROUP BY 1, 2) d
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""

BY_QUERY = {
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY_SQL,
    "first_order_cohort_retention": FIRST_ORDER_COHORT_RETENTION_SQL,
    "open_order_backlog": OPEN_ORDER_BACKLOG_SQL,
    "completion_time_by_category": COMPLETION_TIME_BY_CATEGORY_SQL,
    "craftsman_monthly_report": CRAFTSMAN_MONTHLY_REPORT_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "platform_monthly_revenue": PLATFORM_MONTHLY_REVENUE_SQL,
    "top_craftsmen_by_month": TOP_CRAFTSMEN_BY_MONTH_SQL,
    "top_customers_by_month": TOP_CUSTOMERS_BY_MONTH_SQL,
    "repeat_customer_rate_by_craftsman": REPEAT_CUSTOMER_RATE_BY_CRAFTSMAN_SQL,
    "customer_craftsman_affinity": CUSTOMER_CRAFTSMAN_AFFINITY_SQL,
    "category_cross_purchase": CATEGORY_CROSS_PURCHASE_SQL,
    "rolling_90_day_customer_spend": ROLLING_90_DAY_CUSTOMER_SPEND_SQL,
}
