"""Reference SQL (DuckDB dialect) for the feed quality and history jobs.

Written independently of the Spark code, over the source tables registered under their names;
tests compare the jobs with these results.
"""

from __future__ import annotations

from starmart.plans.reference_sql import (
    CATALOGUE_FEED_SQL,
    EXTERNAL_FEED_SQL,
    NORMALISED_FEED_SQL,
    STAGED,
    STAGED_ORDERS_SQL,
    WIDE_FEED_SQL,
)
from starmart.schemas import ORDER_TABLE_NAMES, SOURCE_SCHEMAS, SOURCE_TABLE_NAMES


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


LATEST_ORDER_STATE_SQL = _union(
    [
        f"""
SELECT '{t}' AS table_name, order_id, customer_id, order_created_date, order_status,
       order_completion_date, ingested_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_created_date
                                   ORDER BY ingested_at DESC NULLS LAST, order_status DESC NULLS LAST,
                                            order_completion_date DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY order_id, customer_id, order_created_date) AS versions
      FROM (SELECT DISTINCT * FROM {t}) d) x
WHERE rn = 1"""
        for t in ORDER_TABLE_NAMES
    ]
)

EXACT_DUPLICATE_ROWS_SQL = _union(
    [
        f"""
SELECT '{t}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows
FROM {t}"""
        for t in SOURCE_TABLE_NAMES
    ]
)

_IDENT = ["order_id", "order_created_date", "customer_name", "customer_email"]
_IDENT_SQL = ", ".join(_IDENT)
_IDENT_EQ = " AND ".join(f"s.{c} IS NOT DISTINCT FROM v.{c}" for c in _IDENT)

CROSS_FEED_ORDER_OVERLAP_SQL = f"""
WITH rows AS (
  SELECT *, 1 AS source FROM ({WIDE_FEED_SQL}) a
  UNION ALL SELECT *, 2 FROM ({CATALOGUE_FEED_SQL}) b
  UNION ALL SELECT *, 3 FROM ({NORMALISED_FEED_SQL}) c
  UNION ALL SELECT *, 4 FROM ({EXTERNAL_FEED_SQL}) d
),
srcs AS (
  SELECT {_IDENT_SQL}, list_sort(list(DISTINCT source)) AS sources
  FROM rows GROUP BY {_IDENT_SQL} HAVING count(DISTINCT source) >= 2
),
vars AS (
  SELECT {_IDENT_SQL}, count(*) AS variants FROM (SELECT DISTINCT {STAGED} FROM rows) d GROUP BY {_IDENT_SQL}
)
SELECT s.order_id, s.order_created_date, s.customer_name, s.customer_email, s.sources, v.variants
FROM srcs s JOIN vars v ON {_IDENT_EQ}
"""

ORPHAN_FEED_ORDERS_SQL = """
SELECT 'craft_market_orders_customers' AS table_name, o.order_id, o.ingested_at, 'catalogue' AS missing
FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products c
                  WHERE c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'craft_market_orders', o.order_id, o.ingested_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM craft_market_craftsmans m WHERE m.craftsman_id = o.craftsman_id)
            THEN 'craftsman' ELSE 'customer' END
FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans m WHERE m.craftsman_id = o.craftsman_id)
   OR NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'craft_products_orders', o.order_id, o.ingested_at, 'customer'
FROM craft_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = o.customer_id)
"""

CONFLICTING_DIMENSION_ATTRIBUTES_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT 'craftsman' AS entity, craftsman_name AS key_1, craftsman_email AS key_2, CAST(NULL AS VARCHAR) AS key_3,
       count(*) AS variants
FROM (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM staged
      WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL) d
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'customer', customer_name, customer_email, CAST(NULL AS VARCHAR), count(*)
FROM (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM staged
      WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL) d
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'product', product_name, product_description, CAST(product_price AS VARCHAR), count(*)
FROM (SELECT DISTINCT product_name, product_description, product_price, product_type FROM staged
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL) d
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

FEED_COLUMN_PROFILE_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
        for t in SOURCE_TABLE_NAMES
        for c in SOURCE_SCHEMAS[t].fieldNames()
    ]
)

STATUS_VALUE_AUDIT_SQL = _union(
    [
        f"""
SELECT '{t}' AS table_name, order_status, count(*) AS rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM {t} GROUP BY order_status"""
        for t in ORDER_TABLE_NAMES
    ]
)

LATE_ARRIVALS_SQL = _union(
    [
        f"""
SELECT '{t}' AS table_name, strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS rows,
       count(*) FILTER (WHERE lag > 14) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT order_created_date,
             datediff('day',
                      CASE WHEN order_completion_date > order_created_date THEN order_completion_date
                           ELSE order_created_date END,
                      CAST(ingested_at AS DATE)) AS lag
      FROM {t}) x
GROUP BY 1, 2"""
        for t in ORDER_TABLE_NAMES
    ]
)

EMAIL_SPELLING_VARIANTS_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
people AS (
  SELECT DISTINCT 'craftsman' AS entity, craftsman_name AS name, craftsman_email AS email FROM staged
  WHERE craftsman_email IS NOT NULL
  UNION
  SELECT DISTINCT 'customer', customer_name, customer_email FROM staged WHERE customer_email IS NOT NULL
)
SELECT entity, name, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
       list_sort(list(email)) AS spellings, count(*) AS spelling_count
FROM people GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
prices AS (
  SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
         min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
         count(*) AS orders
  FROM staged
  WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND product_name IS NOT NULL
    AND product_description IS NOT NULL AND product_price IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
       CAST(row_number() OVER w AS INTEGER) AS version, first_order_date, last_order_date,
       lead(first_order_date) OVER w AS valid_to, orders
FROM prices
WINDOW w AS (PARTITION BY craftsman_name, craftsman_email, product_name, product_description
             ORDER BY first_order_date, product_price)
"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
r AS (
  SELECT customer_name, customer_email, customer_address, order_created_date,
         lag(customer_address) OVER (PARTITION BY customer_name, customer_email
                                     ORDER BY order_created_date, ingested_at, order_id, customer_address) AS prev,
         row_number() OVER (PARTITION BY customer_name, customer_email
                            ORDER BY order_created_date, ingested_at, order_id, customer_address) AS pos
  FROM staged
  WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND customer_address IS NOT NULL
),
starts AS (SELECT * FROM r WHERE prev IS NULL OR prev <> customer_address)
SELECT customer_name, customer_email,
       CAST(row_number() OVER w AS INTEGER) AS version, customer_address,
       order_created_date AS valid_from, lead(order_created_date) OVER w AS valid_to,
       lead(order_created_date) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY pos)
"""

CUSTOMER_ADDRESS_AS_OF_SQL = f"""
WITH h AS ({CUSTOMER_ADDRESS_HISTORY_SQL})
SELECT customer_name, customer_email, arg_max(customer_address, version) AS customer_address,
       max(version) AS version
FROM h
WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR valid_to > DATE '2023-06-30')
GROUP BY 1, 2
"""

BY_QUERY = {
    "latest_order_state": LATEST_ORDER_STATE_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "cross_feed_order_overlap": CROSS_FEED_ORDER_OVERLAP_SQL,
    "orphan_feed_orders": ORPHAN_FEED_ORDERS_SQL,
    "conflicting_dimension_attributes": CONFLICTING_DIMENSION_ATTRIBUTES_SQL,
    "feed_column_profile": FEED_COLUMN_PROFILE_SQL,
    "status_value_audit": STATUS_VALUE_AUDIT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "email_spelling_variants": EMAIL_SPELLING_VARIANTS_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY_SQL,
    "customer_address_as_of": CUSTOMER_ADDRESS_AS_OF_SQL,
}
