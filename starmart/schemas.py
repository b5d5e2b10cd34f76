"""Declared schemas of the source feeds, the warehouse tables and the customer report."""

from __future__ import annotations

from pyspark.sql import types as T

DEC_PRICE = T.DecimalType(15, 2)

ORDER_FIELDS = [
    ("order_id", T.LongType()),
    ("order_created_date", T.DateType()),
    ("order_completion_date", T.DateType()),
    ("order_status", T.StringType()),
]
CRAFTSMAN_FIELDS = [
    ("craftsman_id", T.LongType()),
    ("craftsman_name", T.StringType()),
    ("craftsman_address", T.StringType()),
    ("craftsman_birthday", T.DateType()),
    ("craftsman_email", T.StringType()),
]
PRODUCT_FIELDS = [
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_description", T.StringType()),
    ("product_type", T.StringType()),
    ("product_price", DEC_PRICE),
]
CUSTOMER_FIELDS = [
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_address", T.StringType()),
    ("customer_birthday", T.DateType()),
    ("customer_email", T.StringType()),
]
INGESTED_AT = ("ingested_at", T.TimestampNTZType())


def _names(fields):
    return [n for n, _ in fields]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The staged order: the four groups in order, 19 columns.
STAGED_FIELDS = ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS
STAGED_COLUMNS = _names(STAGED_FIELDS)
STAGED_WITH_INGEST = STAGED_COLUMNS + ["ingested_at"]
STAGED_SCHEMA = _struct(STAGED_FIELDS + [INGESTED_AT])

ORDER_COLUMNS = _names(ORDER_FIELDS)
CRAFTSMAN_COLUMNS = _names(CRAFTSMAN_FIELDS)
PRODUCT_COLUMNS = _names(PRODUCT_FIELDS)
CUSTOMER_COLUMNS = _names(CUSTOMER_FIELDS)

_f = dict(STAGED_FIELDS)


def _pick(*names):
    return [(n, _f[n]) for n in names]


# Source tables as the four systems deliver them; columns in delivery order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "craft_market_wide": _struct(STAGED_FIELDS + [INGESTED_AT]),
    "craft_market_masters_products": _struct(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "craft_market_orders_customers": _struct(
        ORDER_FIELDS + _pick("craftsman_id", "product_id") + CUSTOMER_FIELDS + [INGESTED_AT]
    ),
    "craft_market_orders": _struct(
        ORDER_FIELDS + PRODUCT_FIELDS + _pick("craftsman_id", "customer_id") + [INGESTED_AT]
    ),
    "craft_market_craftsmans": _struct(CRAFTSMAN_FIELDS),
    "craft_market_customers": _struct(CUSTOMER_FIELDS),
    "craft_products_orders": _struct(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + _pick("customer_id") + [INGESTED_AT]
    ),
    "external_customers": _struct(CUSTOMER_FIELDS),
}
SOURCE_TABLE_NAMES = list(SOURCE_SCHEMAS)
ORDER_TABLE_NAMES = [
    "craft_market_wide",
    "craft_market_orders_customers",
    "craft_market_orders",
    "craft_products_orders",
]

# Warehouse tables (surrogate ids, load_dttm audit stamp).
LOAD_DTTM = ("load_dttm", T.TimestampNTZType())
D_CRAFTSMAN_SCHEMA = _struct(CRAFTSMAN_FIELDS + [LOAD_DTTM])
D_PRODUCT_SCHEMA = _struct(PRODUCT_FIELDS + [LOAD_DTTM])
D_CUSTOMER_SCHEMA = _struct(CUSTOMER_FIELDS + [LOAD_DTTM])
F_ORDER_SCHEMA = _struct(
    [
        ("order_id", T.LongType()),
        ("source_order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("craftsman_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_created_date", T.DateType()),
        ("order_completion_date", T.DateType()),
        ("order_status", T.StringType()),
        LOAD_DTTM,
    ]
)
FACT_KEY = ["source_order_id", "craftsman_id", "customer_id", "order_created_date"]

# The monthly customer report: (name, type, nullable, description).
REPORT_FIELDS = [
    ("id", T.LongType(), False, "Stays the same for a customer and month when the report is refreshed"),
    ("customer_id", T.LongType(), False, "Key of d_customer"),
    ("customer_name", T.StringType(), False, "As in d_customer when the row was computed"),
    ("customer_address", T.StringType(), False, "As in d_customer when the row was computed"),
    ("customer_birthday", T.DateType(), False, "As in d_customer when the row was computed"),
    ("customer_email", T.StringType(), False, "As in d_customer when the row was computed"),
    ("customer_money", T.DecimalType(15, 2), False, "Sum of product_price over the orders counted in count_order"),
    ("platform_money", T.DecimalType(15, 2), False, "A tenth of customer_money"),
    ("count_order", T.LongType(), False, "Fact rows whose order_created_date lies in report_period"),
    ("avg_price_order", T.DecimalType(10, 2), False, "customer_money divided by count_order"),
    (
        "median_time_order_completed",
        T.DecimalType(10, 1),
        True,
        "Median of order_completion_date minus order_created_date in days; NULL if nothing was completed",
    ),
    ("top_product_category", T.StringType(), False, "product_type with the most orders in report_period"),
    ("top_craftsman_id", T.LongType(), False, "craftsman_id with the most orders of this customer over all months"),
    ("count_order_created", T.LongType(), False, "Orders whose status is exactly 'created'"),
    ("count_order_in_progress", T.LongType(), False, "Orders whose status is exactly 'in progress'"),
    ("count_order_delivery", T.LongType(), False, "Orders whose status is exactly 'delivery'"),
    ("count_order_done", T.LongType(), False, "Orders whose status is exactly 'done'"),
    ("count_order_not_done", T.LongType(), False, "Orders whose status is known and not 'done'"),
    ("report_period", T.StringType(), False, "Month of order_created_date as yyyy-MM"),
]
REPORT_COLUMNS = [f[0] for f in REPORT_FIELDS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _, _ in REPORT_FIELDS])
REPORT_KEY = ["customer_id", "report_period"]

LOAD_LOG_SCHEMA = _struct(
    [("id", T.LongType()), ("load_dttm", T.TimestampNTZType()), ("run_id", T.StringType())]
)

# The four order statuses a finished pipeline knows about, compared exactly.
ORDER_STATUSES = ["created", "in progress", "delivery", "done"]
