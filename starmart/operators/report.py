"""The monthly customer report and its building blocks.

Every measure of a (customer, month) comes from one grouping aggregate with map-side combining,
so the wholesale buyer's many orders are reduced in each map task before the shuffle. The exact
median uses ``percentile``, whose partial state is a map of distinct day counts (small: days to
completion take few values). Top-1 picks (most frequent category, most frequent maker) count
first and then take ``min(struct(-count, value))``: the count, ties to the smallest value, as an
aggregate instead of a window over a customer's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    days_between,
    decimal_lit,
    report_period,
    round_half_up_ratio,
    status_counts,
)
from starmart.operators.keys import assign_sequential_ids
from starmart.plans.context import written_once
from starmart.schemas import REPORT_COLUMNS, REPORT_SCHEMA

#: What the report measures of an order line.
LINE_MEASURED = [
    "order_id", "customer_id", "craftsman_id", "report_period", "order_status", "product_price", "product_type", "days",
]
CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]


def order_lines(fact: DataFrame, d_product: DataFrame) -> DataFrame:
    """Fact rows with their value (the product's price), category, month and days to finish."""
    p = d_product.select("product_id", "product_price", "product_type")
    return fact.join(p, "product_id", "inner").select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "product_price",
        "product_type",
        report_period("order_created_date").alias("report_period"),
        days_between().alias("days"),
    )


def fee(money_col) -> F.Column:
    """The platform's 10% fee, rounded half up to cents."""
    return (F.col(money_col) * decimal_lit("0.1", 2, 1)).cast("decimal(15,2)")


def median_days(days_col="days") -> F.Column:
    """Exact interpolated median of the day counts, rounded half up to one place."""
    return F.percentile(F.col(days_col), F.lit(0.5)).cast("decimal(10,1)")


def monthly_measures(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Spend, fee, order count, mean value, median completion days and status counts per
    ``key`` and month, from one aggregation."""
    agg = lines.groupBy(key, "report_period").agg(
        F.sum("product_price").alias("_money"),
        F.count("order_id").alias("count_order"),
        F.count("days").alias("completed_orders"),
        F.percentile(F.col("days"), F.lit(0.5)).alias("_median"),
        *status_counts(),
    )
    return agg.select(
        key,
        "report_period",
        F.col("_money").cast("decimal(15,2)").alias("customer_money"),
        fee("_money").alias("platform_money"),
        "count_order",
        round_half_up_ratio("_money", "count_order", 2, 10).alias("avg_price_order"),
        "completed_orders",
        F.col("_median").cast("decimal(10,1)").alias("median_time_order_completed"),
        "count_order_created",
        "count_order_in_progress",
        "count_order_delivery",
        "count_order_done",
        "count_order_not_done",
    )


def top_value(
    lines: DataFrame, group: list[str], value: str, count_name: str, skip_null: bool = True
) -> DataFrame:
    """Most frequent ``value`` per ``group``, ties to the smallest value, with its count."""
    src = lines.where(F.col(value).isNotNull()) if skip_null else lines
    counts = src.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*group).agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*group, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_name))


def tied_values(lines: DataFrame, group: list[str], value: str) -> DataFrame:
    """Every ``value`` tied for the most rows per ``group`` (NULL counts as a value)."""
    counts = lines.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy(*group).agg(F.max("_n").alias("_top"))
    return counts.join(top, group).where(F.col("_n") == F.col("_top")).select(*group, value)


def monthly_top_category(lines: DataFrame) -> DataFrame:
    """The commonest non-NULL category per customer and month; NULL (count 0) when none."""
    months = lines.select("customer_id", "report_period").distinct()
    top = top_value(lines, ["customer_id", "report_period"], "product_type", "category_orders")
    return months.join(top, ["customer_id", "report_period"], "left").select(
        "customer_id",
        "report_period",
        F.col("product_type").alias("top_product_category"),
        F.coalesce(F.col("category_orders"), F.lit(0)).cast("long").alias("category_orders"),
    )


def customer_top_craftsman(lines: DataFrame) -> DataFrame:
    """Each customer's most frequent maker over all months, ties to the smallest id."""
    top = top_value(lines, ["customer_id"], "craftsman_id", "craftsman_orders")
    return top.select(
        "customer_id", F.col("craftsman_id").alias("top_craftsman_id"), "craftsman_orders"
    )


def customer_report_rows(
    lines: DataFrame,
    d_customer: DataFrame,
    category_scope: str = "month",
    ties: str = "first",
) -> DataFrame:
    """Report rows without ``id``: one per customer and month (or per tied winner with
    ``ties='all'``).

    ``category_scope='customer'`` ranks categories over the customer's whole history with NULL
    as a category, and ``ties='all'`` keeps every tied category and maker as its own row: the
    report as first specified. The lines are written once, since each measure groups them anew.
    """
    if category_scope not in ("month", "customer") or ties not in ("first", "all"):
        raise ValueError("category_scope is 'month' or 'customer'; ties is 'first' or 'all'")
    lines = written_once(lines.select(*LINE_MEASURED), "order-lines")
    measures = monthly_measures(lines)
    if ties == "first" and category_scope == "month":
        cat = top_value(lines, ["customer_id", "report_period"], "product_type", "_n").drop("_n")
        out = measures.join(cat.withColumnRenamed("product_type", "top_product_category"), ["customer_id", "report_period"], "left")
    elif category_scope == "month":
        cat = tied_values(lines.where(F.col("product_type").isNotNull()), ["customer_id", "report_period"], "product_type")
        out = measures.join(cat.withColumnRenamed("product_type", "top_product_category"), ["customer_id", "report_period"], "left")
    elif ties == "first":
        cat = top_value(lines, ["customer_id"], "product_type", "_n", skip_null=False)
        out = measures.join(cat.select("customer_id", F.col("product_type").alias("top_product_category")), "customer_id", "left")
    else:
        cat = tied_values(lines, ["customer_id"], "product_type")
        out = measures.join(cat.withColumnRenamed("product_type", "top_product_category"), "customer_id", "left")

    if ties == "first":
        maker = customer_top_craftsman(lines).select("customer_id", "top_craftsman_id")
    else:
        maker = tied_values(lines, ["customer_id"], "craftsman_id").withColumnRenamed("craftsman_id", "top_craftsman_id")
    out = out.join(maker, "customer_id", "left")

    people = d_customer.select("customer_id", *CUSTOMER_ATTRS)
    out = out.join(people, "customer_id", "inner")
    return out.select(*[c for c in REPORT_COLUMNS if c != "id"])


def number_report(rows: DataFrame, start: int = 0) -> DataFrame:
    """Give report rows without an id the ids start+1, ... in (report_period, customer_id) order."""
    return assign_sequential_ids(rows, ["report_period", "customer_id"], "id", start).select(*REPORT_COLUMNS)


def customer_report(
    fact: DataFrame,
    d_product: DataFrame,
    d_customer: DataFrame,
    category_scope: str = "month",
    ties: str = "first",
) -> DataFrame:
    """The full report over a warehouse, numbered from 1.

    With every tied winner as a row there are many times more rows than orders, so these are
    numbered in any order, without a shuffle.
    """
    rows = customer_report_rows(order_lines(fact, d_product), d_customer, category_scope, ties)
    if ties == "all":
        return assign_sequential_ids(rows, [], "id").select(*REPORT_COLUMNS)
    return number_report(rows)


def empty_report(spark) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
