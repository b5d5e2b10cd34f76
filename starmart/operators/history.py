"""Attribute histories derived from staged orders: product price versions and type 2
customer address history, with an as-of lookup.

Address history is a gaps-and-islands problem over each customer's rows in order. A window
over a whole customer would put the wholesale buyer's rows in one task, so the rows are cut
into (customer, order day) blocks: changes inside a day come from a window over that day, and
whether a day starts with a change comes from a window over one summary row per day (days
are bounded by the data's time span, which does not grow with volume).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.functions.columns import all_not_null


def product_price_history(staged: DataFrame) -> DataFrame:
    """Price versions of each maker's product line with validity dates from its orders."""
    line = ["craftsman_name", "craftsman_email", "product_name", "product_description"]
    rows = staged.where(all_not_null([*line, "product_price"]))
    prices = rows.groupBy(*line, "product_price").agg(
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
    )
    w = Window.partitionBy(*line).orderBy("first_order_date", "product_price")
    return prices.select(
        *line,
        "product_price",
        F.row_number().over(w).cast("int").alias("version"),
        "first_order_date",
        "last_order_date",
        F.lead("first_order_date").over(w).alias("valid_to"),
        "orders",
    )


def customer_address_history(staged: DataFrame) -> DataFrame:
    """One version per unbroken run of a customer's orders showing the same address."""
    person = ["customer_name", "customer_email"]
    rows = staged.where(all_not_null([*person, "customer_address"])).select(
        *person,
        F.col("order_created_date").alias("d"),
        F.struct(
            F.col("ingested_at").alias("t"),
            F.col("order_id").alias("o"),
            F.col("customer_address").alias("a"),
        ).alias("r"),
    )
    # Changes inside one (customer, day) block.
    in_day = Window.partitionBy(*person, "d").orderBy("r")
    inner = rows.select(*person, "d", "r", F.lag("r.a").over(in_day).alias("prev"))
    inner_starts = inner.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("r.a"))).select(*person, "d", "r")

    # Does a day begin with a change? Compare its first address with the previous day's last.
    days = rows.groupBy(*person, "d").agg(F.min("r").alias("first"), F.max("r").alias("last"))
    by_day = Window.partitionBy(*person).orderBy("d")
    days = days.select(*person, "d", "first", F.lag("last.a").over(by_day).alias("prev_last"))
    day_starts = days.where(F.col("prev_last").isNull() | (F.col("prev_last") != F.col("first.a"))).select(
        *person, "d", F.col("first").alias("r")
    )

    starts = inner_starts.unionByName(day_starts)
    w = Window.partitionBy(*person).orderBy("d", "r")
    return starts.select(
        *person,
        F.row_number().over(w).cast("int").alias("version"),
        F.col("r.a").alias("customer_address"),
        F.col("d").alias("valid_from"),
        F.lead("d").over(w).alias("valid_to"),
        F.lead("d").over(w).isNull().alias("is_current"),
    )


def address_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's address valid on ``as_of``; the highest version if several started
    that day. Customers whose first version starts later are absent."""
    d = F.lit(as_of).cast("date")
    valid = history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
    best = valid.groupBy("customer_name", "customer_email").agg(
        F.max(F.struct("version", "customer_address")).alias("b")
    )
    return best.select(
        "customer_name", "customer_email", F.col("b.customer_address").alias("customer_address"),
        F.col("b.version").alias("version"),
    )
