"""Forecasts of orders per product category.

Each category's orders per day follow a line through its past months, in which a month counts half as
much as one a year later. Categories with few orders lean on the slope of the whole marketplace. Lines
are fitted from weighted sums, so months without orders need no rows of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months after which a month's weight in the line has halved.
HALF_LIFE = 12
#: Orders at which a category's own slope and the marketplace's count the same.
SLOPE_ORDERS = 300


def _weight(month: Column) -> Column:
    """The weight of a month given as a negative number of months before the forecast."""
    return F.pow(F.lit(2.0), month / HALF_LIFE)


def _total(months: Column, value) -> Column:
    return F.aggregate(F.transform(months, value), F.lit(0.0), lambda total, x: total + x)


def category_order_forecast(lines: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Expected orders per category in each of ``months`` months from ``start``, the first day of a month.

    Only orders created before ``start`` are used. Categories are trimmed and lower-cased; orders without
    one are left out. A category seen in a single month is expected to go on at that month's rate.
    """
    first = F.lit(start)
    created = F.trunc("order_created_date", "month")
    counts = (
        lines.where((F.col("order_created_date") < first) & F.col("product_type").isNotNull())
        .groupBy(F.lower(F.trim("product_type", F.lit(" \t\n\r\f\v"))).alias("category"), created.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("t", F.months_between("month", first).cast("int"))
    )
    rate = F.col("orders") / F.dayofmonth(F.last_day("month")) * _weight(F.col("t"))
    sums = counts.groupBy("category").agg(
        F.sum("orders").alias("orders"), F.sum(rate).alias("level"), F.sum(rate * F.col("t")).alias("moment"), F.min("t").alias("since")
    )
    market = sums.agg(F.struct((F.sum("moment") / F.sum("level")).alias("moment"), F.min("since").alias("since"))).scalar()

    past = F.sequence(F.col("market.since"), F.lit(-1))
    weight, mean = F.col("weight"), F.col("mean")
    fitted = (
        sums.withColumn("market", market)
        .withColumn("weight", _total(past, _weight))
        .withColumn("mean", _total(past, lambda t: _weight(t) * t) / weight)
        .withColumn("spread", _total(past, lambda t: _weight(t) * (t - mean) * (t - mean)))
    )
    own = F.col("orders") / (F.col("orders") + SLOPE_ORDERS)
    moment = own * F.col("moment") + (1 - own) * F.col("level") * F.col("market.moment")
    slope = F.when(F.col("market.since") < -1, (moment - F.col("level") * mean) / F.col("spread")).otherwise(0.0)
    ahead = fitted.select("category", (F.col("level") / weight).alias("rate"), slope.alias("slope"), "mean", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("t"))
    month = F.add_months(first, F.col("t"))
    orders = (F.col("rate") + F.col("slope") * (F.col("t") - mean)) * F.dayofmonth(F.last_day(month))
    return ahead.select("category", F.date_format(month, "yyyy-MM").alias("report_period"), F.greatest(orders, F.lit(0.0)).alias("predicted_orders"))
