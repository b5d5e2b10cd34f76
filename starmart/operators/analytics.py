"""Marketplace analytics over order lines (fact rows with their product's value and category).

Each job reduces with grouping aggregates first and only then ranks or windows over the
reduced rows: per-month top-10s rank (month, maker) totals, rolling sums window over one row
per (customer, order day), and category pairs are expanded per distinct category set rather
than per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.operators.report import fee, monthly_measures, top_value

MONEY = "decimal(25,2)"


def _month_index(period_col: str) -> F.Column:
    """Months since year 0 for a ``yyyy-MM`` period."""
    return F.substring(F.col(period_col), 1, 4).cast("int") * 12 + F.substring(F.col(period_col), 6, 2).cast("int")


def customer_lifetime_summary(lines: DataFrame) -> DataFrame:
    per_month = lines.groupBy("customer_id", "report_period").agg(
        F.min("order_created_date").alias("first"),
        F.max("order_created_date").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("product_price").alias("money"),
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.sum("n").alias("orders"),
        F.sum("money").cast(MONEY).alias("lifetime_money"),
        F.count(F.lit(1)).alias("active_months"),
    )
    top = top_value(lines, ["customer_id"], "product_type", "_n").select(
        "customer_id", F.col("product_type").alias("top_product_category")
    )
    gaps = F.when(
        F.col("orders") > 1,
        F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("orders") - 1),
    )
    return per_customer.join(top, "customer_id", "left").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.col("orders").cast("long").alias("orders"),
        "lifetime_money",
        "active_months",
        "top_product_category",
        gaps.alias("avg_days_between_orders"),
    )


def first_order_cohort_retention(lines: DataFrame) -> DataFrame:
    active = lines.select("customer_id", "report_period").distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    offsets = active.join(cohorts, "customer_id").select(
        "cohort", (_month_index("report_period") - _month_index("cohort")).cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def open_order_backlog(lines: DataFrame, as_of: dt.date) -> DataFrame:
    open_rows = lines.where(F.col("order_status").isNull() | (F.col("order_status") != "done"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("order_created_date"))
    bucket = (
        F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    )
    return open_rows.groupBy("order_status", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast(MONEY).alias("money"),
        F.min("order_created_date").alias("oldest_created_date"),
    )


def completion_time_by_category(lines: DataFrame) -> DataFrame:
    done = lines.where(F.col("days").isNotNull())
    agg = done.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.avg(F.col("days").cast("double")).alias("mean_days"),
        F.percentile(F.col("days"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    return agg.select(
        "product_type",
        "completed_orders",
        "mean_days",
        F.col("_p")[0].alias("median_days"),
        F.col("_p")[1].alias("p90_days"),
    )


def craftsman_monthly_report(lines: DataFrame) -> DataFrame:
    m = monthly_measures(lines, key="craftsman_id")
    customers = (
        lines.select("craftsman_id", "report_period", "customer_id")
        .distinct()
        .groupBy("craftsman_id", "report_period")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return m.join(customers, ["craftsman_id", "report_period"]).select(
        "craftsman_id",
        "report_period",
        F.col("customer_money").alias("sales_money"),
        "platform_money",
        "count_order",
        "avg_price_order",
        "median_time_order_completed",
        "count_order_not_done",
        "customers",
    )


def category_monthly_revenue(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("product_type", "report_period").agg(
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("craftsman_id").alias("craftsmen"),
    )
    # One row per category in the month: a small window partition.
    month_total = F.sum("revenue").over(Window.partitionBy("report_period"))
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    return agg.select("product_type", "report_period", "revenue", "orders", "customers", "craftsmen",
                      share.alias("share"))


def platform_monthly_revenue(lines: DataFrame) -> DataFrame:
    per_customer = lines.groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("money"), F.count(F.lit(1)).alias("n")
    )
    first = per_customer.groupBy("customer_id").agg(F.min("report_period").alias("report_period"))
    new = first.groupBy("report_period").agg(F.count(F.lit(1)).alias("new_customers"))
    month = per_customer.groupBy("report_period").agg(
        F.sum("money").cast(MONEY).alias("gross_money"),
        F.sum(fee("money")).cast(MONEY).alias("platform_money"),
        F.sum("n").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("active_customers"),
    )
    return month.join(new, "report_period", "left").select(
        "report_period", "gross_money", "platform_money", "orders", "active_customers",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
    )


def top_per_month(totals: DataFrame, id_col: str, money_col: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows per month by money descending, id ascending.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per month in every map task
    before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy("report_period").orderBy(F.col(money_col).desc(), F.col(id_col).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "report_period", F.col("rank").cast("int").alias("rank"), id_col, money_col, "count_order"
    )


def top_craftsmen_by_month(lines: DataFrame, k: int = 10) -> DataFrame:
    totals = lines.groupBy("report_period", "craftsman_id").agg(
        F.sum("product_price").cast(MONEY).alias("sales_money"), F.count(F.lit(1)).alias("count_order")
    )
    return top_per_month(totals, "craftsman_id", "sales_money", k)


def top_customers_by_month(lines: DataFrame, k: int = 10) -> DataFrame:
    totals = lines.groupBy("report_period", "customer_id").agg(
        F.sum("product_price").cast("decimal(15,2)").alias("customer_money"),
        F.count(F.lit(1)).alias("count_order"),
    )
    return top_per_month(totals, "customer_id", "customer_money", k)


def repeat_customer_rate_by_craftsman(lines: DataFrame) -> DataFrame:
    pairs = lines.groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
    ).select(
        "craftsman_id", "customers", "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_rate"),
    )


def customer_craftsman_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    pairs = lines.groupBy("customer_id", "craftsman_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").cast(MONEY).alias("money")
    )
    totals = pairs.groupBy("customer_id").agg(F.sum("orders").alias("_all"))
    return pairs.where(F.col("orders") >= min_orders).join(totals, "customer_id").select(
        "customer_id", "craftsman_id", "orders", "money",
        (F.col("orders") / F.col("_all")).cast("double").alias("share"),
    )


def category_cross_purchase(lines: DataFrame) -> DataFrame:
    """Category pairs bought by the same customers.

    Customers are first grouped by their set of categories (far fewer distinct sets than
    customers, and each set is bounded by the category domain); pairs are expanded once per
    distinct set and weighted by its number of customers.
    """
    cats = lines.where(F.col("product_type").isNotNull()).select("customer_id", "product_type").distinct()
    sets = cats.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_type")).alias("cats"))
    signatures = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    pairs = signatures.select(
        "n",
        F.explode(
            F.expr(
                "flatten(transform(cats, (a, i) -> transform(slice(cats, i + 2, size(cats)), "
                "b -> named_struct('a', a, 'b', b))))"
            )
        ).alias("p"),
    )
    everyone = lines.select("customer_id").distinct().count()
    counted = pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("n").cast("long").alias("customers")
    )
    return counted.select(
        "category_a", "category_b", "customers",
        (F.col("customers") / F.lit(max(everyone, 1))).cast("double").alias("support"),
    )


def rolling_customer_spend(lines: DataFrame, days: int = 90) -> DataFrame:
    per_day = lines.groupBy("customer_id", F.col("order_created_date").alias("order_date")).agg(
        F.sum("product_price").alias("money"), F.count(F.lit(1)).alias("n")
    )
    # One row per customer and order day; the span of days is bounded, so partitions stay small.
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)
    return per_day.select(
        "customer_id",
        "order_date",
        F.sum("money").over(w).cast(MONEY).alias("spend_90d"),
        F.sum("n").over(w).cast("long").alias("orders_90d"),
    )


def customer_rfm_segments(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and spend scores (1 to 5, by quintile cut points) and a segment.

    Cut points come from one global ``percentile_approx`` aggregate (a few numbers), so scoring
    stays a per-row expression instead of a window over all customers.
    """
    per = lines.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_created_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("product_price").cast(MONEY).alias("monetary"),
    )
    qs = F.array(*[F.lit(q) for q in (0.2, 0.4, 0.6, 0.8)])
    cuts = per.agg(
        F.percentile_approx("recency_days", qs, 10000).alias("r"),
        F.percentile_approx("frequency", qs, 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), qs, 10000).alias("m"),
    ).first()
    cuts = {k: (cuts[k] or [0, 0, 0, 0]) if cuts else [0, 0, 0, 0] for k in ("r", "f", "m")}

    def score(value: F.Column, cut: str, higher_is_better: bool) -> F.Column:
        above = sum(F.when(value > F.lit(cuts[cut][i]), 1).otherwise(0) for i in range(4))
        return (above + 1) if higher_is_better else (5 - above)

    scored = per.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score(F.col("recency_days"), "r", False).alias("r_score"),
        score(F.col("frequency"), "f", True).alias("f_score"),
        score(F.col("monetary").cast("double"), "m", True).alias("m_score"),
    )
    segment = (
        F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4), "champions")
        .when((F.col("r_score") >= 3) & (F.col("f_score") >= 3), "loyal")
        .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), "new")
        .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), "at_risk")
        .otherwise("hibernating")
    )
    return scored.withColumn("segment", segment)
