"""Approximate and sampled aggregates for questions whose exact answer costs a full shuffle.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task folds its rows into
a fixed-size sketch per group and only sketches cross the network, however many distinct
values a group holds. Small groups stay in the sketch's exact coupon mode, so counts below a
few hundred come back exact. Quantiles use ``percentile_approx``, whose summaries also merge
map-side. Heavy hitters are found with map-side-combined counts, which move one row per
distinct key and task rather than one per order row, even when one key holds a third of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import report_period

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: F.Column) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_customers_per_month(staged: DataFrame) -> DataFrame:
    """Estimated distinct customers (name, email; both present) per creation month."""
    rows = staged.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull())
    # The sketch hashes one value; a length-prefixed concatenation keeps (name, email) pairs apart.
    who = F.concat(F.length("customer_name").cast("string"), F.lit(":"), F.col("customer_name"), F.col("customer_email"))
    return rows.groupBy(report_period("order_created_date").alias("report_period")).agg(
        approx_distinct(who).alias("customers")
    )


def approx_distinct_products_per_craftsman(lines: DataFrame) -> DataFrame:
    """Estimated distinct products sold per maker."""
    return lines.groupBy("craftsman_id").agg(approx_distinct(F.col("product_id")).alias("products"))


def approx_median_completion_by_category(lines: DataFrame) -> DataFrame:
    """Completed orders and an approximate median of days to completion per category."""
    done = lines.where(F.col("order_completion_date").isNotNull())
    return done.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).cast("int").alias("approx_median_days"),
    )


def top_customers_by_rows(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers (name, email; NULL a value like any other) holding at least ``share`` of all
    staged rows, with their row counts.

    Counting is combined map-side, so the shuffle carries one partial count per customer and
    task. The reported counts are exact, which is within any error bound an estimate allows.
    """
    counts = staged.groupBy("customer_name", "customer_email").agg(F.count(F.lit(1)).alias("est_rows"))
    total = staged.count()
    return counts.where(F.col("est_rows") >= F.lit(total * share))


def sampled_monthly_revenue(lines: DataFrame, fraction: float = 0.1, seed: int = 42, z: float = 1.96) -> DataFrame:
    """Revenue per category and month estimated from a sample within every group.

    Rows are counted per group first. A row is sampled if its hash falls below ``fraction``, or if it is one of
    its group's two smallest, so no group is missed. The estimate is the group's row count times the
    sampled mean, with a confidence interval of ``z`` standard errors in large samples and more in small
    ones, whose spread is less certain.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    group = ["product_type", "report_period"]
    value = F.coalesce(F.col("product_price").cast("double"), F.lit(0.0))
    place = F.pmod(F.xxhash64(F.lit(seed), *lines.columns), F.lit(1_000_000_000)) / 1e9
    rows = lines.select(*group, value.alias("value"), place.alias("place"))
    low = F.struct("place", "value")
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("place") < fraction).alias("_n"),
        F.avg(F.when(F.col("place") < fraction, F.col("value"))).alias("_mean"),
        F.stddev_samp(F.when(F.col("place") < fraction, F.col("value"))).alias("_sd"),
        F.min(low).alias("_first"),
        F.min_by("value", F.when(F.col("place") >= fraction, F.col("place"))).alias("_next"),
    )
    # Fewer than two sampled rows tell no spread: the next rows in hash order join them.
    few, pair = F.col("_n") < 2, F.array("_first.value", F.coalesce("_next", "_first.value"))
    n = F.greatest("_n", F.least("_rows", F.lit(2)))
    mean = F.when(few, (pair[0] + pair[1]) / 2).otherwise(F.col("_mean"))
    spread = F.when(few, F.greatest(F.abs(pair[0] - pair[1]) / 2**0.5, mean / 2)).otherwise(F.col("_sd"))
    agg = agg.withColumn("sampled_rows", n)
    est = F.col("_rows") * mean
    se = F.col("_rows") * spread * F.sqrt((1 - n / F.col("_rows")) / n)
    # The first two terms of Student's quantile for n - 1 degrees of freedom, as a series around the normal one.
    reach = z * (1 + (z * z + 1) / (4 * F.greatest(n - 1, F.lit(1)))) * se
    return agg.select(
        "product_type",
        "report_period",
        "sampled_rows",
        F.lit(fraction).alias("sample_fraction"),
        est.alias("estimated_revenue"),
        se.alias("standard_error"),
        (est - reach).alias("ci_low"),
        (est + reach).alias("ci_high"),
    )

