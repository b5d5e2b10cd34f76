"""Price anomaly flags for order rows.

A row's price is compared with the robust centre and spread of its (category, maker) group:
the median and the median absolute deviation (MAD), both from mergeable approximate quantile
summaries so a maker with a third of all rows is still aggregated map-side. The modified
z-score 0.6745 * (price - median) / MAD marks outliers beyond ``threshold``. Groups too small
to judge fall back to the category's statistics. Missing and zero prices are flagged as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
#: Rows' worth of weight that the category's statistics have in each maker's.
CATEGORY_WEIGHT = 5.0
#: Least spread, as a share of the category's, so that makers with one price do not flag every other.
LEAST_SPREAD = 0.5
Z_THRESHOLD = 3.5


def _robust_stats(lines: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    price = F.col("product_price").cast("double")
    valid = lines.where(F.col("product_price") > 0)
    med = valid.groupBy(*keys).agg(
        F.percentile_approx(price, 0.5, ACCURACY).alias(f"{prefix}_median"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    )
    mad = (
        valid.join(med, keys)
        .groupBy(*keys)
        .agg(F.percentile_approx(F.abs(price - F.col(f"{prefix}_median")), 0.5, ACCURACY).alias(f"{prefix}_mad"))
    )
    return med.join(mad, keys)


def price_anomaly_flags(lines: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Every order row with its group's median price, a robust z-score and an anomaly flag."""
    keyed = lines.withColumn("category", F.coalesce(F.lower(F.trim("product_type")), F.lit("")))
    by_maker = _robust_stats(keyed, ["category", "craftsman_id"], "maker")
    by_category = _robust_stats(keyed, ["category"], "category")
    joined = keyed.join(by_maker, ["category", "craftsman_id"], "left").join(by_category, ["category"], "left")
    rows = F.coalesce(F.col("maker_rows"), F.lit(0))
    share = rows / (rows + CATEGORY_WEIGHT)

    def blended(name: str) -> Column:
        own = F.coalesce(f"maker_{name}", f"category_{name}")
        return share * own + (1 - share) * F.col(f"category_{name}")

    median = blended("median")
    mad = F.greatest(blended("mad"), LEAST_SPREAD * F.col("category_mad"))
    price = F.col("product_price").cast("double")
    z = F.when(mad > 0, F.lit(0.6745) * (price - median) / mad)
    reason = (
        F.when(F.col("product_price").isNull(), F.lit("missing_price"))
        .when(F.col("product_price") == 0, F.lit("zero_price"))
        .when(F.abs(z) > threshold, F.when(z > 0, F.lit("high_price")).otherwise(F.lit("low_price")))
    )
    return joined.select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        "product_type",
        "order_created_date",
        "product_price",
        F.when(share >= 0.5, F.lit("maker")).otherwise(F.lit("category")).alias("baseline"),
        median.alias("baseline_median"),
        mad.alias("baseline_mad"),
        z.alias("robust_z"),
        reason.isNotNull().alias("is_anomaly"),
        reason.alias("reason"),
    )
