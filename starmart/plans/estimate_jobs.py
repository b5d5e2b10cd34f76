"""Approximate, sampled, graph and anomaly jobs, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import anomalies, estimates, graphs
from starmart.operators.staging import stage_orders
from starmart.plans.context import ensure_checkpoint_dir
from starmart.plans.report_jobs import order_lines
from starmart.sources.feeds import SourceTables


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_orders(SourceTables.read(spark, folder))


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers_per_month(_staged(spark, folder))


def approx_distinct_products_per_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_products_per_craftsman(order_lines(spark, folder))


def approx_median_completion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_median_completion_by_category(order_lines(spark, folder))


def approx_top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.top_customers_by_rows(_staged(spark, folder))


def sampled_monthly_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sampled_monthly_revenue(order_lines(spark, folder))


def customer_craftsman_components(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return graphs.customer_craftsman_components(order_lines(spark, folder))


def craftsman_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return graphs.craftsman_pagerank(order_lines(spark, folder))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return graphs.customer_identity_resolution(_staged(spark, folder))


def price_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.price_anomaly_flags(order_lines(spark, folder))
