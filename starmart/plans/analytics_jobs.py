"""Analytics jobs over a full warehouse load, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import analytics, forecasts
from starmart.plans.report_jobs import order_lines
from starmart.plans.schedule import FORECAST_START, SPAN_END


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_lifetime_summary(order_lines(spark, folder))


def first_order_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_order_cohort_retention(order_lines(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.open_order_backlog(order_lines(spark, folder), SPAN_END)


def completion_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.completion_time_by_category(order_lines(spark, folder))


def craftsman_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.craftsman_monthly_report(order_lines(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_monthly_revenue(order_lines(spark, folder))


def platform_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.platform_monthly_revenue(order_lines(spark, folder))


def top_craftsmen_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_craftsmen_by_month(order_lines(spark, folder))


def top_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers_by_month(order_lines(spark, folder))


def repeat_customer_rate_by_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_customer_rate_by_craftsman(order_lines(spark, folder))


def customer_craftsman_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_craftsman_affinity(order_lines(spark, folder))


def category_cross_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_cross_purchase(order_lines(spark, folder))


def rolling_90_day_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_customer_spend(order_lines(spark, folder), 90)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm_segments(order_lines(spark, folder), SPAN_END)


def category_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.category_order_forecast(order_lines(spark, folder), FORECAST_START)
