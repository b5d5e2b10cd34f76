"""Report jobs, each a function of (spark, source folder) returning its result table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import report_period
from starmart.operators import incremental, quality, report
from starmart.plans.publishing import describe_load_log, publish_reports
from starmart.plans.reporting import (
    REPORT_TABLE,
    current_report,
    nightly_run,
    refresh_customer_report as refresh,
    report_log,
)
from starmart.plans.schedule import FIRST_LOAD_TS, TWO_RUNS, fresh_store, full_load
from starmart.plans.store import TableStore
from starmart.plans.warehouse import Warehouse
from starmart.schemas import REPORT_SCHEMA
from starmart.sources.feeds import SourceTables


def _full_star(spark: SparkSession, folder: str) -> tuple[TableStore, Warehouse]:
    store = fresh_store(spark, "report")
    return store, full_load(spark, folder, store)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of a full load with value, category, month and days to completion."""
    _store, wh = _full_star(spark, folder)
    return report.order_lines(wh.f_order, wh.d_product)


def build_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """A full load, then the report built into an empty report table and published."""
    store, wh = _full_star(spark, folder)
    return refresh(store, wh, wh.run_id).report


def nightly_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled job over the two-run back-fill: load, refresh the report, append the log."""
    store = fresh_store(spark, "nightly")
    sources = SourceTables.read(spark, folder)
    outcome = None
    for run in TWO_RUNS:
        _wh, outcome = nightly_run(spark, sources, store, run)
    return outcome.report


def refresh_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report after run 1's build and run 2's incremental refresh."""
    return nightly_warehouse_run(spark, folder)


def advance_report_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The report's load log after three refreshes: run 1, run 2, and one with nothing new."""
    store = fresh_store(spark, "watermark")
    sources = SourceTables.read(spark, folder)
    wh = None
    for run in TWO_RUNS:
        wh, _ = nightly_run(spark, sources, store, run)
    refresh(store, wh, wh.run_id + "-again")
    return report_log(store).select("id", "load_dttm")


def _two_run_with_first_report(spark: SparkSession, folder: str):
    store = fresh_store(spark, "changes")
    sources = SourceTables.read(spark, folder)
    wh1, _ = nightly_run(spark, sources, store, TWO_RUNS[0])
    first_report, _log = current_report(store)
    from starmart.plans.warehouse import load_run

    wh2 = load_run(spark, sources, store, TWO_RUNS[1])
    return store, first_report, wh2


def changed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows after run 2 touched since run 1's load, directly or via a dimension."""
    store = fresh_store(spark, "changed")
    from starmart.plans.schedule import two_run_load

    wh = two_run_load(spark, folder, store)[-1]
    delta = incremental.changed_orders(wh.f_order, wh.d_craftsman, wh.d_product, wh.d_customer, FIRST_LOAD_TS)
    return delta.select("order_id", "customer_id", "report_period")


def new_vs_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with changed orders, split into those already in the report and new ones."""
    _store, first_report, wh = _two_run_with_first_report(spark, folder)
    delta = incremental.changed_orders(wh.f_order, wh.d_craftsman, wh.d_product, wh.d_customer, FIRST_LOAD_TS)
    periods = delta.select("customer_id", "report_period").distinct()
    known_keys = first_report.select("customer_id", "report_period", F.lit(True).alias("_in"))
    known_customers = first_report.select("customer_id").distinct().withColumn("known", F.lit(True))
    per = periods.join(known_keys, ["customer_id", "report_period"], "left")
    counted = per.groupBy("customer_id").agg(F.count_if(F.col("_in").isNull()).alias("new_periods"))
    return counted.join(known_customers, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("known"), F.lit(False)).alias("known"), F.col("new_periods").cast("long")
    )


def check_report_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the report's declared constraints; the report is published only when
    there are none, and the violation summary is written either way."""
    store, wh = _full_star(spark, folder)
    rows = report.customer_report(wh.f_order, wh.d_product, wh.d_customer)
    found = store.write(quality.violations(rows), "report_violations", wh.run_id)
    if found.isEmpty():
        store.write(quality.conform(rows), REPORT_TABLE, wh.run_id, REPORT_SCHEMA)
    return found


def conform_report_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The report with declared types, order and column descriptions, written and read back."""
    store, wh = _full_star(spark, folder)
    rows = quality.conform(report.customer_report(wh.f_order, wh.d_product, wh.d_customer))
    store.write(rows, REPORT_TABLE, wh.run_id)
    return store.spark.read.parquet(store.path(REPORT_TABLE, wh.run_id))


def customer_report_reference_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The report as first specified: categories over all months, every tied winner a row."""
    _store, wh = _full_star(spark, folder)
    return report.customer_report(wh.f_order, wh.d_product, wh.d_customer, category_scope="customer", ties="all")


def monthly_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    m = report.monthly_measures(order_lines(spark, folder))
    return m.select("customer_id", "report_period", "customer_money", "platform_money", "count_order", "avg_price_order")


def monthly_median_completion(spark: SparkSession, folder: str) -> DataFrame:
    m = report.monthly_measures(order_lines(spark, folder))
    return m.select("customer_id", "report_period", "completed_orders", "median_time_order_completed")


def monthly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = report.monthly_measures(order_lines(spark, folder))
    return m.select(
        "customer_id", "report_period", "count_order_created", "count_order_in_progress",
        "count_order_delivery", "count_order_done", "count_order_not_done",
    )


def monthly_top_category(spark: SparkSession, folder: str) -> DataFrame:
    return report.monthly_top_category(order_lines(spark, folder))


def customer_top_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    return report.customer_top_craftsman(order_lines(spark, folder))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: fact spend and order counts next to the sums of the published report; they must agree."""
    store, wh = _full_star(spark, folder)
    lines = report.order_lines(wh.f_order, wh.d_product)
    fact_side = lines.groupBy("report_period").agg(
        F.sum("product_price").cast("decimal(25,2)").alias("fact_money"), F.count(F.lit(1)).alias("fact_orders")
    )
    refresh(store, wh, wh.run_id)
    rep, _log = current_report(store)
    rep_side = rep.groupBy("report_period").agg(
        F.sum("customer_money").cast("decimal(25,2)").alias("report_money"),
        F.sum("count_order").cast("long").alias("report_orders"),
    )
    return fact_side.join(rep_side, "report_period", "left").select(
        "report_period", "fact_money", "report_money", "fact_orders", "report_orders"
    )


def export_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact written as one folder per creation month, read back from the folders."""
    store, wh = _full_star(spark, folder)
    out = wh.f_order.withColumn("order_month", report_period("order_created_date"))
    schema = out.schema
    # Range-partitioned on creation date so each task writes one or two month folders with
    # balanced files; partition values are read back as strings through the declared schema.
    out.repartitionByRange("order_created_date", "order_id").write.mode("overwrite").partitionBy("order_month").parquet(
        store.path("f_order_by_month", wh.run_id)
    )
    return spark.read.schema(schema).parquet(store.path("f_order_by_month", wh.run_id))


def publish_reports_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse once, publish all monthly reports from it, and total each: they must agree."""
    store, _wh = _full_star(spark, folder)
    tables = publish_reports(TableStore(spark, store.root))
    describe_load_log(store, store.root.rsplit("/", 1)[-1].replace("-", "_") + "_load_log")
    measures = {
        "customer_report": ("count_order", "customer_money"),
        "craftsman_report": ("count_order", "sales_money"),
        "category_report": ("orders", "revenue"),
        "platform_report": ("orders", "gross_money"),
    }
    totals = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            F.count_distinct("report_period").alias("periods"),
            F.coalesce(F.sum(orders), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum(money), F.lit(0)).cast("decimal(25,2)").alias("money"),
        )
        for name, (orders, money) in measures.items()
    ]
    return reduce(DataFrame.unionByName, totals)
