"""Publish the monthly report tables from a warehouse that an earlier run loaded.

Only the warehouse's own tables are read, never a feed. The four tables of one version lie in folders
of the same run; the load log names that run in its last row, which is appended after all tables are
written. Readers follow the log, so they see all four tables of a version or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import analytics
from starmart.operators.incremental import read_watermark, warehouse_high_water
from starmart.operators.report import order_lines
from starmart.plans.reporting import REPORT_LOG, REPORT_TABLE, refresh_customer_report, report_log
from starmart.plans.store import TableStore
from starmart.plans.warehouse import open_warehouse
from starmart.schemas import LOAD_LOG_SCHEMA

#: The tables beside the customer report, computed from the fact's order lines.
MONTHLY_REPORTS = {
    "craftsman_report": analytics.craftsman_monthly_report,
    "category_report": analytics.category_monthly_revenue,
    "platform_report": analytics.platform_monthly_revenue,
}
LOAD_LOG_DESCRIPTION = "One row per published version of the reports, with the latest load time that it covers"


def published_reports(store: TableStore) -> dict[str, DataFrame]:
    """The tables of the last published version by name; none before the first."""
    last = report_log(store).agg(F.max_by("run_id", "id")).first()[0]
    if last is None:
        return {}
    return {name: store.spark.read.parquet(store.path(name, last)) for name in [REPORT_TABLE, *MONTHLY_REPORTS]}


def publish_reports(store: TableStore) -> dict[str, DataFrame]:
    """Publish reports on the last committed load; without a change since the last version, that one stays."""
    run_id = store.latest_run()
    if run_id is None:
        raise ValueError("no load has been committed to this warehouse")
    warehouse = open_warehouse(store, run_id)
    high = warehouse_high_water(warehouse.f_order, list(warehouse.dims.values()))
    if high is not None and high > read_watermark(report_log(store)):
        lines = order_lines(warehouse.f_order, warehouse.d_product)
        for name, report in MONTHLY_REPORTS.items():
            store.write(report(lines), name, run_id)
        refresh_customer_report(store, warehouse, run_id)
    return published_reports(store)


def describe_load_log(store: TableStore, name: str) -> None:
    """Enter the load log in the session's catalog as table ``name``, with its description."""
    if not store.spark.catalog.tableExists(name):
        path = f"{store.root}/{REPORT_LOG}"
        store.spark.catalog.createTable(name, path, "parquet", LOAD_LOG_SCHEMA, LOAD_LOG_DESCRIPTION)
