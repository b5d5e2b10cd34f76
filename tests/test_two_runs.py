"""Jobs over the two-run back-fill against the same loads done as deliveries, which share no merge code."""

from __future__ import annotations

import pytest

from starmart.plans import report_jobs, warehouse_jobs
from starmart.plans.schedule import TWO_RUNS

JOBS = {
    "d_craftsman": warehouse_jobs.upsert_craftsman_dimension,
    "d_product": warehouse_jobs.upsert_product_dimension,
    "d_customer": warehouse_jobs.upsert_customer_dimension,
    "f_order": warehouse_jobs.upsert_order_fact,
}


def test_load_log_advances_once_per_load(spark, data_root):
    log = report_jobs.advance_report_watermark(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, log)) == [(i, run.load_ts) for i, run in enumerate(TWO_RUNS, 1)]
