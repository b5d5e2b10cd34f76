"""The standard load schedule of the scheduled jobs.

The warehouse is back-filled in two runs: the first loads order rows that arrived before the
back-fill cutoff, the second loads everything. A single full load uses the second run's time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart.plans.context import new_work_dir
from starmart.plans.store import TableStore
from starmart.plans.warehouse import LoadRun, Warehouse, load_run
from starmart.sources.feeds import SourceTables

# Back-fill cutoff on arrival time, and the load times of the two runs.
BACKFILL_CUTOFF = dt.datetime(2024, 7, 1)
FIRST_LOAD_TS = dt.datetime(2025, 1, 1)
SECOND_LOAD_TS = dt.datetime(2025, 2, 1)

FIRST_RUN = LoadRun(FIRST_LOAD_TS, BACKFILL_CUTOFF)
SECOND_RUN = LoadRun(SECOND_LOAD_TS, None)
TWO_RUNS = [FIRST_RUN, SECOND_RUN]
FULL_LOAD = LoadRun(SECOND_LOAD_TS, None)

# Reference date for ageing open orders: the last day of the data's order span.
SPAN_END = dt.date(2024, 12, 31)
# First day of the quarter that is planned from the orders before it.
FORECAST_START = dt.date(2024, 10, 1)


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def full_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> Warehouse:
    """One load of every source row into empty tables."""
    store = store or fresh_store(spark, "full-load")
    return load_run(spark, SourceTables.read(spark, folder), store, FULL_LOAD)


def two_run_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> list[Warehouse]:
    store = store or fresh_store(spark, "two-run-load")
    sources = SourceTables.read(spark, folder)
    return [load_run(spark, sources, store, run) for run in TWO_RUNS]
