"""Feed quality and history jobs, each a function of (spark, source folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import history, profiling
from starmart.operators.staging import stage_orders
from starmart.plans.schedule import fresh_store
from starmart.schemas import SOURCE_TABLE_NAMES, STAGED_SCHEMA, STAGED_WITH_INGEST
from starmart.sources.feeds import SourceTables

# The date of the customer address snapshot job.
ADDRESS_AS_OF = dt.date(2023, 6, 30)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders written once and read back, for jobs that scan them several times."""
    store = fresh_store(spark, "staged")
    staged = stage_orders(SourceTables.read(spark, folder)).select(*STAGED_WITH_INGEST)
    return store.write(staged, "staged_orders", "full", STAGED_SCHEMA)


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.read(spark, folder)
    return _union([profiling.latest_order_state(df, name) for name, df in src.order_tables().items()])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.read(spark, folder)
    return _union([profiling.exact_duplicates(src.table(n), n) for n in SOURCE_TABLE_NAMES])


def cross_feed_order_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cross_feed_overlap(SourceTables.read(spark, folder))


def orphan_feed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.orphan_orders(SourceTables.read(spark, folder))


def conflicting_dimension_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_attributes(staged_orders(spark, folder))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.read(spark, folder)
    return _union([profiling.column_profile(src.table(n), n) for n in SOURCE_TABLE_NAMES])


def status_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.read(spark, folder)
    return _union([profiling.status_audit(df, n) for n, df in src.order_tables().items()])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.read(spark, folder)
    return _union([profiling.late_arrivals(df, n) for n, df in src.order_tables().items()])


def email_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.email_spelling_variants(staged_orders(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(stage_orders(SourceTables.read(spark, folder)))


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_address_history(staged_orders(spark, folder))


def customer_address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.address_as_of(customer_address_history(spark, folder), ADDRESS_AS_OF)
