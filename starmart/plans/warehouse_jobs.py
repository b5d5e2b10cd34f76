"""Warehouse jobs, each a function of (spark, source folder) returning its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.staging import stage_orders as _stage
from starmart.plans.schedule import BACKFILL_CUTOFF, fresh_store, full_load, two_run_load
from starmart.schemas import STAGED_COLUMNS, STAGED_SCHEMA, STAGED_WITH_INGEST
from starmart.sources import feeds
from starmart.sources.feeds import SourceTables


def flatten_wide_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Source 1's wide export as 19-column order rows, repeats kept."""
    return feeds.flatten_wide_feed(SourceTables.read(spark, folder))


def flatten_catalogue_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Source 2: orders with customers joined to the maker-product catalogue."""
    return feeds.flatten_catalogue_feed(SourceTables.read(spark, folder))


def flatten_normalised_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Source 3: orders with products joined to their maker and customer tables."""
    return feeds.flatten_normalised_feed(SourceTables.read(spark, folder))


def flatten_external_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Source 4: orders with maker and product joined to the external customer table."""
    return feeds.flatten_external_feed(SourceTables.read(spark, folder))


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The four feeds brought to one shape, each distinct row once; written for later steps."""
    store = fresh_store(spark, "stage")
    staged = _stage(SourceTables.read(spark, folder)).select(*STAGED_WITH_INGEST)
    return store.write(staged, "staged_orders", "full", STAGED_SCHEMA)


def upsert_craftsman_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The maker dimension after the two-run back-fill."""
    return two_run_load(spark, folder)[-1].d_craftsman


def upsert_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after the two-run back-fill."""
    return two_run_load(spark, folder)[-1].d_product


def upsert_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after the two-run back-fill."""
    return two_run_load(spark, folder)[-1].d_customer


def upsert_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact after the two-run back-fill."""
    return two_run_load(spark, folder)[-1].f_order


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders of a full load with the surrogate ids of their three dimensions."""
    from starmart.operators.facts import resolve_keys

    wh = full_load(spark, folder)
    return resolve_keys(wh.staged, wh.dims)


def fact_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders of a full load that cannot become facts, with the failing key."""
    return full_load(spark, folder).rejects


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and latest load times of the tables after the two-run back-fill."""
    wh = two_run_load(spark, folder)[-1]
    parts = []
    for name, df in [
        ("d_craftsman", wh.d_craftsman),
        ("d_product", wh.d_product),
        ("d_customer", wh.d_customer),
        ("f_order", wh.f_order),
    ]:
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.max("load_dttm").alias("max_load_dttm")))
    parts.append(wh.rejects.agg(F.lit("rejects").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                F.lit(None).cast("timestamp_ntz").alias("max_load_dttm")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_source_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows of the second ingest that the first did not produce.

    Each feed remembers how far it has read (its read mark, stored after the run); the second
    run reads only order rows at or after the mark, so no row is read twice or skipped.
    """
    from starmart.plans.ingest import incremental_ingest

    store = fresh_store(spark, "ingest")
    sources = SourceTables.read(spark, folder)
    incremental_ingest(store, sources, "run1", until=BACKFILL_CUTOFF)
    first = store.read("staged_increment", "run1", STAGED_SCHEMA)
    second = incremental_ingest(store, sources, "run2", until=None)
    cond = [second[c].eqNullSafe(first[c]) for c in STAGED_COLUMNS]
    return second.join(first, cond, "left_anti")

