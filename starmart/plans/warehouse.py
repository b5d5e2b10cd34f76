"""The warehouse load job: stage the feeds, upsert three dimensions, resolve keys, upsert facts.

Every table is written to the run's own folder before the next step reads it, so dimensions
are written before facts resolve against them and each step reads a short, materialised lineage.
The run is committed to the store's log last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.operators.dimensions import DIMENSIONS, empty_dimension, upsert_dimension
from starmart.operators.facts import empty_fact, key_rejects, resolve_keys, upsert_fact
from starmart.operators.staging import stage_orders
from starmart.plans.store import TableStore, run_id_for
from starmart.schemas import F_ORDER_SCHEMA, STAGED_SCHEMA, STAGED_WITH_INGEST
from starmart.sources.feeds import SourceTables

REJECTS_SCHEMA = T.StructType(list(STAGED_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


@dataclass(frozen=True)
class LoadRun:
    """One scheduled load: its load time, and the arrival cutoff of the order rows it reads
    (``None`` reads everything sent so far)."""

    load_ts: dt.datetime
    cutoff: dt.datetime | None = None

    @property
    def run_id(self) -> str:
        return run_id_for(self.load_ts)


@dataclass(frozen=True)
class Warehouse:
    """The tables one committed run left behind."""

    run_id: str
    staged: DataFrame
    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame
    rejects: DataFrame

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {
            "d_craftsman": self.d_craftsman,
            "d_product": self.d_product,
            "d_customer": self.d_customer,
        }


def open_warehouse(store: TableStore, run_id: str) -> Warehouse:
    dims = {spec.name: store.read(spec.name, run_id, spec.schema) for spec in DIMENSIONS}
    return Warehouse(
        run_id=run_id,
        staged=store.read("staged_orders", run_id, STAGED_SCHEMA),
        f_order=store.read("f_order", run_id, F_ORDER_SCHEMA),
        rejects=store.read("rejects", run_id, REJECTS_SCHEMA),
        **dims,
    )


def load_run(
    spark: SparkSession,
    sources: SourceTables,
    store: TableStore,
    run: LoadRun,
    touch: str = "changed",
) -> Warehouse:
    """Execute one load into ``store``. Re-running the same ``run`` gives the same tables."""
    run_id = run.run_id
    base = store.base_run(run_id)
    src = sources.ingested_before(run.cutoff) if run.cutoff is not None else sources

    staged = store.write(stage_orders(src).select(*STAGED_WITH_INGEST), "staged_orders", run_id,
                         STAGED_SCHEMA)

    dims = {}
    for spec in DIMENSIONS:
        current = store.read(spec.name, base, spec.schema) if base else empty_dimension(spark, spec)
        nxt = upsert_dimension(current, staged, spec, run.load_ts, touch=touch)
        dims[spec.name] = store.write(nxt, spec.name, run_id, spec.schema)

    resolved = resolve_keys(staged, dims)
    current_fact = store.read("f_order", base, F_ORDER_SCHEMA) if base else empty_fact(spark)
    fact = store.write(upsert_fact(current_fact, resolved, run.load_ts, touch=touch), "f_order",
                       run_id, F_ORDER_SCHEMA)
    rejects = store.write(key_rejects(staged), "rejects", run_id, REJECTS_SCHEMA)

    store.commit(run_id, run.load_ts)
    return Warehouse(run_id=run_id, staged=staged, f_order=fact, rejects=rejects, **dims)
