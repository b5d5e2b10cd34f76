"""Fact loading: natural keys to surrogate keys, rejects, and the idempotent fact upsert."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import all_not_null, any_null
from starmart.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT, DimensionSpec
from starmart.operators.merge import keyed_upsert
from starmart.schemas import FACT_KEY, F_ORDER_SCHEMA, STAGED_WITH_INGEST

_LOOKUP_ORDER = [CRAFTSMAN, PRODUCT, CUSTOMER]


def _key_hash(spec: DimensionSpec, seed: int) -> Column:
    """64 bits that stand for a natural key."""
    return F.xxhash64(F.lit(seed), *spec.keys)


def telling_seed(dim: DataFrame, spec: DimensionSpec, hashed=_key_hash) -> int:
    """The first seed with which no two natural keys of the dimension share a hash."""
    for seed in count():
        hashes = dim.select(hashed(spec, seed).alias("hash"), F.xxhash64(*spec.keys).alias("other"))
        if hashes.groupBy("hash").agg((F.min("other") != F.max("other")).alias("shared")).where("shared").isEmpty():
            return seed


def resolve_keys(staged: DataFrame, dims: dict[str, DataFrame], keep: list[str] | None = None) -> DataFrame:
    """Staged orders whose maker, product and customer keys all match: the fact candidates.

    ``keep`` names staged columns to carry along. Each lookup is an equi-join on a hash of the natural
    key that tells the dimension's keys apart, so that names, emails and descriptions are not shuffled
    with every order; a NULL key part matches nothing. The dimension side is one row per key, so the
    joins never multiply rows.
    """
    hashes = {spec.name: _key_hash(spec, telling_seed(dims[spec.name], spec)).alias("_" + spec.name) for spec in _LOOKUP_ORDER}
    out = staged.where(all_not_null([k for spec in _LOOKUP_ORDER for k in spec.keys])).select(
        F.col("order_id").alias("source_order_id"),
        "order_created_date",
        "order_completion_date",
        "order_status",
        "ingested_at",
        *(keep or []),
        *hashes.values(),
    )
    for spec in _LOOKUP_ORDER:
        lookup = dims[spec.name].select(hashes[spec.name], spec.id_col)
        out = out.join(lookup, "_" + spec.name).drop("_" + spec.name)
    return out.select(
        "source_order_id",
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "ingested_at",
        *(keep or []),
    )


def key_rejects(staged: DataFrame) -> DataFrame:
    """Staged orders that cannot become facts, with the first failing key as ``reason``.

    The dimensions hold every whole key of the orders merged into them, so once that is done an
    order fails only by a key with a NULL part.
    """
    reason = F.coalesce(*[F.when(any_null(spec.keys), F.lit(spec.id_col.removesuffix("_id"))) for spec in _LOOKUP_ORDER])
    return staged.select(*STAGED_WITH_INGEST, reason.alias("reason")).where(F.col("reason").isNotNull())


def upsert_fact(
    fact: DataFrame, resolved: DataFrame, load_ts: dt.datetime, touch: str = "changed"
) -> DataFrame:
    """Merge resolved orders into the order fact, one fact per (source order, maker, customer,
    creation date). The winner is the latest arrival, then the greatest (completion date,
    status, product), NULL lowest; product, status and completion date are updated."""
    return keyed_upsert(
        fact,
        resolved,
        keys=FACT_KEY,
        attrs=["product_id", "order_status", "order_completion_date"],
        precedence=["ingested_at", "order_completion_date", "order_status", "product_id"],
        id_col="order_id",
        load_ts=load_ts,
        columns=F_ORDER_SCHEMA.fieldNames(),
        touch=touch,
        few_per_key=True,
    )


def empty_fact(spark) -> DataFrame:
    return spark.createDataFrame([], F_ORDER_SCHEMA)
