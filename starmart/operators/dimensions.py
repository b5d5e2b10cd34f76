"""Type 1 dimensions of makers, products and customers, keyed by natural key."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import keyed_upsert
from starmart.schemas import D_CRAFTSMAN_SCHEMA, D_CUSTOMER_SCHEMA, D_PRODUCT_SCHEMA


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    id_col: str
    keys: list[str]
    attrs: list[str]
    schema: object

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def precedence(self) -> list[str]:
        # Latest order first, then latest arrival, then greatest source order id, then the
        # greatest attribute tuple: a total order, so reruns pick the same winner.
        return ["order_created_date", "ingested_at", "order_id", *self.attrs]


CRAFTSMAN = DimensionSpec(
    "d_craftsman",
    "craftsman_id",
    ["craftsman_name", "craftsman_email"],
    ["craftsman_address", "craftsman_birthday"],
    D_CRAFTSMAN_SCHEMA,
)
PRODUCT = DimensionSpec(
    "d_product",
    "product_id",
    ["product_name", "product_description", "product_price"],
    ["product_type"],
    D_PRODUCT_SCHEMA,
)
CUSTOMER = DimensionSpec(
    "d_customer",
    "customer_id",
    ["customer_name", "customer_email"],
    ["customer_address", "customer_birthday"],
    D_CUSTOMER_SCHEMA,
)
DIMENSIONS = [CRAFTSMAN, PRODUCT, CUSTOMER]


def upsert_dimension(
    dim: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    load_ts: dt.datetime,
    touch: str = "changed",
    on_conflict: str = "latest",
) -> DataFrame:
    """Merge staged orders into a dimension by natural key.

    Keys with a NULL part are skipped (their orders become fact rejects). With
    ``on_conflict='error'`` a key whose staged rows disagree on attributes raises instead of
    keeping the latest row's values.
    """
    if on_conflict not in ("latest", "error"):
        raise ValueError("on_conflict must be 'latest' or 'error'")
    if on_conflict == "error":
        conflicts = attribute_conflicts(staged, spec)
        if conflicts.limit(1).count() > 0:
            sample = [tuple(r) for r in conflicts.limit(5).collect()]
            raise ValueError(f"{spec.name}: staged rows disagree on attributes for keys {sample}")
    return keyed_upsert(
        dim,
        staged,
        keys=spec.keys,
        attrs=spec.attrs,
        precedence=spec.precedence,
        id_col=spec.id_col,
        load_ts=load_ts,
        columns=spec.columns,
        touch=touch,
    )


def attribute_conflicts(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Natural keys (no NULL part) whose staged rows carry more than one attribute tuple,
    NULL counting as a value."""
    keyed = staged.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in spec.keys)))
    return (
        keyed.groupBy(*spec.keys)
        .agg(F.count_distinct(F.struct(*spec.attrs)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)
