"""The four source systems and their flattening to the 19-column staged order.

Each flatten function keeps every resulting row (a bag) and copies values exactly as sent: no
trimming, case change or type repair happens before staging. Joins are plain equi-joins; Spark
chooses broadcast or sort-merge at run time (adaptive execution), and splits a skewed join key
such as the wholesale buyer's customer id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import ts_literal
from starmart.schemas import (
    CRAFTSMAN_COLUMNS,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TABLE_NAMES,
    PRODUCT_COLUMNS,
    SOURCE_SCHEMAS,
    STAGED_WITH_INGEST,
)

#: Tables that orders are joined to, with the columns of that join.
LOOKUP_KEYS = {
    "craft_market_masters_products": ["product_id", "craftsman_id"],
    "craft_market_craftsmans": ["craftsman_id"],
    "craft_market_customers": ["customer_id"],
    "external_customers": ["customer_id"],
}


@dataclass(frozen=True)
class SourceTables:
    """The eight source tables as DataFrames with their declared schemas."""

    craft_market_wide: DataFrame
    craft_market_masters_products: DataFrame
    craft_market_orders_customers: DataFrame
    craft_market_orders: DataFrame
    craft_market_craftsmans: DataFrame
    craft_market_customers: DataFrame
    craft_products_orders: DataFrame
    external_customers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SourceTables":
        """Read ``<folder>/<table>.parquet`` for every source table with its declared schema."""
        return cls(**{name: read_source(spark, folder, name) for name in SOURCE_SCHEMAS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def order_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ORDER_TABLE_NAMES}

    def ingested_before(self, cutoff: dt.datetime) -> "SourceTables":
        """Order rows sent before ``cutoff``; lookup tables and the catalogue stay whole."""
        return self._filter_orders(F.col("ingested_at") < ts_literal(cutoff))

    def ingested_from(self, start: dt.datetime) -> "SourceTables":
        """Order rows sent at or after ``start``; lookup tables and the catalogue stay whole."""
        return self._filter_orders(F.col("ingested_at") >= ts_literal(start))

    def _filter_orders(self, cond) -> "SourceTables":
        changes = {name: df.where(cond) for name, df in self.order_tables().items()}
        return replace(self, **changes)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def _staged(df: DataFrame) -> DataFrame:
    return df.select(*STAGED_WITH_INGEST)


def flatten_wide_feed(src: SourceTables) -> DataFrame:
    """Source 1: the wide export already carries all 19 columns."""
    return _staged(src.craft_market_wide)


def flatten_catalogue_feed(src: SourceTables) -> DataFrame:
    """Source 2: orders with customers, joined to the maker-product catalogue on
    (product_id, craftsman_id); maker and product values come from the catalogue."""
    o = src.craft_market_orders_customers
    cat = src.craft_market_masters_products
    joined = o.join(cat, ["product_id", "craftsman_id"], "inner")
    return joined.select(
        *[o[c] for c in ORDER_COLUMNS],
        *[cat[c] for c in CRAFTSMAN_COLUMNS],
        *[cat[c] for c in PRODUCT_COLUMNS],
        *[o[c] for c in CUSTOMER_COLUMNS],
        o["ingested_at"],
    )


def flatten_normalised_feed(src: SourceTables) -> DataFrame:
    """Source 3: orders with products, joined to the maker table and the customer table by id."""
    o = src.craft_market_orders
    m = src.craft_market_craftsmans
    c = src.craft_market_customers
    joined = o.join(m, o["craftsman_id"] == m["craftsman_id"], "inner").join(
        c, o["customer_id"] == c["customer_id"], "inner"
    )
    return joined.select(
        *[o[x] for x in ORDER_COLUMNS],
        *[m[x] for x in CRAFTSMAN_COLUMNS],
        *[o[x] for x in PRODUCT_COLUMNS],
        *[c[x] for x in CUSTOMER_COLUMNS],
        o["ingested_at"],
    )


def flatten_external_feed(src: SourceTables) -> DataFrame:
    """Source 4: orders with maker and product, joined to the external customer table."""
    o = src.craft_products_orders
    c = src.external_customers
    joined = o.join(c, o["customer_id"] == c["customer_id"], "inner")
    return joined.select(
        *[o[x] for x in ORDER_COLUMNS],
        *[o[x] for x in CRAFTSMAN_COLUMNS],
        *[o[x] for x in PRODUCT_COLUMNS],
        *[c[x] for x in CUSTOMER_COLUMNS],
        o["ingested_at"],
    )


FEEDS = {
    1: flatten_wide_feed,
    2: flatten_catalogue_feed,
    3: flatten_normalised_feed,
    4: flatten_external_feed,
}


def source_row_sets(src: SourceTables, with_source: bool = False) -> DataFrame:
    """The four flattened row sets as one bag, optionally tagged with the source number."""
    parts = []
    for number, flatten in FEEDS.items():
        df = flatten(src)
        if with_source:
            df = df.withColumn("source", F.lit(number))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
