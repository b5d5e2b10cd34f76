"""Consolidation of the source feeds into staged orders."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.context import written_once
from starmart.schemas import ORDER_COLUMNS, STAGED_COLUMNS, STAGED_WITH_INGEST
from starmart.sources.feeds import LOOKUP_KEYS, SourceTables, source_row_sets

#: Columns that every order table holds. Orders that differ in one of them give different staged orders.
ORDER_IDENTITY = [*ORDER_COLUMNS, "craftsman_id", "product_id", "customer_id"]
#: Bits that mark repeated orders, and those in one row: 8 MB at most, whatever the number of orders.
MARKS, MARKS_IN_ROW = 1 << 26, 1 << 15


def consolidate(rows: DataFrame, columns: list[str] = STAGED_COLUMNS) -> DataFrame:
    """One row per distinct value of ``columns`` (NULL equal to NULL), keeping the latest
    ``ingested_at`` of the rows that gave it.

    A grouping aggregate rather than ``distinct()`` so the arrival time survives. Few rows repeat, so
    they are dealt out first: no task holds whole unsorted inputs in a hash table, and the orders of
    one product line lie together, which keeps later groupings by maker and product small.
    """
    return rows.repartition("craftsman_name", "product_name").groupBy(*columns).agg(F.max("ingested_at").alias("ingested_at"))


def _mark():
    return F.pmod(F.xxhash64(*ORDER_IDENTITY), F.lit(MARKS))


def repeat_marks(src: SourceTables) -> DataFrame:
    """Bitmaps (``block``, ``bits``) that mark all orders sent more than once, and by chance a few others."""
    hashes = [df.select(F.xxhash64(*ORDER_IDENTITY).alias("_hash")) for df in src.order_tables().values()]
    repeated = reduce(DataFrame.unionAll, hashes).groupBy("_hash").count().where("count > 1")
    mark = F.pmod("_hash", F.lit(MARKS))
    return repeated.groupBy(F.floor(mark / MARKS_IN_ROW).alias("block")).agg(
        F.bitmap_construct_agg(F.pmod(mark, F.lit(MARKS_IN_ROW))).alias("bits")
    )


def split_repeated(src: SourceTables, marks: DataFrame) -> tuple[SourceTables, SourceTables]:
    """The sources with only the orders that ``marks`` leaves out, and with only those that it marks."""
    place = F.pmod(_mark(), F.lit(MARKS_IN_ROW))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))
    once, again = {}, {}
    for name, df in src.order_tables().items():
        # The marks have a fixed size, so they may be sent to every task.
        tagged = df.withColumn("block", F.floor(_mark() / MARKS_IN_ROW)).join(F.broadcast(marks), "block", "left")
        once[name] = tagged.where(~marked).select(*df.columns)
        again[name] = tagged.where(marked).select(*df.columns)
    return replace(src, **once), replace(src, **again)


def stage_orders(src: SourceTables) -> DataFrame:
    """The four feeds flattened and consolidated: the staged orders of one load.

    Few orders are sent more than once. They are found by a hash of their short columns, and only
    they are grouped as whole rows; all others are distinct as soon as the lookup tables are.
    """
    lookups = {name: src.table(name).repartition(*keys).distinct() for name, keys in LOOKUP_KEYS.items()}
    once, again = split_repeated(replace(src, **lookups), written_once(repeat_marks(src), "repeated-orders"))
    return source_row_sets(once).unionByName(consolidate(source_row_sets(again)).select(*STAGED_WITH_INGEST))
