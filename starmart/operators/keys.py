"""Surrogate keys: consecutive ids in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Instead the rows are
range-partitioned and sorted on the order columns, each row records its partition and its
position in it, and the result is written once so those positions are fixed. The per-partition
row counts (one small row per partition) give each partition its offset; ``start + offset +
position`` then equals the global row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.plans.context import written_once

_PART = "_sm_part"
_POS = "_sm_pos"


def assign_sequential_ids(
    df: DataFrame, order_cols: list[str], id_col: str, start=0, ranged: bool = False
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_cols`` ascending.

    Where ``df`` has the column already, rows with an id keep it and only the others are numbered.
    Without ``order_cols`` rows are numbered where they lie, in any order: nothing is shuffled.
    Neither is it with ``ranged``, which says that ``df`` is range-partitioned on ``order_cols`` already.
    ``start`` may be an int or a one-value Column-free scalar already collected by the caller.
    Ties in ``order_cols`` are numbered in an unspecified but fixed order.
    """
    has_ids = id_col in df.columns
    if not has_ids:
        df = df.withColumn(id_col, F.lit(None).cast("long"))
    # Rows without an id come first in their partition, so their positions have no gaps.
    dealt = df.repartitionByRange(*order_cols) if order_cols and not ranged else df
    if order_cols or has_ids:
        dealt = dealt.sortWithinPartitions(F.col(id_col).isNotNull(), *order_cols)
    tagged = dealt.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    # Written once: fixes partition contents so the counts and the numbering agree, and cuts the
    # lineage so a lost executor does not recompute the range sort.
    tagged = written_once(tagged, "numbered")
    counts = tagged.groupBy(_PART).agg(F.count_if(F.col(id_col).isNull()).alias("_sm_n"))
    # One row per partition: a proven size bound, so the window and the broadcast are cheap.
    offsets = counts.select(
        _PART,
        (F.sum("_sm_n").over(Window.orderBy(_PART)) - F.col("_sm_n")).alias("_sm_offset"),
    )
    # monotonically_increasing_id = partition index << 33 | position within the partition.
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    number = F.lit(int(start)).cast("long") + F.col("_sm_offset") + position + F.lit(1)
    out = tagged.join(F.broadcast(offsets), _PART).withColumn(id_col, F.coalesce(id_col, number))
    return out.drop(_PART, _POS, "_sm_offset")


def max_id(df: DataFrame, id_col: str) -> int:
    """Current maximum of an id column, 0 for an empty table (one scalar to the driver)."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0
