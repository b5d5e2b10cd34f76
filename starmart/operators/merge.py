"""Keyed merge ("upsert") of a batch of candidate rows into a table, as DataFrame code.

Parquet tables cannot be updated in place, so a merge computes the whole next version of the
table: matched keys keep their id and take the batch winner's attributes, unmatched keys are
numbered after the current maximum id. Table and batch are grouped together by key, so each row is
shuffled once and nothing is joined. The caller writes the result to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import all_not_null, null_safe_equal, ts_literal
from starmart.operators.keys import assign_sequential_ids, max_id


def _ranked(precedence: list[str], attrs: list[str]) -> Column:
    """A row's rank, compared field by field from the left, and the attributes that it brings."""
    return F.struct(*precedence, *[a for a in attrs if a not in precedence])


def pick_winners(
    candidates: DataFrame, keys: list[str], precedence: list[str], attrs: list[str]
) -> DataFrame:
    """One row per key: the candidate with the greatest ``precedence`` tuple (NULL lowest).

    Written as ``max(struct(...))``, an aggregate with map-side combining, so a key holding a
    third of all rows is reduced in every map task instead of being sorted in one window task.
    """
    best = candidates.groupBy(*keys).agg(F.max(_ranked(precedence, attrs)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in attrs])


def keyed_upsert(
    current: DataFrame,
    candidates: DataFrame,
    *,
    keys: list[str],
    attrs: list[str],
    precedence: list[str],
    id_col: str,
    load_ts: dt.datetime,
    columns: list[str],
    touch: str = "changed",
    few_per_key: bool = False,
) -> DataFrame:
    """The next version of ``current`` after merging ``candidates`` by ``keys``.

    * Candidates with a NULL key part are skipped (they would never match).
    * Each key's winner is its candidate with the greatest ``precedence`` tuple.
    * Matched keys keep ``id_col``; their attributes become the winner's. ``load_dttm`` moves to
      ``load_ts`` only when a value differs (NULL-safe), or always with ``touch='always'``.
    * New keys get the current maximum id plus 1, 2, ... in ascending order of the keys and
      ``load_dttm = load_ts``.

    ``few_per_key`` says that no key has many candidates. Rows then go straight to where their key is
    numbered, in one shuffle instead of two; otherwise each map task first reduces its rows of a key to one.
    """
    if touch not in ("changed", "always"):
        raise ValueError("touch must be 'changed' or 'always'")
    batch = candidates.where(all_not_null(keys)).select(*keys, _ranked(precedence, attrs).alias("_w"))
    held = current.select(*keys, F.struct(id_col, "load_dttm", *attrs).alias("_d"))
    both = batch.unionByName(held, allowMissingColumns=True)
    if few_per_key:
        both = both.repartitionByRange(*keys)
    merged = both.groupBy(*keys).agg(F.max("_w").alias("_w"), F.max("_d").alias("_d"))

    hit = F.col("_w").isNotNull()
    same = null_safe_equal([f"_d.{a}" for a in attrs], [f"_w.{a}" for a in attrs])
    stays = F.col("_d").isNotNull() & (~hit | same if touch == "changed" else ~hit)
    rows = merged.select(
        *keys,
        *[F.when(hit, F.col(f"_w.{a}")).otherwise(F.col(f"_d.{a}")).alias(a) for a in attrs],
        F.col(f"_d.{id_col}").alias(id_col),
        F.when(stays, F.col("_d.load_dttm")).otherwise(ts_literal(load_ts)).alias("load_dttm"),
    )
    return assign_sequential_ids(rows, keys, id_col, max_id(current, id_col), ranged=few_per_key).select(*columns)
