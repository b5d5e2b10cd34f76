"""Steps of the warehouse load that must stay small on large tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.operators.dimensions import CRAFTSMAN
from starmart.operators.facts import empty_fact, key_rejects, telling_seed, upsert_fact
from starmart.operators.keys import assign_sequential_ids
from starmart.operators.staging import repeat_marks, split_repeated, stage_orders
from starmart.schemas import SOURCE_SCHEMAS, STAGED_SCHEMA
from starmart.sources.feeds import SourceTables


def disk(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())


def test_numbering_rows_takes_less_disk_than_the_rows(spark):
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file://")
    before = disk(root)
    rows = spark.range(20_000).select("id", F.repeat(F.lit("long address "), 20).alias("text"))
    numbered = assign_sequential_ids(rows, ["id"], "number")
    assert numbered.where("number = id + 1").count() == 20_000
    assert disk(root) - before < 20_000 * 100


def test_rows_with_an_id_keep_it(spark):
    rows = spark.createDataFrame([("a", None), ("b", 2), ("c", None), ("d", 1), ("e", None)], "name string, id long")
    numbered = assign_sequential_ids(rows, ["name"], "id", 2)
    assert {r.name: r.id for r in numbered.collect()} == {"a": 3, "b": 2, "c": 4, "d": 1, "e": 5}


def test_rows_are_numbered_where_they_lie(spark):
    rows = spark.range(0, 1000, 1, 7).withColumn("part", F.spark_partition_id())
    numbered = assign_sequential_ids(rows, [], "number").collect()
    assert sorted(r.number for r in numbered) == list(range(1, 1001))
    parts = [r.part for r in sorted(numbered, key=lambda r: r.number)]
    assert parts == sorted(parts)


def test_facts_are_merged_and_numbered_in_one_shuffle(spark, monkeypatch):
    given = []
    number = merge.assign_sequential_ids
    monkeypatch.setattr(merge, "assign_sequential_ids", lambda df, *a, **b: given.append((df, b)) or number(df, *a, **b))
    orders = spark.range(0, 3000, 1, 5).selectExpr(
        "(id * 7) % 1000 AS source_order_id", "id AS product_id", "1L AS craftsman_id", "2L AS customer_id", "DATE'2024-01-01' AS order_created_date",
        "CAST(NULL AS DATE) AS order_completion_date", "'done' AS order_status", "CAST(DATE'2024-01-01' + CAST(id AS INT) AS TIMESTAMP_NTZ) AS ingested_at",
    )
    facts = upsert_fact(empty_fact(spark), orders, dt.datetime(2025, 1, 1)).collect()
    assert sorted((f.order_id, f.source_order_id) for f in facts) == [(n + 1, n) for n in range(1000)]
    assert all(f.product_id >= 2000 for f in facts)
    (rows, how), = given
    assert how == {"ranged": True}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == plan.count("Exchange ") == 1


def test_rejects_are_found_without_a_join(spark):
    whole = dict.fromkeys(STAGED_SCHEMA.fieldNames()) | {
        "craftsman_name": "m", "craftsman_email": "m@x", "product_name": "p", "product_description": "", "customer_name": "c", "customer_email": "c@x",
    }
    rows = [whole | {"order_id": 1}, whole | {"order_id": 2, "craftsman_email": None}]
    staged = spark.createDataFrame([tuple(r.values()) for r in rows], STAGED_SCHEMA)
    priced = staged.withColumn("product_price", F.when(F.col("order_id") > 1, F.lit(1)).cast("decimal(15,2)"))
    rejects = key_rejects(priced)
    assert {r.order_id: r.reason for r in rejects.collect()} == {1: "product", 2: "craftsman"}
    assert "Join" not in rejects._jdf.queryExecution().optimizedPlan().toString()


def made_up_sources(spark, **tables):
    """Source tables that hold only the given rows, each a dict of some columns."""
    return SourceTables(**{
        name: spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])], schema)
        for name, schema in SOURCE_SCHEMAS.items()
    })


def test_only_repeated_orders_are_grouped(spark):
    ids = {"craftsman_id": 1, "product_id": 2, "customer_id": 3}
    wide = [ids | {"order_id": n, "ingested_at": dt.datetime(2024, 1, 1)} for n in range(200)]
    resent = [wide[7] | {"ingested_at": dt.datetime(2024, 1, 5)}, wide[8] | {"customer_name": "other"}]
    listed = [ids | {"product_name": "p"}] * 2 + [ids | {"product_name": "q"}]
    src = made_up_sources(
        spark, craft_market_wide=wide + resent, craft_market_masters_products=listed,
        craft_market_orders_customers=[ids | {"order_id": 900, "ingested_at": dt.datetime(2024, 1, 2)}],
    )
    once, again = split_repeated(src, repeat_marks(src))
    assert {7, 8} <= {r.order_id for r in again.craft_market_wide.collect()}
    assert once.craft_market_wide.count() > 190

    staged = [(r.order_id, r.product_name, r.customer_name, r.ingested_at.day) for r in stage_orders(src).collect()]
    expected = [(n, None, None, 5 if n == 7 else 1) for n in range(200)] + [(8, None, "other", 1), (900, "p", None, 2), (900, "q", None, 2)]
    assert sorted(map(repr, staged)) == sorted(map(repr, expected))


def test_keys_that_share_a_hash_get_another_seed(spark):
    dim = spark.createDataFrame([("a", "a@x"), ("b", "b@x"), ("b", "b@x")], "craftsman_name string, craftsman_email string")
    assert telling_seed(dim, CRAFTSMAN) == 0
    assert telling_seed(dim, CRAFTSMAN, lambda spec, seed: F.lit(0) if seed < 2 else F.xxhash64(*spec.keys)) == 2
