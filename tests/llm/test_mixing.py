"""Source mixing: targets, flow and selected words."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import capped_shares, mix, mix_by_source, route

SCHEMA = "doc_id long, text string, source string, size string, members string"


def test_shares_stop_at_the_limit():
    shares = capped_shares([10, 100, 0, 50], [5, 2, 1, 5], 160, 3)
    assert shares[0] == 30 and shares[2] == 0
    assert shares[1] == pytest.approx(130 * 2 / 7) and sum(shares) == pytest.approx(160)


def test_flow_against_every_allocation():
    rng = random.Random(3)
    for _ in range(60):
        n_sources, sizes = rng.randrange(1, 4), [rng.randrange(4) for _ in range(rng.randrange(1, 4))]
        members = [sorted(rng.sample(range(n_sources), rng.randrange(n_sources + 1))) for _ in sizes]
        quotas = [rng.randrange(5) for _ in range(n_sources)]

        def met(taken, members=members, quotas=quotas):
            units = [m for m, t in zip(members, taken, strict=True) for _ in range(t)]
            held: dict[tuple[int, int], int] = {}

            def place(i, seen):
                for slot in ((s, k) for s in units[i] for k in range(quotas[s])):
                    if slot not in seen:
                        seen.add(slot)
                        if slot not in held or place(held[slot], seen):
                            held[slot] = i
                            return True
                return False

            return all(place(i, set()) for i in range(len(units)))

        def cost(taken, sizes=sizes):
            return sum(k // size + 1 for t, size in zip(taken, sizes, strict=True) for k in range(t))

        options = [t for t in itertools.product(*(range(2 * s + 1) for s in sizes)) if met(t)]
        best = min(options, key=lambda t: (-sum(t), cost(t)))
        got = route(sizes, members, quotas, 2)
        assert met(got) and (sum(got), cost(got)) == (sum(best), cost(best))


def test_odd_rows(spark):
    rows = [(1, None, "a", "x", "x"), (2, "", "a", "x", "x"), (3, "one two\tthree", None, "x", "x"), (3, "one two\tthree", None, "x", "x"), (None, "x y", "b", "x", "x"), (4, " \n", "c", None, None)]
    out = {tuple(r) for r in mix_by_source(spark.createDataFrame(rows, SCHEMA)).drop("members").collect()}
    assert {r[:3] for r in out} == {(1, 0, 0), (2, 0, 0), (3, 3, 6), (None, 2, 2), (4, 0, 0)}
    assert mix_by_source(spark.createDataFrame([], SCHEMA)).collect() == []


def test_overlapping_sources(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', cast(1 + id % 40 as int))").alias("text"),
        F.expr("CASE WHEN id % 3 = 0 THEN array('a', 'b') WHEN id % 3 = 1 THEN array('b') ELSE array() END").alias("of"),
    )
    out = mix(docs, F.col("of"), lambda i: [3, 1][i]).groupBy("members").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    taken = {tuple(r.members): r.taken for r in out}
    total = sum(r.size for r in out if r.members)
    assert taken[()] == 0 and sum(taken.values()) == pytest.approx(total, abs=3)
    assert taken["a", "b"] >= 0.74 * total


def test_whole_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    first, again = mix_by_source(docs).drop("members").collect(), mix_by_source(docs.repartition(7)).drop("members").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    source, texts = dict(docs.select("doc_id", "source").collect()), dict(docs.select("doc_id", "text").collect())
    sums: dict = {}
    for r in first:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        size, taken, *same = sums.get(source[r.doc_id], (0, 0, r.source_size, r.target))
        assert same == [r.source_size, r.target]
        sums[source[r.doc_id]] = (size + r["size"], taken + r.taken, *same)
    for size, taken, source_size, target in sums.values():
        assert size == source_size and taken == pytest.approx(target, rel=0.01, abs=20)
