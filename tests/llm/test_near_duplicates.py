"""Near-duplicate groups against a plain-Python comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm import near_duplicates
from starmart.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, size string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple], shingle: int, percent: int) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = {doc_id: doc_id for doc_id, *_ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i if rows[i][0] is not None else 0):
            b = sets[j]
            if rows[j][0] is None or not min(len(a), len(b)) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                continue
            common = len(a & b)
            if 100 * common >= percent * (len(a) + len(b) - common):
                x, y = sorted((find(rows[i][0]), find(rows[j][0])))
                root[y] = x
    return sorted(((d, len(s), find(d) if d is not None else None) for (d, *_), s in zip(rows, sets, strict=True)), key=str)


def got(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(("shingle", "percent", "paired"), [(3, 90, 100), (3, 90, 5), (5, 80, 100), (5, 80, 5), (1, 50, 5)])
def test_odd_rows_and_chains(spark, monkeypatch, shingle, percent, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SHARED", 1)
    rng = random.Random(7)
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "two Words", "x"), (5, "TWO words", None), (None, "two words", "x")]
    rows += [(6, "É é", None), (7, "é é", None), (8, "a " * 3000, "x"), (9, "A A A", "x"), (9, "a a a", "x")]
    for group in range(6):
        base = [f"g{group}w{rng.randrange(60)}" for _ in range(90)]
        text = " ".join(base)
        for k in range(40):
            text = edited(rng, base, rng.randrange(6)) if k % 3 else edited(rng, text.split(), 1)
            rows.append((100 + 50 * group + k, text, None))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert got(near_duplicate_groups(docs, shingle, percent)) == expected(rows, shingle, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA), 3, 90).collect() == []


def test_whole_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert got(near_duplicate_groups(docs, 3, 90)) == expected(rows, 3, 90)
