"""Passage removal against a plain-Python version that compares every window."""

from __future__ import annotations

import re

import pytest

from starmart.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, places string"


def expected(rows: list[tuple], size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    owner: dict[tuple, int] = {}
    for (doc_id, *_), ws in zip(rows, words, strict=True):
        for i in range(len(ws) - size + 1):
            if doc_id is not None:
                key = tuple(ws[i : i + size])
                owner[key] = min(owner.get(key, doc_id), doc_id)
    out = []
    for (doc_id, *_), ws in zip(rows, words, strict=True):
        gone = {
            j
            for i in range(len(ws) - size + 1)
            if doc_id is not None and owner[tuple(ws[i : i + size])] < doc_id
            for j in range(i, i + size)
        }
        out.append((doc_id, " ".join(w for j, w in enumerate(ws) if j not in gone), len(ws), len(gone)))
    return sorted(out, key=str)


def got(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("size", [1, 4, 13])
def test_odd_rows(spark, size):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [
        (5, f"start {shared} end", "x"),
        (3, f"{shared}\n\nother  words\tfollow {shared}", "x"),
        (9, shared, None),
        (9, shared, None),
        (9, f"another text under one id {shared}", None),
        (None, shared, "x"),
        (1, None, "x"),
        (2, "", "x"),
        (4, " \t\n", "x"),
        (6, "é ü " + "a " * 5000 + shared.upper(), "x"),
        (7, "a " * 40, "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert got(remove_repeated_passages(docs, size)) == expected(rows, size)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert got(remove_repeated_passages(docs)) == expected(rows, 13)
