"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from starmart.llm import exact_duplicates
from starmart.llm.exact_duplicates import document_duplicates
from starmart.llm.exact_duplicates import exact_duplicates as find

SCHEMA = "doc_id long, text string, content string, mark string, run string, docs string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[plain].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for plain, docs in groups.items():
        docs.sort()
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(d[3], docs[0][3], len(docs), i == 0, digest) for i, d in enumerate(docs)]
    return sorted(out, key=repr)


def check(spark, rows):
    clash = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, find(clash).collect()), key=repr) == expected(rows)


def test_odd_rows(spark):
    check(spark, [])
    check(spark, [
        (1, None), (2, ""), (3, " \t\n\x0b\x0c\r"), (4, "a b"), (5, "ab"), (6, "a  b"), (7, "a  b"), (7, "a  b"),
        (8, "A b"), (9, "a b"), (None, "a  b"), (None, None), (10, "é" * 100), (11, "é" * 99 + "e"), (12, "word " * 300_000),
    ])


def test_frequent_texts_are_split(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "RUN_ROWS", 10)
    rows = [(i, "the same " + " " * (i % 7) + "text" if i % 3 else f"text {i % 60}") for i in range(900)]
    check(spark, rows)


def test_whole_corpus(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_duplicates(spark, folder).collect()), key=repr) == expected(rows)
