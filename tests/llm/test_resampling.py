"""Importance resampling against a version in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm.crc import crc32
from starmart.llm.resampling import benchmark_like_documents, resample

SCHEMA = "doc_id long, text string, n_features string, weight string, times string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    start = rng.integers(0, 4000, 300)
    end = start + rng.integers(0, 40, 300)
    end[0] = 5000
    before = np.array([zlib.crc32(bytes([i % 256])) for i in range(300)], np.uint32)
    raw = data.tobytes()
    assert crc32(data, start, end).tolist() == [zlib.crc32(raw[a:b]) for a, b in zip(start, end, strict=True)]
    assert crc32(data, start, end, before).tolist() == [zlib.crc32(raw[a:b], int(c)) for a, b, c in zip(start, end, before, strict=True)]
    assert not len(crc32(data, start[:0], end[:0]))


def features_of(text, longest, buckets):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = WORD.findall((text or "").translate(fold))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, longest, buckets, least, percent):
    feats = [features_of(t, longest, buckets) for _, t in docs]
    s, t = (Counter(b for _, f in fs for b in f) for fs in (feats, [features_of(x, longest, buckets) for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for (doc_id, _), (n_words, f) in zip(docs, feats, strict=True):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_against_plain_python(spark, longest):
    rng = random.Random(5)
    lines = [" ".join(rng.choices(["Tea", "tea", "été", "x1", "—", "b-c", "Österreich", "v"], k=rng.randrange(9))) for _ in range(30)]
    docs = [(i, rng.choice(["\n", "\r\n", "\n\n"]).join(rng.choices(lines, k=rng.randrange(8)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, "w" * 200_000 + " end")]
    target = ["tea\nx1 x1", None, "été b"]
    frame = spark.createDataFrame([(*d, "x", "x", "x", "x") for d in docs], SCHEMA)
    likes = spark.createDataFrame([(1, t) for t in target], "item_id long, text string")
    got = resample(frame, likes, percent=25, least_words=5, longest=longest, buckets=50)
    assert sorted(map(tuple, got.collect())) == expected(docs, target, longest, 50, 5, 25)


def test_odd_rows(spark):
    likes = spark.createDataFrame([], "item_id long, text string")
    assert resample(spark.createDataFrame([], SCHEMA), likes).collect() == []
    twice = [(7, "a b c"), (7, "a b c"), (None, "a b c"), (None, None)]
    got = resample(spark.createDataFrame([(*d, "x", "x", "x", "x") for d in twice], SCHEMA), likes, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert all(r.score is not None for r in got)


def test_whole_corpus(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = sorted(map(tuple, benchmark_like_documents(spark, folder).collect()))
    assert got == expected(docs, target, 1, 10_000, 20, 10)
