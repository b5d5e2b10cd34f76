"""Spelling variants against a version in plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from starmart.llm.spelling import document_spelling_variants, neighbourhood, spelling_variants, variants

SCHEMA = "doc_id long, text string, word string, n string, form string, root string"


def counted(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(fold)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def expected(counts):
    shared = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            shared[word[:i] + "*" + word[i + 1 :]].add(word)
            shared[word[:i] + word[i + 1 :]].add(word)
        shared[word].add(word)
    near = defaultdict(set)
    for word in counts:
        same = set().union(*(shared[word[:i] + "*" + word[i + 1 :]] for i in range(len(word))))
        longer = {w for w in shared[word] if len(w) == len(word) + 1}
        near[word] |= (same | longer) - {word}
        for other in longer:
            near[other].add(word)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return sorted(out, key=repr)


def test_one_of_two_near_forms_lists_the_other_once():
    words = ["aabbba", "xyz", "é", "abcabcabc", "banana", "zz"]
    for word in words:
        edits = [word[:k] + word[k + 1 :] for k in range(len(word))]
        edits += [word[:k] + c + word[k:] for k in range(len(word) + 1) for c in "aéqz"]
        edits += [word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in "aéqz"]
        own, of, form = neighbourhood(pa.array([word, *edits]), 4)
        lists = [form[of == i].tolist() for i in range(len(own))]
        for i in range(1, len(own)):
            assert lists[0].count(own[i]) + lists[i].count(own[0]) + (own[i] == own[0]) == 1


def test_chains_and_ties(spark):
    counts = {"another": 5000, "anothe": 400, "anothr": 3, "anoth": 30, "anotha": 40, "anotherr": 500, "lonely": 2, "ünother": 5000, "xnother": 2}
    got = variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got), key=repr) == expected(counts)


def test_odd_rows(spark):
    rng = random.Random(2)
    words = ["ÉtÉmÖnt", "window×s", "neighbour", "neighbor", "NEIGHBOUR", "tokéns—tokens", "straße", "Straßenbahn", "İstanbul", "short"]
    docs = [(i, " ".join(rng.choices(words, k=60))) for i in range(300)]
    docs += [(None, "neighbour neighbour window"), (300, None), (301, ""), (301, ""), (302, "long" * 900), (302, "long" * 900)]
    got = spelling_variants(spark.createDataFrame([(*d, "x", "x", "x", "x") for d in docs], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(counted(docs))
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    long = [("long" * 5_000, 2), ("long" * 5_000 + "s", 20), ("longlong", 2)]
    found = variants(spark.createDataFrame(long, "word string, n long")).collect()
    assert sorted((len(r.word), len(r.root), r.n_near) for r in found) == [(8, 8, 0), (20_000, 20_001, 1), (20_001, 20_001, 1)]


def test_whole_corpus(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_spelling_variants(spark, folder).collect()), key=repr) == expected(counted(docs))
