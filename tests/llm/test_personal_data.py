"""Personal data: certain spans against Python's regular expressions, added spans and redaction by example."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starmart.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def certain(text: str | None) -> list[tuple]:
    return [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if passes(kind, m[0])]


def test_certain_spans_and_redaction(spark):
    rng = random.Random(2)
    # Made-up personal data and near misses.
    bits = ["a.b@c.d", "a@b", "é", "🤷", "1.2.3.4", "256.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 555-1234", "+1 2", " ", "_", ".", "-", "@", "x", "7", "\n", "+"]
    texts = [None, "", "9" * 5000, "1.1.1.1." * 900, "a@b.c_d@e.f,a@b.c@d.e", "1" * 50 + ".2.3.4", ("x@y.zz " * 1500)]
    texts += ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in find_personal_data(docs).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect():
        text = row.text
        assert [tuple(s) for s in row.certain] == certain(text), text
        assert {tuple(s) for s in row.certain} <= {tuple(s) for s in row.spans}
        covered = {i for s in row.spans for i in range(s.start, s.end)}
        clean = re.sub("<(" + "|".join(KINDS) + ")>", "", row.clean or "")
        assert clean == "".join(c for i, c in enumerate(text or "") if i not in covered)
    assert find_personal_data(docs.limit(0)).collect() == []


def test_added_spans(spark):
    # Made-up numbers: what a person can be reached by, and look-alikes.
    texts = ["call (555) 555-1234 now", "order 555 555 1234", "phone: +1 (555) 555-1234 4111111111111111", "mail bob (at) example (dot) org", "version 9.8.7.6543"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[0] == [("phone", "(555) 555-1234")]
    assert got[1] == got[4] == []
    assert ("phone", "+1 (555) 555-1234") in got[2]
    assert got[3] == [("email", "bob (at) example (dot) org")]


def test_numbers_of_many_countries(spark):
    # Made-up numbers and addresses, and look-alikes.
    numbers = ["030 12345678", "0171 2345678", "06 12 34 56 78", "912 345 678", "020 7946 0958", "5551234567"]
    addresses = ["2001:db8::7", "10[.]20[.]130[.]4"]
    others = ["order 5551234567", "serial 030 12345678", "call 2024-05-17", "tel. 3.14159265", "part 912 345 678"]
    texts = [f"Tel. {n}, ask for Ann" for n in numbers] + [f"login from host {a} failed" for a in addresses] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    wanted = [[("phone", n)] for n in numbers] + [[("ip", a)] for a in addresses] + [[] for _ in others]
    assert [got[i] for i in range(len(texts))] == wanted


def test_whole_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.certain] == certain(row.text)
