"""Quality rules: statistics against plain Python, and verdicts on planted junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from starmart.llm.quality import document_quality, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string"


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))

    rows = [(i, prose(rng.randrange(40, 900)), "en", f"s{i % 3}", None, None) for i in range(600)]
    junk = [(1000 + i, " ".join(f"{w}###$$$" for w in prose(200).split()), "en", "s1", None, None) for i in range(20)]
    odd = [(2000, None, None, None, None, None), (2001, "", "en", None, None, None), (2002, "a b\na b\n\n \n" * 9, "xx", "only", None, None)]
    odd += [(2003, "É é\x1c " * 4, None, None, None, None), (None, prose(99), "en", "s1", "x", "x"), (2004, "x" * 100000 + " " + prose(20), "en", "s1", None, None)]
    out = quality_verdicts(spark.createDataFrame(rows + junk + odd, SCHEMA)).collect()
    texts = {r[0]: r[1] for r in rows + junk + odd}
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(texts[r.doc_id])
    kept = {r.doc_id for r in out if r.kept}
    assert len(out) == len(texts)
    assert sum(i < 1000 for i in kept if i is not None) >= 595 and not any(1000 <= i < 1020 for i in kept if i is not None)
    assert not {2000, 2001, 2002, 2004} & kept
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_junk_goes_where_it_is_nearly_half_of_a_group(spark):
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)]

    # Made-up groups with 30% and 45% symbol junk.
    rows = []
    for source, junk in (("a", 300), ("b", 450)):
        for i in range(1000):
            text = words(rng.randrange(40, 900))
            rows.append((len(rows), " ".join(f"{w}###$$$" for w in text) if i < junk else " ".join(text), "en", source, str(i < junk), None))
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert not [r[0] for r in rows if r[4] == "True" and r[0] in kept]
    assert len(kept) >= 0.99 * 1250


def test_whole_corpus(spark, data_root):
    texts = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    out = document_quality(spark, f"{data_root}/sf0.01").collect()
    assert len(out) == len(texts)
    for r in out:
        assert tuple(r)[1:7] == statistics(texts[r.doc_id])
