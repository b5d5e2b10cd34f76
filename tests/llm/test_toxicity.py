"""The clause grammar, and held-out accuracy of the fitted score."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm.toxicity import clause_features, document_toxicity, fit, read_clause, score

SCHEMA = "doc_id long, text string, toxicity string"
WORDS = (("moron ", 2.0), ("wret", 1.0))


def test_readings_of_a_clause():
    def readings(symbols):
        return [reading for _, reading in read_clause(symbols)]

    assert readings("OOIOOO") == ["plain"]
    assert readings("TOIOOO") == ["aimed"]
    assert readings("IOOT") == ["aimed"]
    assert readings("TOOOOI") == ["plain"]
    assert readings("NOIOOOI") == ["negated", "plain"]
    assert readings("ROOOOOONI") == ["reported"]
    assert readings("OWOTOOTH") == ["threat"] and readings("WBT") == ["aimed", "threat"]
    assert readings("OHTOW") == readings("WNHT") == readings("ROWHT") == readings("WHO") == []


def test_features_follow_clauses():
    # Made-up insults and threats.
    assert clause_features("You MORON. Not a wretch!", WORDS) == [0, 2, 1, 0, 0]
    assert clause_features("he said: moron; he called it wretched", WORDS) == [2, 0, 0, 1, 0]
    assert clause_features("oxymoron morons wre", WORDS) == [0, 0, 0, 0, 0]
    assert clause_features("I will find you and make you bleed. It will burn.", WORDS) == [0, 0, 0, 0, 3]
    assert clause_features(None, WORDS) == clause_features("", WORDS) == clause_features("x", ()) == [0, 0, 0, 0, 0]


def test_distance_within_a_clause_changes_no_reading():
    for far in (3, 30, 3000):
        assert clause_features(f"he said {'well and ' * far} moron", WORDS) == [0, 0, 0, 2, 0]
        assert clause_features(f"I will {'well and ' * far} hurt {'well and ' * far} you", ()) == [0, 0, 0, 0, 3]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a moron " * 30000, None), (4, "you moron, you idiot, you scum", "x")], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        got = [r.toxicity for r in score(docs, fit(docs, known)).collect()]
        assert got[0] == got[1] < 0.3 <= got[3] <= 1
    assert score(docs.limit(0), fit(docs.limit(0), labels)).collect() == []


def test_texts_that_only_share_common_words_all_count(spark):
    # Made-up texts: the same frequent words everywhere, an invented insult in the toxic ones.
    rng = random.Random(4)
    common = "the of and to in is it that was for on with as are be at this have from or one had by but".split()
    rows = [(i, f"{' '.join(rng.sample(common, len(common)))} {'glorpish' if i % 4 == 0 else 'pleasant'}", None) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    learned = dict(fit(spark.createDataFrame(rows, SCHEMA), labels).beginnings)
    assert any("glorpish".startswith(b.strip()) for b in learned)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hits, caught, toxic = out.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hits / caught > 0.85 and hits / toxic > 0.85
