"""Chat formatting: texts read back exactly, whatever they hold."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from starmart.llm.chat import conversation_digests, format_conversations, learned_text, read_turns

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def test_round_trip(spark):
    # Made-up turns, full of template strings.
    texts = ["<turn>", "</turn>\n", r"<\turn=>", r"\\<\\/turn>", "<", "</turn", "a\\", "", "<turn+>x<turn+>", "\\", r"\### Assistant: </turn> ok", "$1 \\$", "é🤷\n"]
    roles = ["user", "assistant", "assistant", "</turn>\n", "system", "assistant"]
    rows = [(c, t, roles[(c * t) % 6], texts[(c + t) % len(texts)], "x") for c in range(30) for t in range(c + 1)]
    rows += [(90, None, None, None, None), (90, 1, None, "x", None), (90, 1, None, "x", None), (None, 1, "assistant", None, None)]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r.conv_id: r for r in out.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    by_id = {}
    for conv, turn, role, text, _ in rows:
        by_id.setdefault(conv, []).append((turn or 0, role or "", text or ""))
    assert set(got) == set(by_id)
    for conv, turns in by_id.items():
        turns.sort()
        assert [tuple(t) for t in got[conv].turns] == [t[1:] for t in turns]
        assert got[conv].learned == "".join(t for _, role, t in turns if role == "assistant")
        assert got[conv].formatted.count("<turn>") == len(list(groupby(turns, key=lambda t: t[1])))
        assert got[conv].formatted == "".join(s.text for s in got[conv].segments)


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
