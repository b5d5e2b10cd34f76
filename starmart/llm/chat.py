r"""Chat conversations as training text with a loss mask, in Spark expressions only.

The template puts turns between markers, all of which start with ``<turn`` or ``</turn``::

    <turn>user<turn=>first text<turn+>second text of the same role</turn>
    <turn>assistant<turn=>answer</turn>

Inside roles and texts a backslash goes between ``<`` and what could make a marker, and one more
where there are some already, so no text can hold a marker and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, MORE, CLOSE = "<turn>", "<turn=>", "<turn+>", "</turn>\n"
#: The role whose texts are learned.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``segments``, whose texts make up ``formatted`` in order.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Turns are
    ordered by number, then role and text, null numbers first; repeated rows stay. Adjacent turns of
    one role share a block. A null role or text counts as empty, and rows with a null ``conv_id``
    form one conversation. ``segments`` marks with ``learned`` which texts are under the loss mask.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.array_agg(turn)).alias("turns"))

    def segment(text: Column, learned: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (learned if isinstance(learned, Column) else F.lit(learned)).alias("learned"))

    def pieces(one: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        after = F.get("turns", i + 1)["role"]
        head = F.concat(F.lit(OPEN), escape(one["role"]), F.lit(TEXT))
        return F.array(
            segment(F.when(before.eqNullSafe(one["role"]), F.lit(MORE)).otherwise(head)),
            segment(escape(one["text"]), one["role"] == LEARNED),
            segment(F.when(after.eqNullSafe(one["role"]), F.lit("")).otherwise(F.lit(CLOSE))),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, CLOSE, -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        role_and_texts = F.split(F.substring(block, F.lit(len(OPEN) + 1), F.length(block)), TEXT, 2)
        return F.transform(
            F.split(role_and_texts[1], MORE.replace("+", r"\+"), -1),
            lambda text: F.struct(unescape(role_and_texts[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read the result back: turn counts, lengths and digests."""
    read = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
