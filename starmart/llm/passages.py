"""Removal of passages that an earlier document already holds.

A window is a run of ``size`` consecutive words of one document. A word goes if a window that
covers it has the same words as a window that starts in a document with a smaller id. Windows are
judged on the input, not on what is left after removal.

Two passes over the texts find them without shuffling every window. A count-min sketch first
counts, per window, the smallest fingerprint among its short inner runs; equal windows have equal
fingerprints, so a window whose fingerprint occurs once is unique and is never shuffled. The others
are grouped by hashes of 96 bits of their words. Of equal windows that one task reads, only that of the
smallest document id is shuffled: for the rest, an earlier document is already known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.sketch import Table, corpus_tables, look_up
from starmart.llm.words import Words, mix64, ranges, slices, split_words, windows

#: Words per inner run whose hashes stand for a window in the sketch.
INNER = 10
#: Size of the sketch's table of repeated fingerprints, in bits as a power of two: 16 MB.
LOG2_BITS = 27
_TEXT_BITS = 24
#: Windows that a task compares before it passes them on.
HELD = 1_000_000


def _inner_minimum(words: Words, first: np.ndarray, size: int) -> np.ndarray:
    """Per window, the smallest hash among its inner runs."""
    inner = min(INNER, size)
    at, prints = windows(words, inner, seed=1)
    span = size - inner + 1
    lowest = np.full(len(words.key) + span, np.iinfo(np.uint64).max, np.uint64)
    lowest[at] = prints
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return lowest[first]


def _window_starts(words: Words, size: int) -> np.ndarray:
    n = len(words.row) - size + 1
    return np.flatnonzero(words.row[:n] == words.row[size - 1 :]) if n > 0 else np.zeros(0, np.int64)


def _text_marks(words: Words, rows: int) -> np.ndarray:
    """A short hash per text, to tell apart texts that share a document id."""
    sums = np.zeros(rows, np.uint64)
    np.add.at(sums, words.row, words.key)
    return (mix64(sums) >> np.uint64(64 - _TEXT_BITS)).astype(np.int64)


def _first_words(row: np.ndarray, rows: int) -> np.ndarray:
    return np.searchsorted(row, np.arange(rows))


def _settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Mark windows that a smaller document among these rows has too; they get keys of their own, as nothing is left to ask."""
    key, key2, ids, place = (np.concatenate(column) for column in zip(*held, strict=True))
    order = np.lexsort((ids, key2, key))
    sorted_key, sorted_key2, sorted_ids = key[order], key2[order], ids[order]
    new = np.ones(len(key), bool)
    new[1:] = (sorted_key[1:] != sorted_key[:-1]) | (sorted_key2[1:] != sorted_key2[:-1])
    settled = np.zeros(len(key), bool)
    settled[order] = sorted_ids > sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    key[settled] = mix64((place ^ mix64(ids).view(np.int64))[settled]).view(np.int64)
    columns = [pa.array(x) for x in (key, key2, ids, place, settled)]
    return pa.RecordBatch.from_arrays(columns, ["key", "key2", "doc_id", "place", "settled"])


def remove_repeated_passages(docs: DataFrame, size: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` holds the remaining words, unchanged, joined by one space. Null and blank texts
    give an empty string and zeros. Rows with a null id lose nothing and take nothing from
    others. Rows that share an id never take words from each other. Further columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def prints(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        first = _window_starts(words, size)
        lowest, row = _inner_minimum(words, first, size), words.row[first]
        new = np.ones(len(first), bool)  # a run of windows with one fingerprint counts once
        new[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])
        return lowest[new]

    named = docs.where(F.col("doc_id").isNotNull())
    repeated = corpus_tables(named, "text", prints, [Table(2, LOG2_BITS)])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            first = _window_starts(words, size)
            first = first[look_up(repeated.value[0], _inner_minimum(words, first, size)) > 0]
            keys = []
            for seed in (2, 3):
                factors = mix64(np.arange(size) + 7919 * seed) | np.uint64(1)
                total = np.zeros(len(first), np.uint64)
                for j in range(size):
                    total += words.key[first + j] * factors[j]
                keys.append(mix64(total).view(np.int64))
            row = words.row[first]
            at = first - _first_words(words.row, part.num_rows)[row]
            place = at << _TEXT_BITS | _text_marks(words, part.num_rows)[row]
            held.append((keys[0], keys[1].astype(np.int32), np.asarray(part.column("doc_id"))[row], place))
            if sum(len(x[0]) for x in held) >= HELD:
                yield _settle(held)
                held.clear()
        if held:
            yield _settle(held)

    found = named.mapInArrow(candidates, "key long, key2 int, doc_id long, place long, settled boolean")
    owner = F.min("doc_id").over(Window.partitionBy("key", "key2"))
    removed = (
        found.withColumn("owner", owner).where("settled OR doc_id > owner").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _without(part, size)

    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        keep, "doc_id long, kept_text string, n_words long, n_removed long"
    )


def _without(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Drop the words under the windows that ``places`` names for each row."""
    words = split_words(part.column("text"))
    rows, places = part.num_rows, part.column("places")
    begins = np.append(_first_words(words.row, rows), len(words.row))
    of = np.repeat(np.arange(rows), np.asarray(places.value_lengths().fill_null(0), dtype=np.int64))
    flat = np.asarray(places.flatten(), dtype=np.int64)
    own = (flat & ((1 << _TEXT_BITS) - 1)) == _text_marks(words, rows)[of]
    starts = begins[of[own]] + (flat[own] >> _TEXT_BITS)
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + size, -1)
    kept = np.cumsum(cover)[:-1] == 0

    lengths = (words.end - words.start)[kept] + 1
    spaced = np.append(words.data, np.uint8(0x20))[ranges(words.start[kept], lengths)]
    stops = np.cumsum(lengths)
    spaced[stops - 1] = 0x20
    n_words, n_kept = np.diff(begins), np.bincount(words.row[kept], minlength=rows)
    edge = np.concatenate(([0], stops))[np.concatenate(([0], np.cumsum(n_kept)))]
    held = spaced.tobytes()
    texts = [held[a : b - 1].decode() if b > a else "" for a, b in zip(edge.tolist(), edge[1:].tolist(), strict=False)]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_words - n_kept, pa.int64())],
        ["doc_id", "kept_text", "n_words", "n_removed"],
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 13-word passages from the whole ``documents`` table; digests of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs, 13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )
