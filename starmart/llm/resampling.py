"""Importance resampling: draw documents that look like a target set, by hashed word-run features.

Corpus counts are taken line by line. Equal lines are brought together first, their features are
counted once and multiplied by how often the line occurs, so boilerplate costs little. Word runs that
cross a line end belong to no line and are counted from the documents. Both sets' counts per bucket
give each bucket a gain, its log ratio; a document weighs the mean gain of its features, and adding
Gumbel noise to the weights makes the highest scores a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.crc import crc32
from starmart.llm.words import slices, text_buffers
from starmart.operators.keys import assign_sequential_ids

#: Words are runs of a-z (A-Z folded), 0-9 and characters beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A") : ord("Z") + 1] += 32

BUCKETS = 10_000


def features(texts: pa.Array, longest: int, buckets: int, crossing: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words within a line, and each row's number of words.

    With ``crossing``, the runs that extend over a line end instead.
    """
    data, offsets = text_buffers(texts)
    data = FOLDED[data]
    inside = np.concatenate(([False], IN_WORD[data], [False]))
    # Words never span two texts: a text's first byte begins a word anew.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    line = np.cumsum(data == ord("\n"))[start] if len(start) else start
    # All words again, each followed by one space: a run of words is then one byte range.
    length = end - start
    first = np.concatenate(([0], np.cumsum(length + 1)))[:-1].astype(np.int64)
    joined = np.full(int((length + 1).sum()), ord(" "), np.uint8)
    joined[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = data[inside[1:-1]]
    rows, found = [], []
    for n in range(1, longest + 1):
        heads = np.arange(max(len(start) - n + 1, 0))
        tails = heads + n - 1
        use = (row[heads] == row[tails]) & ((line[heads] != line[tails]) == crossing)
        heads, tails = heads[use], tails[use]
        rows.append(row[heads])
        found.append(crc32(joined, first[heads], first[tails] + length[tails]) % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64), np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how often the features of each bucket occur in all texts together."""
    lines = texts.select(F.explode(F.split(F.col(text), "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    parts = [lines.mapInArrow(_counter(longest, buckets, False), "bucket int, n long")]
    if longest > 1:
        whole = texts.select(F.col(text).alias("text"), F.lit(1).cast("long").alias("times"))
        parts.append(whole.mapInArrow(_counter(longest, buckets, True), "bucket int, n long"))
    counts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def _counter(longest: int, buckets: int, crossing: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            row, bucket, _ = features(part.column("text"), longest, buckets, crossing)
            np.add.at(total, bucket, np.asarray(part.column("times"))[row])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    return count


def gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in ``target`` than in ``corpus``, floored.

    Every bucket counts one more feature than it holds. The driver receives one row per bucket.
    """
    both = corpus.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full")
    s, t = np.zeros(buckets), np.zeros(buckets)
    for r in both.collect():
        s[r.bucket], t[r.bucket] = r.s or 0, r.t or 0
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` in place of ``text``.

    ``weight`` is the floored mean gain of a text's features, 0 without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    added = ["n_words", "n_features", "weight"]
    schema = docs.drop(text).select("*", *[F.lit(0).cast("long").alias(c) for c in added]).schema

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for part in slices(batches, text):
            texts = part.column(text)
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            # Lines that repeat within the slice are weighed once too.
            lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
            of, once = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines).dictionary_encode()
            row, bucket, words = features(once.dictionary, longest, len(gain))
            counts, sums = np.bincount(row, minlength=len(words)), np.zeros(len(words), np.int64)
            np.add.at(sums, row, gain[bucket])
            line = once.indices.to_numpy()
            n_words = np.zeros(len(texts), np.int64)
            for out, values in ((n_words, words), (n, counts), (total, sums)):
                np.add.at(out, of, values[line])
            if longest > 1:
                row, bucket, _ = features(texts, longest, len(gain), crossing=True)
                np.add.at(n, row, 1)
                np.add.at(total, row, gain[bucket])
            columns = [pa.array(c, pa.int64()) for c in (n_words, n, total // np.maximum(n, 1))]
            others = part.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*others.columns, *columns], [*others.schema.names, *added])

    return docs.mapInArrow(weighed, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variable that depends on seed and id alone, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are drawn: those with
    the highest scores, ties to the smaller id. ``rank`` numbers them from 1 and is null for all others.
    Null texts have no features and weigh 0; a null id is scored as an empty one and comes first among
    ties. Rows that repeat an id and text are ranked one after the other. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gain = gains(bucket_counts(docs, "text", longest, buckets), bucket_counts(target, text, longest, buckets), buckets)
    scored = weigh(docs, gain, "text", longest)
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("lower", -F.col("score")).checkpoint()
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = assign_sequential_ids(able, ["lower", "doc_id"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table by its likeness to the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
