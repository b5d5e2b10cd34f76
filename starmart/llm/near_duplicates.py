"""Groups of near-duplicate documents: an exact Jaccard similarity join on word shingles.

Two documents link when the share of common shingles among all of theirs reaches a threshold. Every link
between different shingle sets is found:

* Documents with equal sets form one class, and only one document of a class takes part.
* A set's tokens are ordered from rare to frequent, by counts that a corpus-wide sketch estimates.
  Similar sets must share at least ``matches`` tokens in their first ``size - needed overlap + matches``
  ones. Each document picks its number of matches by the estimated cost of its candidates: where
  the first tokens are frequent, a longer prefix with more required matches leaves fewer pairs to
  verify. A pair has to meet the smaller of its two numbers.
* Tokens with few documents give pairs, which are counted and verified. Documents of a frequent
  token are compared in blocks inside tasks instead, and a block returns at most one link per
  document, enough to connect what belongs together. A first pass puts each document into one
  block, and a few documents into all blocks of their token, which connects most of a large group
  of near copies. A second pass then compares only documents that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.sketch import Table, corpus_tables, id_table, look_up, may_hold
from starmart.llm.words import Words, mix64, slices, split_words, windows
from starmart.operators.graphs import components

#: Tokens with more documents than this are compared in blocks.
PAIRED = 100
#: Documents per block.
BLOCK = 256
#: Documents of a frequent token, on average, that go to all of its first blocks.
SHARED = 16
#: Most shared tokens that a prefix asks for.
MOST_MATCHES = 4
#: Cost of verifying one pair, in scanned index entries.
VERIFY_COST = 8.0
#: Shingles in fewer documents than this count as rare.
RARE = 8
#: What tasks know of shingles: which occur twice or more (16 MB), and how often frequent ones do (16 MB).
TABLES = (Table(2, 27), Table(RARE, 24, lambda counts: np.log2(counts).astype(np.uint8)))


def shingles(words: Words, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text with fewer words than ``size`` is one shingle."""
    first, keys = windows(words, size)
    row = words.row[first]
    counts = np.bincount(words.row, minlength=rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return row, keys
    begins = np.searchsorted(words.row, short)
    whole = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        there = counts[short] > j
        factor = mix64(np.array([j + 104729]))[0] | np.uint64(1)
        whole[there] += words.key[begins[there] + j] * factor
    row, keys = np.concatenate((row, short)), np.concatenate((keys, mix64(whole)))
    order = np.argsort(row, kind="stable")
    return row[order], keys[order]


def _token_sets(part: pa.RecordBatch, size: int, tables: list[tuple]) -> Iterator[np.ndarray]:
    """Per row, its distinct tokens from rare to frequent: six bits of frequency, 0 where unique, then the hash."""
    row, keys = shingles(split_words(part.column("text"), fold_case=True), size, part.num_rows)
    frequency = np.maximum(*(look_up(table, keys) for table in tables)).astype(np.uint64)
    tokens = frequency << np.uint64(58) | keys >> np.uint64(6)
    cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
    return (np.unique(tokens[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def _matches(tokens: np.ndarray, spare: int, needed: int) -> int:
    """The number of shared prefix tokens to ask for that makes candidates cheapest."""
    lists = np.cumsum(np.exp2((tokens[: spare + MOST_MATCHES] >> np.uint64(58)).astype(float)) - 1)
    asked = np.arange(1, min(MOST_MATCHES, needed) + 1)
    scanned = lists[spare + asked - 1]
    return int(asked[np.argmin(scanned * (1 + VERIFY_COST / asked))])


def _linked(sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets, given one after another, reach the similarity: a square matrix."""
    shared, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    number = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
    of = np.repeat(np.arange(len(sizes)), sizes)[number >= 0]
    number = number[number >= 0]
    order = np.argsort(number, kind="stable")
    of, number = of[order], number[order]
    common = np.zeros((len(sizes), len(sizes)), np.float64)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, (low, low + 4096))
        held = np.zeros((len(sizes), 4096), np.float32)
        held[of[a:b], number[a:b] - low] = 1
        common += held @ held.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)  # tokens that only one set holds were left out
    return near


def near_duplicate_groups(
    docs: DataFrame, shingle: int, percent: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents link when ``100 * common >= percent * all`` distinct shingles of ``shingle`` words,
    A-Z lower-cased. Texts with fewer words form one shingle. Null and blank texts have none and
    link with nothing; rows with a null id keep a null ``component_id``. Rows that share an id are
    one document to the links. Further columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def prints(texts: pa.Array) -> np.ndarray:
        return shingles(split_words(texts, fold_case=True), shingle, len(texts))[1]

    counted = corpus_tables(docs, "text", prints, TABLES)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for tokens in _token_sets(part, shingle, counted.value):
                needed = -(-percent * len(tokens) // 100)
                spare = len(tokens) - needed
                matches = _matches(tokens, spare, needed) if needed else 0
                sums = (int(mix64(tokens ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2))
                prefix = tokens[: spare + matches]
                rows.append((len(tokens), *sums, matches, prefix[prefix >> np.uint64(58) > 0].view(np.int64)))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.list_(pa.int64()))],
                ["doc_id", "size", "sum1", "sum2", "matches", "prefix"],
            )

    described = docs.mapInArrow(
        describe, "doc_id long, size long, sum1 long, sum2 long, matches long, prefix array<long>"
    ).checkpoint()
    named = described.where("size > 0 AND doc_id IS NOT NULL")
    of_set = ["size", "sum1", "sum2"]
    classes = named.groupBy(*of_set).agg(F.min(F.struct("doc_id", "matches", "prefix")).alias("one"))
    index = classes.select("one.doc_id", "size", "one.matches", F.explode("one.prefix").alias("token"))
    shared = index.groupBy("token").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    index = index.join(shared, "token").checkpoint()

    pairs = _candidate_pairs(index.where(F.col("docs") <= PAIRED), percent).checkpoint()
    frequent = index.where(F.col("docs") > PAIRED).select("token", "doc_id", "docs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(frequent.select("doc_id"))
    in_pairs = id_table(wanted)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            part = part.filter(pa.array(may_hold(in_pairs.value, np.asarray(part.column("doc_id")))))
            held = [x.view(np.int64) for x in _token_sets(part, shingle, counted.value)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(held, pa.list_(pa.int64()))], ["doc_id", "tokens"]
            )

    sets = docs.where(F.col("doc_id").isNotNull()).mapInArrow(tokens, "doc_id long, tokens array<long>").checkpoint()
    # All that reads the tables is written by now; the driver need not keep them.
    counted.destroy()
    in_pairs.destroy()
    first, second = (sets.select(F.col("doc_id").alias(x), F.col("tokens").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = (
        pairs.join(first, "a")
        .join(second, "b")
        .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
        .select("a", "b")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("doc_id"))
        held = table.column("tokens").combine_chunks()
        sizes = np.asarray(held.value_lengths(), dtype=np.int64)
        near = _linked(sizes, np.asarray(held.flatten()), percent)
        _, known = np.unique(np.asarray(table.column("known")), return_inverse=True)
        label = known
        while True:  # smallest group reachable from each, all members of a group together
            lower = np.where(near, label[None, :], len(ids)).min(axis=1)
            of_group = np.full(len(ids), len(ids))
            np.minimum.at(of_group, known, lower)
            lower = of_group[known]
            if (lower == label).all():
                break
            label = lower
        groups, one = np.unique(known, return_index=True)
        joined = groups != label[one]
        return pa.table({"a": ids[one[joined]], "b": ids[one[label[one[joined]]]]})

    pair = "a long, b long"
    first_blocks = _first_blocks(frequent).join(sets, "doc_id").withColumn("known", F.col("doc_id"))
    links_within = first_blocks.groupBy("token", "block").applyInArrow(compare, pair).checkpoint()
    known = components(links_within)
    members = frequent.join(known, F.col("doc_id") == F.col("node"), "left")
    members = members.select("token", "doc_id", F.coalesce("label", "doc_id").alias("known")).checkpoint()
    rest = _blocks_of_those_apart(members).join(sets, "doc_id")
    block_links = links_within.unionByName(rest.groupBy("token", "low", "high").applyInArrow(compare, pair))
    same = named.join(
        classes.select(*of_set, F.col("one.doc_id").alias("b")), of_set
    ).select(F.col("doc_id").alias("a"), "b")
    labels = components(links.unionByName(block_links))
    classed = same.join(labels, F.col("b") == F.col("node"), "left").select(
        F.col("a").alias("doc_id"), F.coalesce("label", "b").alias("component_id")
    )
    found = classed.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return (
        described.select("doc_id", F.col("size").alias("n_shingles"))
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _candidate_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that share as many prefix tokens as the less demanding of them asks for."""
    member = F.struct("doc_id", "size", "matches")
    lists = index.groupBy("token").agg(F.collect_list(member).alias("members"))

    def partner(other: Column) -> Column:
        large, small = F.greatest("one.size", other["size"]), F.least("one.size", other["size"])
        return (other["doc_id"] > F.col("one.doc_id")) & (100 * small >= percent * large)

    return (
        lists.select("members", F.explode("members").alias("one"))
        .select("one", F.explode(F.filter("members", partner)).alias("other"))
        .groupBy(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("one.matches", "other.matches")).alias("asked"))
        .where("common >= asked")
        .select("a", "b")
    )


def _first_blocks(frequent: DataFrame) -> DataFrame:
    """Documents in blocks of their most frequent token, which mostly has all near copies of a text.

    Each goes to one block, but for a few that go to all blocks of the token and connect them.
    """
    most = frequent.groupBy("doc_id").agg(F.max(F.struct("docs", "token")).alias("most")).select("doc_id", "most.*")
    count = F.ceil(F.col("docs") / BLOCK)
    own = F.array(F.pmod(F.xxhash64("doc_id"), count))
    is_shared = F.pmod(F.xxhash64("doc_id", F.lit(1)), "docs") < SHARED
    return most.select("token", "doc_id", F.explode(F.when(is_shared, F.sequence(F.lit(0), count - 1)).otherwise(own)).alias("block"))


def _blocks_of_those_apart(members: DataFrame) -> DataFrame:
    """Documents of frequent tokens, dealt so that every two of a token that are not ``known`` to be connected meet.

    The largest connected part of a token has blocks of its own, which meet the blocks of the
    others but not each other. Tokens whose documents are all connected have no blocks.
    """
    parts = members.groupBy("token", "known").agg(F.count(F.lit(1)).alias("n"))
    tokens = parts.groupBy("token").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("docs")).where("docs > main.n")
    others, mains = F.ceil((F.col("docs") - F.col("main.n")) / BLOCK), F.ceil(F.col("main.n") / BLOCK)
    in_main, turn = F.col("known") == F.col("main.known"), F.xxhash64("doc_id")
    own = F.when(in_main, others + F.pmod(turn, mains)).otherwise(F.pmod(turn, others))
    meets = F.sequence(F.lit(0), F.when(in_main, others).otherwise(others + mains) - 1)
    return (
        members.join(tokens, "token")
        .select("token", "doc_id", "known", own.alias("own"), F.explode(meets).alias("other"))
        .select("token", "doc_id", "known", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the whole ``documents`` table by 3-word shingles at 90% similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=90)
