"""Group spelling variants: words one edit apart, the rarer leaning on the far more frequent.

Letters are hashed to a few symbols. Over so small an alphabet, all words one edit away from a reduced
word can be listed, and every pair of near words meets there: reducing two words one edit apart gives
two that are equal or one edit apart. Each word's list is joined to the reduced vocabulary, and the
pairs found are verified on their original letters. Reduced words are handled as 64-bit hashes; a clash
only brings up another pair to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.crc import crc32
from starmart.llm.words import mix64, slices, text_buffers

#: Symbols that letters are hashed to. More make longer lists and fewer pairs to verify.
SYMBOLS = 12
#: A word leans on a near one that is at least so many times as frequent.
TIMES = 10
#: Bytes of words whose forms are listed at once.
PART_BYTES = 1 << 16
#: One in so many words of a document loses a letter, see ``word_counts``.
EVERY = 31


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a slice of texts with A-Z as a-z, and row, start and end of each run of A-Z, a-z and U+00C0-U+00FF."""
    data, offsets = text_buffers(texts)
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)
    wide = data == 0xC3  # the first byte of each character from U+00C0 to U+00FF, and of no other
    inside = wide | ((data >= ord("a")) & (data <= ord("z")))
    inside[1:] |= wide[:-1]
    inside = np.concatenate(([False], inside, [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return data, np.searchsorted(offsets, start, side="right") - 1, start, end


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2, every: int = EVERY) -> DataFrame:
    """``word`` and ``n`` of the words of ``docs`` (``doc_id``, ``text``) that are long and frequent enough.

    Where ``every`` divides the checksum of ``<doc_id>:<word>``, the word lacks the letter that the
    checksum points to: a fixed share of misspellings, alike on every run. 0 leaves all words as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, row, start, end = letter_runs(part.column("text"))
            words = _cut_out(data, start, end)
            if every:
                ids = [b"%s:" % str(i).encode() if i is not None else b":" for i in part.column("doc_id").to_pylist()]
                flat, at = text_buffers(pa.array(ids, pa.binary()).cast(pa.string()))
                sums = crc32(data, start, end, crc32(flat, at[:-1], at[1:])[row])
                hit = np.flatnonzero(sums % np.uint32(every) == 0)
                cut = [_without(w, int(h)) for w, h in zip(words.take(pa.array(hit)).to_pylist(), sums[hit], strict=True)]
                kept = np.ones(len(words), dtype=bool)
                kept[hit] = False
                words = pa.concat_arrays([words.filter(pa.array(kept)), pa.array(cut, pa.large_string())])
            words = words.filter(pc.greater_equal(pc.utf8_length(words), least_length))
            totals = words.value_counts()
            yield pa.RecordBatch.from_arrays([totals.field(0).cast(pa.string()), totals.field(1)], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as an array of strings."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    np.subtract.at(inside, end, 1)
    held = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(held))


def _without(word: str, number: int) -> str:
    at = number % len(word)
    return word[:at] + word[at + 1 :]


def neighbourhood(words: pa.Array, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's reduced form as a hash; then word number and hash of the forms one edit away.

    Of two opposite edits one is listed: a symbol is deleted, not inserted, and replaced by a later one.
    Of any two forms one edit apart, exactly one lists the other, and once.
    """
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    reduced = mix64(points) % np.uint64(symbols) + np.uint64(1)
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    first = np.concatenate(([0], np.cumsum(length)))[:-1]
    own, of, forms = np.zeros(len(words), np.uint64), [], []
    for n in np.unique(length[length > 0]):
        number = np.flatnonzero(length == n)
        grid = reduced[first[number][:, None] + np.arange(n)]
        # A form hashes to the sum of symbol x key of its place, so without a symbol all later ones move up.
        place = mix64(np.arange(n) + 77) | np.uint64(1)
        own[number] = whole = (grid * place).sum(axis=1, dtype=np.uint64)
        moved = grid[:, 1:] * (place[1:] - place[:-1])
        moved = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        moved = np.concatenate((moved, np.zeros((len(number), 1), np.uint64)), axis=1)
        found = [whole[:, None] - grid * place - moved]
        use = [np.concatenate((grid[:, 1:] != grid[:, :-1], np.ones((len(number), 1), dtype=bool)), axis=1)]
        for more in range(1, symbols):
            found.append(whole[:, None] + np.uint64(more) * place)
            use.append(grid + np.uint64(more) <= symbols)
        found, use = np.concatenate(found, axis=1), np.concatenate(use, axis=1)
        of.append(np.repeat(number, use.sum(axis=1)))
        forms.append(found[use])
    if not of:
        return own, np.zeros(0, np.int64), own[:0]
    return own, np.concatenate(of), np.concatenate(forms)


def letter_sets(words: pa.Array) -> np.ndarray:
    """Each word's letters as bits of one number: an edit changes two bits at most."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    sets = np.zeros(len(words), np.uint64)
    np.bitwise_or.at(sets, row, np.uint64(1) << (mix64(points + 5) % np.uint64(64)))
    return sets.view(np.int64)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of ``words`` one inserted, deleted or replaced character apart, both ways round.

    ``words`` has a fixed ``id`` from 0, ``word`` and ``n``; the pairs have ``id``, ``near`` and ``near_n``. Lists
    hold ids, not words, so that a very long word does not repeat for each of its forms.
    """

    def listed(whole: bool):
        def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "word", PART_BYTES):
                word = part.column("word")
                form, of, around = neighbourhood(word, symbols)
                ids, letters = np.asarray(part.column("id")), letter_sets(word)
                if whole:
                    # Words of equal form find each other from both sides: negative ids tell them apart.
                    ids, letters = np.concatenate((ids[of], ~ids)), np.concatenate((letters[of], letters))
                    form = np.concatenate((around, form))
                columns = [pa.array(ids), pa.array(letters), pa.array(form.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "letters", "form"])

        return forms

    schema = "id long, letters long, form long"
    left = words.select("id", "word").mapInArrow(listed(True), schema)
    right = words.select("id", "word").mapInArrow(listed(False), schema)
    right = right.select(F.col("id").alias("other"), F.col("letters").alias("others"), "form")
    once = "(id >= 0 OR ~id < other) AND bit_count(letters ^ others) <= 2"
    pairs = left.join(right.hint("shuffle_hash"), "form").where(once).selectExpr("IF(id < 0, ~id, id) AS id", "other")
    one, two = (words.select(F.col("id").alias(i), F.col("word").alias(w), F.col("n").alias(n)) for i, w, n in (("id", "word", "n"), ("other", "near", "near_n")))
    pairs = pairs.join(two, "other").join(one, "id").where(F.levenshtein("word", "near", 1) == 1)
    ends = F.inline(F.array(F.struct("id", "near", "near_n"), F.struct(F.col("other").alias("id"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(ends)


def variants(words: DataFrame, times: int = TIMES, symbols: int = SYMBOLS) -> DataFrame:
    """Per row of ``words`` (distinct ``word``, ``n``): ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one edit away (ties: the smallest) if it is at least ``times`` as
    frequent, and ``root`` the word that following forms ends at.
    """
    words = words.select("word", "n", F.monotonically_increasing_id().alias("id")).checkpoint()
    best = near_words(words, symbols).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarer"), "near")).alias("best")
    )
    lean = -F.col("best.rarer") >= times * F.col("n")
    out = words.join(best, "id", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(lean, F.col("best.near")).alias("form"),
        F.when(lean, -F.col("best.rarer")).alias("form_n"),
    ).checkpoint()

    # Each step is to a word at least ``times`` as frequent, so the counts bound a chain's length.
    most, steps, reached = out.agg(F.max("n")).first()[0] or 0, 0, 1
    while reached < most:
        steps, reached = steps + 1, reached * times
    roots, walked = out.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while walked < steps:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        walked *= 2
    out = out.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return out.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The variants among the words of all texts; null texts have none, a null id counts as an empty one."""
    return variants(word_counts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of the ``documents`` table."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
