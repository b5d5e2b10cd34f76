"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Per language and source, a minimum-covariance-determinant estimate describes ordinary documents.
Of those that pass the fixed limits, the half closest to the current centre is averaged again and
again, from several starts, and the half with the smallest covariance determinant is kept. So odd
documents shape neither centre nor spread while they are fewer than half. All documents near that
centre then give the final estimate, and one whose transformed statistics lie too far from it is
rejected. All estimates are grouped sums over narrow rows; a group of any size is summed before it
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.words import SPACE, mix64, slices, split_words, text_buffers, windows

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
BLANK = " \t\n\v\f\r"

#: Share of a group that shapes its estimate.
CORE = 0.5
#: Averaging rounds of every start; the best one goes on until its determinant stops falling.
ROUNDS = 3
#: A core covariance times this estimates that of all ordinary documents (normal data, five statistics).
CONSISTENCY = 1.9
#: The squared distance within which documents shape the final estimate: 97.5% of normal data, and the factor for these.
NEAR, NEAR_CONSISTENCY = 12.8, 1.06
#: The squared distance beyond which a document is rejected.
CUTOFF = 60.0
#: Documents' worth of weight that the estimate over all groups has in each group's own.
SHARED_WEIGHT = 50.0
#: Least standard deviation of each transformed statistic, so that groups without any variation reject no small one.
LEAST_SPREAD = [0.5, 0.5, 0.1, 0.1, 0.1]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, and per row ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` words
    in five-word windows that occur twice or more in the text. Null texts count as empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = docs.drop(text, *names)
    columns = others.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            column, rows = part.column(text), part.num_rows
            words = split_words(column)
            data, offsets = text_buffers(column)

            def per_text(hit: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))[offsets])

            first, keys = windows(words, 5)
            own = mix64(keys + mix64(words.row[first]))
            _, of, counts = np.unique(own, return_inverse=True, return_counts=True)
            covered = np.zeros(len(words.row) + 1, np.int64)
            again = first[counts[of] > 1]
            np.add.at(covered, again, 1)
            np.add.at(covered, np.minimum(again + 5, len(words.row)), -1)
            lines = ([x for x in (t or "").split("\n") if x.strip(BLANK)] for t in column.to_pylist())
            found = [
                np.bincount(words.row, minlength=rows),
                per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
                per_text(SYMBOLS[data]),
                np.array([len(x) - len(set(x)) for x in lines], np.int64),
                np.bincount(words.row[np.cumsum(covered)[:-1] > 0], minlength=rows),
            ]
            kept = [part.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in found)], [*columns, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema), *(f"{n} long" for n in names)])
    return docs.select(*columns, F.col(text).cast("string").alias(text)).mapInArrow(run, schema)


def _vector() -> list[Column]:
    """The statistics, made comparable between short and long texts and roughly symmetric."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.least(F.col("word_chars") / words, F.lit(1000.0)),
        F.log1p(F.col("n_symbols") / words) * 3,
        F.log1p(F.col("n_dup_lines")) / F.log1p(words) * 2,
        F.sqrt(F.col("n_repeat_words") / words),
    ]


SIZE = len(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _starts(rows: DataFrame) -> DataFrame:
    """First cores, numbered by ``start``: whole groups, what lies near all medians, and both halves by each statistic."""
    x = [F.col("x")[i] for i in range(SIZE)]
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, v in enumerate(x)))
    low, middle, high = ([F.col(f"q{i}")[k] for i in range(SIZE)] for k in range(3))
    near = reduce(Column.__and__, (F.abs(v - m) <= b - a + s for v, a, m, b, s in zip(x, low, middle, high, LEAST_SPREAD, strict=True)))
    cores = [F.lit(True), near, *(v <= m for v, m in zip(x, middle, strict=True)), *(v >= m for v, m in zip(x, middle, strict=True))]
    start = F.explode(F.array_compact(F.array(*(F.when(c, F.lit(k)) for k, c in enumerate(cores)))))
    return rows.join(quartiles, "group").select("group", "x", start.alias("start"))


def _estimates(core: DataFrame, consistency: float = CONSISTENCY) -> DataFrame:
    """Centre, inverse covariance and log determinant of each group's core by start, drawn towards those of all groups."""
    x = [F.col("x")[i] for i in range(SIZE)]
    sums = [F.count(F.lit(1)).alias("n"), F.array(*(F.sum(v) for v in x)).alias("s"), F.array(*(F.sum(x[i] * x[j]) for i, j in _PAIRS)).alias("q")]
    groups = core.groupBy("group", "start").agg(*sums)
    whole = core.groupBy("start").agg(*(c.alias(f"all_{n}") for c, n in zip(sums, "nsq", strict=True)))

    def moments(n: float, s: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        square = np.zeros((SIZE, SIZE))
        for (i, j), value in zip(_PAIRS, q, strict=True):
            square[i, j] = square[j, i] = value
        mean = s / n
        return mean, square / n - np.outer(mean, mean)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, inverses, determinants = [], [], []
            for r in batch.to_pylist():
                mean, spread = moments(r["n"], np.array(r["s"]), np.array(r["q"]))
                all_mean, all_spread = moments(r["all_n"], np.array(r["all_s"]), np.array(r["all_q"]))
                own = r["n"] / (r["n"] + SHARED_WEIGHT)
                spread = own * spread + (1 - own) * all_spread
                spread = consistency * spread + np.diag(np.square(LEAST_SPREAD))
                inverse = np.linalg.inv(spread)
                centres.append(own * mean + (1 - own) * all_mean)
                inverses.append([inverse[i, j] * (1 if i == j else 2) for i, j in _PAIRS])
                determinants.append(float(np.linalg.slogdet(spread)[1]))
            vectors = (pa.array(v, pa.list_(pa.float64())) for v in (centres, inverses))
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("start"), *vectors, pa.array(determinants, pa.float64())],
                ["group", "start", "centre", "inverse", "determinant"],
            )

    schema = "group long, start int, centre array<double>, inverse array<double>, determinant double"
    return groups.join(F.broadcast(whole), "start").mapInArrow(solve, schema)


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distances of all rows, for every start; groups without a core have none."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    total = reduce(Column.__add__, (F.col("inverse")[k] * away[i] * away[j] for k, (i, j) in enumerate(_PAIRS)))
    return rows.join(estimates, "group", "left").withColumn("distance", total).drop("centre", "inverse", "determinant")


def _core(rows: DataFrame) -> DataFrame:
    """The closest rows of each group and start, as many as the share ``CORE`` and what ties with the last in a fine histogram."""
    binned = rows.withColumn("bin", F.floor(F.log2(F.col("distance") + 1e-3) * 32))
    order = Window.partitionBy("group", "start").orderBy("bin")
    counts = binned.groupBy("group", "start", "bin").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(order) - F.col("n")
    all_of = F.sum("n").over(Window.partitionBy("group", "start"))
    last = counts.withColumn("in_core", before < CORE * all_of).where("in_core").groupBy("group", "start").agg(F.max("bin").alias("last"))
    return binned.join(last, ["group", "start"]).where("bin <= last")


def _ordinary(rows: DataFrame) -> DataFrame:
    """The final estimate of each group: that of all rows near the core with the smallest determinant."""
    rows = rows.select("group", "x")
    found = _estimates(_starts(rows)).checkpoint()
    for _ in range(ROUNDS):
        found = _estimates(_core(_distances(rows, found))).checkpoint()
    of_best = F.min_by(F.struct("centre", "inverse", "determinant"), F.struct("determinant", "start")).alias("best")
    best = found.groupBy("group").agg(of_best).select("group", F.lit(0).alias("start"), "best.*").checkpoint()
    total = best.agg(F.sum("determinant")).first()[0]
    while total is not None:
        after = _estimates(_core(_distances(rows, best))).checkpoint()
        lower = after.agg(F.sum("determinant")).first()[0]
        if lower > total - 0.01:
            break
        best, total = after, lower
    return _estimates(_distances(rows, best).where(F.col("distance") <= NEAR), NEAR_CONSISTENCY)


def quality_verdicts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Per row of ``docs``: its id, the five text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20% of them in repeated five-word windows. Null
    and empty texts fail. A null language or source is a group value of its own. ``distance`` is
    null where no document of the group passes the fixed limits. Further columns are ignored.
    """
    rows = text_statistics(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.struct(lang, source)).alias("group"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("x", F.array(*_vector())).checkpoint()
    estimates = _ordinary(rows.where(~F.col("base_failed")))
    far = F.coalesce(F.col("distance") > CUTOFF, F.lit(False))
    return _distances(rows, estimates).withColumn("kept", ~F.col("base_failed") & ~far).drop("x", "group", "start")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
