"""Toxicity by a weighted grammar of clauses rather than by single words.

Small finite-state transducers read the words of a clause: they track a person addressed, a negation,
reported speech, and how much of a threat is there: an intent, a harmful act after it, and a person.
Composed into one machine, they tell in which reading each insult stands (plain, aimed at someone,
negated or reported) and where ordinary words make up a threat. A document's score adds up its
matched clauses, each reading with its own factor.

The insult vocabulary, as word beginnings with weights, and the factors are learned from labelled
documents. At most ``SAMPLE`` labelled documents are used, chosen by a hash of their ids.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.near_duplicates import shingles
from starmart.llm.words import mix64, slices, split_words

#: Labelled documents that a fit uses at most, on average.
SAMPLE = 15_000
#: Word beginnings kept at most, the most telling ones first.
VOCABULARY = 20_000
#: Lengths of the word beginnings to learn; whole words are learned as well.
SHORTEST, LONGEST = 4, 9
#: Evidence (a log-likelihood ratio) that a beginning must have, by far more than chance finds among a million.
EVIDENCE = 24.0
#: How near copies among the labelled texts are told: smallest hashes that must agree together, and tries.
TOGETHER, TRIES = 4, 6

#: Words that matter in any corpus, with the weight they have until labels say more.
INSULTS = dict.fromkeys("idiot moron stupid loser scum trash worthless pathetic disgusting clown imbécile connard idiota estúpido trottel dummkopf".split(), 3.0)
THREATS = dict.fromkeys("kill hurt destroy punch strangle tuer frapper matar golpear töten schlagen".split(), 1.0)
TARGETS = frozenset("you your yours u he she they him her them du dich dir dein ihr euch tu te toi vous ton votre tú ti usted ustedes".split())
NEGATIONS = frozenset("not no never isn't aren't don't without nicht kein keine nie pas jamais sans nunca jamás sin".split())
INTENTS = frozenset("will i'll we'll gonna going shall werde werden vais allons voy vamos".split())
HARMS = frozenset(
    "kill hurt destroy punch strangle beat stab shoot burn bleed smash crush choke suffer tuer frapper saigner brûler souffrir"
    " matar golpear sangrar quemar sufrir töten schlagen verletzen bluten leiden".split()
)
REPORTS = frozenset("said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())

READINGS = ("plain", "aimed", "negated", "reported", "threat")
#: Words as the grammar sees them: insult, target, negation, report, intent, harmful act, both harmful and insulting, other.
SYMBOLS = "ITNRWHBO"
#: The weight of a threat made of ordinary words.
THREAT = 3.0
#: Words over which a target or a negation reaches.
REACH = 3
WORD = re.compile(r"[^\W\d_](?:[^\W\d_]|['’](?=[^\W\d_]))*")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def _fading(symbol: str) -> dict[tuple[int, str], int]:
    """A transducer whose state says for how many more words ``symbol`` still holds."""
    moves = {(state, other): max(0, state - 1) for state in range(REACH + 1) for other in SYMBOLS}
    return moves | {(state, symbol): REACH for state in range(REACH + 1)}


def _lasting(symbol: str) -> dict[tuple[int, str], int]:
    """A transducer that stays in state 1 from ``symbol`` to the end of the clause."""
    return {(state, other): int(state or other == symbol) for state in (0, 1) for other in SYMBOLS}


def compose(*machines: dict[tuple[int, str], int]) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The machine that runs all ``machines`` at once, with the states that can be reached from 0."""
    start = (0,) * len(machines)
    moves, left = {}, [start]
    while left:
        state = left.pop()
        for symbol in SYMBOLS:
            after = tuple(m[s, symbol] for m, s in zip(machines, state, strict=True))
            if (state, symbol) not in moves:
                moves[state, symbol] = after
                left.append(after)
    return moves


def _gathering() -> dict[tuple[int, str], int]:
    """A transducer that gathers the parts of a threat in any order, but for the act, which follows the intent: 7 is a whole one."""
    part = {"W": 1, "T": 2, "H": 4, "B": 4}
    return {(state, s): state | (part.get(s, 0) if s not in "HB" or state & 1 else 0) for state in range(8) for s in SYMBOLS}


GRAMMAR = compose(_fading("T"), _fading("N"), _lasting("R"), _gathering())


def read_clause(symbols: Sequence[str]) -> list[tuple[int, str]]:
    """Places and readings of all insults in a clause, and the place where a threat becomes whole."""
    state, readings = (0, 0, 0, 0), []
    for i, symbol in enumerate(symbols):
        aimed, negated, reported, parts = state
        if symbol in "IB":
            aimed = aimed or "T" in symbols[i + 1 : i + 1 + REACH]
            readings.append((i, "reported" if reported else "negated" if negated else "aimed" if aimed else "plain"))
        state = GRAMMAR[state, symbol]
        if state[3] == 7 != parts and not negated and not reported:
            readings.append((i, "threat"))
    return readings


@dataclass(frozen=True)
class Model:
    """Learned word beginnings (whole words end in a blank) with weights, and factors of the readings."""

    beginnings: tuple[tuple[str, float], ...]
    factors: tuple[float, ...]
    offset: float


@lru_cache(maxsize=2)
def _matcher(beginnings: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text in {text.strip() for text, _ in beginnings} | HARMS:
        automaton.add_word(text, len(text))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=2)
def _weights(beginnings: tuple[tuple[str, float], ...]) -> dict[str, float]:
    return dict(beginnings)


def _weight(word: str, weights: dict[str, float]) -> float:
    """The weight of a word: that of the whole word, or else of its longest known beginning."""
    if (whole := weights.get(f"{word} ")) is not None:
        return whole
    return next((weights[word[:k]] for k in range(min(len(word), LONGEST), 0, -1) if word[:k] in weights), 0.0)


def _symbol(word: str, weights: dict[str, float]) -> str:
    if _weight(word, weights):
        return "B" if word in HARMS else "I"
    sets = (("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS), ("W", INTENTS), ("H", HARMS))
    return next((symbol for symbol, words in sets if word in words), "O")


def clause_features(text: str | None, beginnings: tuple[tuple[str, float], ...]) -> list[float]:
    """Per reading, the summed weights of a text's insults and threats; every different word counts once per reading.

    Clauses without an insult or a harmful act are passed over; each other one is read once, whole.
    """
    text, automaton, weights = (text or "").lower(), _matcher(beginnings), _weights(beginnings)
    totals = dict.fromkeys(READINGS, 0.0)
    seen, low, done = set(), 0, 0
    for end, length in automaton.iter(text):
        start = end - length + 1
        if start < done or start and (text[start - 1].isalpha() or text[start - 1] in "'’" and text[start - 2 : start - 1].isalpha()):
            continue
        word = WORD.match(text, start)
        if word is None or _symbol(word[0], weights) not in "IBH":
            continue
        while border := CLAUSE_END.search(text, low, start):
            low = border.end()
        border = CLAUSE_END.search(text, word.end())
        done = border.start() if border else len(text)
        words = WORD.findall(text, low, done)
        for place, reading in read_clause("".join([_symbol(w, weights) for w in words])):
            if (words[place], reading) not in seen:
                seen.add((words[place], reading))
                totals[reading] += THREAT if reading == "threat" else _weight(words[place], weights)
        low = done
    return [min(totals[r], 50.0) for r in READINGS]


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _vocabulary(sample: DataFrame) -> tuple[tuple[str, float], ...]:
    """Word beginnings that labelled toxic documents hold more often than others, with log-odds as weights."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 32 << 20):
            counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                words = set(WORD.findall((text or "").lower()))
                for b in {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)} | {f"{w} " for w in words}:
                    counts[b][toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))], ["beginning", "clean", "toxic"]
            )

    clean_docs, toxic_docs = sample.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not clean_docs or not toxic_docs:
        return tuple((INSULTS | THREATS).items())
    sums = sample.select("text", "toxic").mapInArrow(count, "beginning string, clean long, toxic long")
    sums = sums.groupBy("beginning").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")).where("t >= 3")
    rate = toxic_docs / (clean_docs + toxic_docs)
    share = (F.col("t") / (F.col("t") + F.col("c"))).cast("double")
    evidence = 2 * (F.col("t") * F.log(share / rate) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - rate))).otherwise(0))
    rows = (
        sums.where(share > rate)
        .select("beginning", "t", "c", evidence.alias("evidence"))
        .where(F.col("evidence") >= EVIDENCE)
        .orderBy(F.desc("evidence"), "beginning")
        .limit(VOCABULARY)
        .collect()
    )
    held = {r.beginning: r.t for r in rows}
    longer = defaultdict(int)
    for beginning, t in held.items():
        shorter = beginning.strip() if beginning.endswith(" ") else beginning[:-1]
        longer[shorter] = max(longer[shorter], t)
    odds = {r.beginning: float(np.log((r.t + 0.5) / (toxic_docs + 1)) - np.log((r.c + 2) / (clean_docs + 4))) for r in rows}
    learned = {b: w for b, w in odds.items() if longer[b] < 0.9 * held[b]}  # the longer form says it all
    return tuple(sorted(({f"{w} ": v for w, v in (INSULTS | THREATS).items()} | learned).items()))


def _logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Factors that are never negative and an offset: penalised Newton steps, halved until they help."""
    x = np.column_stack([features, np.ones(len(features))])
    start = np.array([1.0] * features.shape[1] + [-3.0])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - toxic @ z + np.square(w - start).sum() / 2)

    w = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (p - toxic) + w - start)
        for size in 0.5 ** np.arange(20):
            after = w - size * step
            after[:-1] = np.maximum(after[:-1], 0.05)
            if loss(after) < loss(w):
                break
        else:
            break
        w = after
    return tuple(map(float, w[:-1])), float(w[-1])


def _one_of_copies(sample: DataFrame) -> DataFrame:
    """Leave one of each group of near copies, else the words of a text with many copies look telling.

    Two texts count as copies where ``TOGETHER`` smallest hashes of a three-word shingle all agree, in
    any of ``TRIES`` tries: 96% of those with 80% of their shingles in common, 0.1% of those with 10%.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, keys = shingles(split_words(part.column("text"), fold_case=True), 3, part.num_rows)
            there, first = np.unique(row, return_index=True)
            prints = np.zeros((part.num_rows, TRIES), np.uint64)
            for k in range(TRIES * TOGETHER if len(there) else 0):
                smallest = np.minimum.reduceat(mix64(keys ^ mix64(np.array([k + 1]))[0]), first)
                prints[there, k // TOGETHER] = mix64(prints[there, k // TOGETHER] + smallest)
            found = pa.array(list(prints.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("text"), part.column("toxic"), found], ["text", "toxic", "prints"])

    texts = sample.mapInArrow(run, "text string, toxic int, prints array<long>").withColumn("id", F.xxhash64("text")).checkpoint()
    left = texts.select("toxic", "id", "prints")
    for k in range(TRIES):
        left = left.groupBy("toxic", F.col("prints")[k]).agg(F.min(F.struct("id", "prints")).alias("one")).select("toxic", "one.*")
    return texts.join(left, ["toxic", "id"], "left_semi").select("text", "toxic").distinct()


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn from documents whose ``labels`` have ``toxic`` 0 or 1 and are not held out.

    Without both kinds of labels, the general word lists and even factors are used.
    """
    known = labels.select(F.col("doc_id").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, SAMPLE / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    sample = _one_of_copies(own.join(known, "doc_id").select("text", "toxic")).select("text", "toxic").checkpoint()
    beginnings = _vocabulary(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [clause_features(t, beginnings) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.float64()))], ["toxic", "found"])

    rows = sample.mapInArrow(features, "toxic int, found array<double>").collect()  # a few numbers per sampled document
    if len({r.toxic for r in rows}) < 2:
        return Model(beginnings, (1.0, 1.2, 0.5, 0.5, 1.2), -3.0)
    return Model(beginnings, *_logistic(np.array([r.found for r in rows]), np.array([r.toxic for r in rows], float)))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a further column ``name`` from 0 to 1, higher for texts that are likelier toxic.

    Null and empty texts get the score of a text without any match. A column that is already
    called ``name`` is replaced.
    """
    columns = [c for c in docs.columns if c != name]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted = sent.value
            found = np.array([clause_features(t, fitted.beginnings) for t in batch.column(text).to_pylist()]).reshape(-1, len(READINGS))
            sums = found @ np.array(fitted.factors) + fitted.offset
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], [*columns, name]
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != name), f"`{name}` double"])
    return docs.mapInArrow(run, schema)


#: The score from which a document counts as toxic.
THRESHOLD = 0.3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of the ``documents`` table with a model fitted to its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model, name="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
