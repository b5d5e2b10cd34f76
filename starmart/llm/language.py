"""The language of web pages, by fusing evidence from text, markup and address.

Four independent pieces of evidence multiply, as log-odds per language: letter runs of the visible
text, against counts from documents of known language; the language that the markup declares, as
far as declarations agree with texts in this corpus; the language that goes with the suffix of the
address; and the languages of the page's host. Host counts are smoothed towards those of its parent
domain, and these towards the whole corpus, so rare hosts lean on what is known above them. What an
address tells about a page comes from other pages only: the page's own text is taken out of all sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import slices, text_buffers

#: Counters of letter runs per language; runs that share one are counted together.
CELLS = 1 << 15
#: Pages' worth of weight that the level above has in the counts of a host, domain or suffix.
PRIOR_WEIGHT = 5.0
#: Runs of three bytes overlap, so together they tell less than their number; the text's log-odds are divided by this.
DEPENDENCE = 3.0
HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z0-9#]+;"


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every run of three bytes of lower-cased texts."""
    data, offsets = text_buffers(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    wide = data.astype(np.int64)
    cell = (wide[:-2] * 961 + wide[1:-1] * 31 * 7 + wide[2:] * 13 * 5) * 2654435761 % (1 << 32) >> 17 if len(wide) > 2 else wide[:0]
    inside = row[: len(cell)] == row[2 : 2 + len(cell)]
    return row[: len(cell)][inside], cell[inside]


def letter_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-probability of each cell in each; counts come from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            row, cell = _runs(part.column("text"))
            codes = part.column("lang").dictionary_encode()
            code = np.asarray(codes.indices, dtype=np.int64)[row]
            for k, name in enumerate(codes.dictionary.to_pylist()):
                held[name] = held.get(name, 0) + np.bincount(cell[code == k], minlength=CELLS)
        for name, counts in held.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "cell", "n"])

    known = docs.select(F.lower(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sums = known.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows = sums.collect()  # at most CELLS rows a language
    names = sorted({r.lang for r in rows})
    counts = np.full((len(names), CELLS), 0.5)
    for r in rows:
        counts[names.index(r.lang), r.cell] += r.n
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)) if names else counts


def _sums(pages: DataFrame, key: str, sizes: int) -> DataFrame:
    """Per value of ``key``, the pages and the sum of each language's shares in their texts."""
    sums = F.array(*(F.sum(F.col("by_text")[i]) for i in range(sizes)))
    return pages.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias(f"{key}_sums"), F.count(F.lit(1)).alias(f"{key}_n"))


def _smoothed(key: str, above: Column) -> Column:
    """The share of each language in the other pages of a page's ``key``, drawn towards the shares ``above`` it."""
    others = F.zip_with(f"{key}_sums", "by_text", lambda s, own: s - own)
    shares = F.zip_with(others, above, lambda s, a: (s + a * PRIOR_WEIGHT) / (F.col(f"{key}_n") - 1 + PRIOR_WEIGHT))
    return F.when(F.col(key).isNotNull(), shares).otherwise(above)


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``lang``, its probability ``score``, ``declared`` and ``host``.

    ``docs`` has texts of known language (``text``, ``lang``). A page without text, address or
    declaration is judged by the rest; with none of them, by how common languages are. Without any
    known language, ``lang`` and ``score`` are null. Further columns are ignored.
    """
    names, model = letter_counts(docs)
    html, url = F.coalesce("html", F.lit("")), F.lower(F.coalesce("url", F.lit("")))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    host = F.nullif(F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))
    rows = pages.select(
        "page_id",
        F.nullif(declared, F.lit("")).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_replace(html, HIDDEN, " ")).alias("text"),
    )
    if not names:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("score"), "declared", "host")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, cell = _runs(part.column("text"))
            odds = np.stack([np.bincount(row, weights=of[cell], minlength=part.num_rows) for of in sent.value], axis=1) / DEPENDENCE
            odds -= odds.max(axis=1, keepdims=True)
            shares = np.exp(odds)
            shares /= shares.sum(axis=1, keepdims=True)
            arrays = [pa.array(list(x), pa.list_(pa.float64())) for x in (odds, shares)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], [*part.schema.names[:-1], "odds", "by_text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    judged = rows.mapInArrow(
        judge, f"page_id {kind}, declared string, host string, domain string, suffix string, odds array<double>, by_text array<double>"
    ).checkpoint()

    size, languages = len(names), F.array(*map(F.lit, names))
    everywhere = judged.agg(*(F.sum(F.col("by_text")[i]) for i in range(size))).first()
    total = sum(x or 0 for x in everywhere) + size
    overall = F.array(*((F.lit((x or 0.0) + 1) - F.col("by_text")[i]) / (total - 1) for i, x in enumerate(everywhere)))
    texts = judged
    for key in ("domain", "suffix", "host"):
        judged = judged.join(_sums(texts, key, size), key, "left")
    judged = judged.withColumn("overall", overall)
    judged = judged.withColumn("suffix_shares", _smoothed("suffix", F.col("overall"))).withColumn("prior", _smoothed("domain", F.col("overall")))
    judged = judged.withColumn("prior", _smoothed("host", F.col("prior")))

    says = F.array_position(languages, F.col("declared")).cast("int")
    right = judged.where(says > 0).agg(F.sum(F.get("by_text", says - 1)), F.count(F.lit(1))).first()
    trust = ((right[0] or 0) + 1) / (right[1] + 2)
    lie = (1 - trust) / max(1, size - 1)
    evidence = F.transform(
        F.arrays_zip("odds", "prior", F.col("suffix_shares").alias("suffix"), F.col("overall").alias("all"), languages.alias("lang")),
        lambda r: F.struct(
            (
                r["odds"]
                + F.log(r["prior"])
                + F.log(r["suffix"] / r["all"])
                + F.when(says > 0, F.log(F.when(r["lang"] == F.col("declared"), trust).otherwise(lie))).otherwise(0.0)
            ).alias("odds"),
            r["lang"].alias("lang"),
        ),
    )
    fused = judged.select("page_id", "declared", "host", evidence.alias("evidence")).withColumn("best", F.array_max("evidence"))
    score = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.exp(e["odds"] - F.col("best.odds")))
    return fused.select("page_id", F.col("best.lang").alias("lang"), score.alias("score"), "declared", "host")


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of the ``pages`` table, learned from the ``documents`` table."""
    return page_languages(spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))
