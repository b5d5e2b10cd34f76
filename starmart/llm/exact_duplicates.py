"""Exact duplicates by sorting contents: equal texts become neighbours and are compared in full.

Texts without their white space are range-partitioned at splitters that Spark samples, and sorted
there. A splitter holds the first characters of a text and a hash of all of it: a bounded size even
for very long texts, and texts with a common beginning still spread. Hashes only decide where a text
goes; texts count as equal when all their characters are. A text that many documents hold is dealt
to several runs of the sort, whose few heads are compared in full once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What does not count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"
#: Characters of a text that take part in splitters.
HEAD = 32
#: A run holds about one in so many documents, but not less than RUN_ROWS.
RUNS = 10_000
RUN_ROWS = 1_000


def normalise(text: Column) -> Column:
    """The text without ignored characters; null becomes empty."""
    return reduce(lambda done, c: F.replace(done, F.lit(c), F.lit("")), IGNORED, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts the one with the longest original text is kept, then the one with the
    smallest id, nulls last. Null texts equal empty ones. Of rows that repeat one id and text, one
    is kept. Other columns are not read. An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    content = normalise(F.col("text"))
    mark = F.xxhash64(content)
    # At most RUNS texts are this frequent, so their hashes can go to every task.
    per_run = max(docs.count() // RUNS, RUN_ROWS)
    frequent = docs.groupBy(mark.alias("mark")).count().where(F.col("count") > per_run)
    frequent = frequent.select("mark", F.ceil(F.col("count") / per_run).alias("runs"))

    rows = docs.select(
        content.alias("content"),
        mark.alias("mark"),
        F.struct(
            (-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"),
            F.col("doc_id").isNull().alias("no_id"),
            "doc_id",
        ).alias("doc"),
    )
    run = F.when(F.col("runs").isNotNull(), F.pmod(F.xxhash64("doc.doc_id"), F.col("runs"))).otherwise(-1)
    rows = rows.join(F.broadcast(frequent), "mark", "left").withColumn("run", run)
    key = [F.substring("content", 1, HEAD).alias("head"), "mark", "run"]
    rows = rows.select(*key, "content", "doc").repartitionByRange("head", "mark", "run")
    # The range partitioning already holds equal contents of a run together: no further shuffle.
    runs = rows.groupBy("head", "mark", "run", "content").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    runs = runs.select(
        "docs",
        F.size("docs").cast("long").alias("size"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("run") >= 0, F.col("content")).alias("shared"),
    ).checkpoint()

    whole = runs.where("shared IS NULL").withColumn("best", F.col("docs")[0])
    parts = runs.where("shared IS NOT NULL")
    heads = parts.groupBy("shared").agg(F.min(F.col("docs")[0]).alias("best"), F.sum("size").alias("all"))
    parts = parts.join(heads, "shared").withColumn("size", F.col("all"))
    columns = ["docs", "size", "text_sha256", "best"]
    each = whole.select(columns).unionByName(parts.select(columns)).select("*", F.posexplode("docs").alias("at", "doc"))
    return each.select(
        "doc.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        ((F.col("at") == 0) & (F.col("doc") == F.col("best"))).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of the ``documents`` table stays for each of its rows."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
