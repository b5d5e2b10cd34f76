"""Prepare the ``documents`` table for training: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run`` writes as Parquet
and reads again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from starmart.plans.context import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity score rejects; texts without a match stay, null ones too."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    name = f"score_{uuid.uuid4().hex}"
    return toxicity.score(docs, model, name=name).where(F.col(name) < toxicity.THRESHOLD).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group: five-word shingles, 80% in common.

    Of rows that repeat one id and text, one stays. Documents without words or without an id are in no
    group and all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"), shingle=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars``, where there is one, up to date."""
    found = personal_data.find_personal_data(docs.select("text", F.struct("*").alias("row")))
    text = F.when(F.size("spans") > 0, personal_data.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    changed = found.select("row", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source's words come near its target.

    Documents are told apart by id and text, so those without an id take part like all others. Documents
    without words are left out.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    mixed = mixing.mix_by_source(docs.select(key.alias("doc_id"), "text", "source")).where("taken > 0")
    times = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("times"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(times, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is kept in the session's shared folder."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
