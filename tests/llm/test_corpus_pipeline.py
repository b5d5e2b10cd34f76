"""The corpus pipeline end to end, and each stage's decisions."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(5000, None, None, None, None), (5001, "", None, None, 0), (None, "a b c", "en", "src0", 5)]
    odd += [(5002, "copied text " + "of some words " * 3 + "é" * 200000, "en", "src1", 9)] * 2
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        counts.append(docs.count())
        assert name == "encoding" or docs.columns == columns
        if name == "near duplicates":
            assert docs.where("doc_id IN (5000, 5001) OR doc_id IS NULL").count() == 3
            assert docs.where("doc_id = 5002").count() == 1
        if name == "personal data":
            assert docs.where(F.col("text").rlike(r"@mail\d|\+1 \(\d{3}\) 555")).count() == 0
            assert docs.where("n_chars != length(text)").count() == 0
    assert docs.where("size(ids) = 0").count() == 0
    toxic, near, private = counts[1:4]
    assert counts[0] * 0.9 < toxic < counts[0] and near < toxic and private == near


def test_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_documents_without_ids_and_clashing_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["copy", "times", "certain", "spans", "row", "key", "taken", "size"]
    rows = [(None if i % 2 else i, f"text number {i} mailto a{i}@b.org", "src", *"abcdefgh") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", *names]
        assert sorted({tuple(r)[3:] for r in docs.collect()}) == [tuple("abcdefgh")]
        assert docs.where("doc_id IS NULL").count() == 30 == docs.where("doc_id IS NOT NULL").count(), name
    assert docs.where("text LIKE '%@%'").count() == 0
