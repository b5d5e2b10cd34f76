"""Page languages: accuracy on held-out texts, and pages with parts missing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm.language import page_languages


def test_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 100")
    held_out = docs.where("doc_id % 4 = 0")
    pages = held_out.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"))
    out = page_languages(pages, docs.where("doc_id % 4 != 0")).join(held_out.withColumnRenamed("lang", "true"), F.col("doc_id") == F.col("page_id"))
    right, all_of = out.agg(F.sum((F.col("lang") == F.col("true")).cast("int")), F.count(F.lit(1))).first()
    assert all_of == held_out.count() and right / all_of > 0.95


def test_missing_parts(spark):
    docs = spark.createDataFrame([("the and of the water is", "en"), ("der und die das wasser ist", "de"), (None, "de"), ("x", None)], "text string, lang string")
    german = [(i, "http://a.beispiel.de/x", "<html lang='de'><script>the and the</script><p>und das wasser", "x") for i in range(20)]
    odd = [(100, "http://b.beispiel.de/", None, "x"), (101, None, "<html lang=en>", None), (102, None, None, None), (102, "", "", None), (103, "http://x.org", "the water is the water", "x"), (None, "?", "<" * 9999, "x")]
    pages = spark.createDataFrame(german + odd, "page_id long, url string, html string, lang string")
    out = page_languages(pages, docs).collect()
    got = {r.page_id: r.lang for r in out}
    assert len(out) == len(german + odd) and all(0 < r.score <= 1 for r in out)
    assert got[0] == got[100] == "de" and got[103] == "en"
    assert all(r.lang is None for r in page_languages(pages, docs.limit(0)).collect())
    assert page_languages(pages.limit(0), docs).collect() == []


def test_own_text_is_no_evidence_from_the_address(spark):
    docs = spark.createDataFrame([("the and of the water is", "en"), ("der und die das wasser ist", "de")], "text string, lang string")
    # The only page of its host, domain and suffix is judged like one without an address.
    rows = [(1, "http://www.alone.example/", "und the"), (2, None, "und the"), (3, "http://a.org/", "the water"), (4, "http://a.org/b", "und the")]
    got = {r.page_id: r for r in page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert got[1].lang == got[2].lang and abs(got[1].score - got[2].score) < 1e-9

    def english(r):
        return r.score if r.lang == "en" else 1 - r.score

    assert english(got[4]) > english(got[1])
