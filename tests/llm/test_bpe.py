"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.bpe import decode, encode, encoded_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_odd_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n \t x", "I'll we've 'S don't", "<|endoftext|>a<|endoftext|><|endoftext|> b <|endoftext", "Straße é́ 日本語 🤷🏽‍♀️ ½²Ⅷ"]
    texts += ["\x1c\x1d a\x85b c  d​", "\u0000\x07", "a" * 20000, "ab" * 999, " " * 5000 + "x", "0123456789" * 300, "=" * 777]
    texts += ["".join(rng.choice("abcdeehhiillnooprsttuw  '.") for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 700), rng.randrange(0x300, 0xD000)])) for _ in range(200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
    docs = docs.selectExpr("doc_id", "body", "'x' AS ids", "1 AS text")
    library = Tokenizer.from_file(FILE)
    rows = decode(encode(docs, FILE, text="body"), FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_ids_that_split_characters(spark):
    rows = spark.createDataFrame([([162, 245, 11, None, 99999],), (None,), ([],)], "ids array<int>")
    library = Tokenizer.from_file(FILE)
    assert [r.text for r in decode(rows, FILE).collect()] == [library.decode([162, 245, 11]), "", ""]


def test_whole_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    library = Tokenizer.from_file(FILE)
    texts = dict(docs.select("doc_id", "text").collect())
    for row in encoded_documents(docs).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_pieces_in_use_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    with open(FILE, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    worked_out = []
    monkeypatch.setattr(vocabulary, "encoded", lambda piece: worked_out.append(piece) or b"1234")
    vocabulary.encode("".join(f" the {'x' * n}" for n in range(1, 100)))
    assert worked_out.count(" the") == 1
    assert len(worked_out) == 100
    assert len(vocabulary) + len(vocabulary.earlier) <= 20
