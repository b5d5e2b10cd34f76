"""Byte-pair encoding and decoding with the vocabulary of a published byte-level tokenizer file.

Encoding is exact yet needs no merge loop. For each piece of text an Aho-Corasick automaton finds
the longest token that starts at every byte. The encoder takes that token if merging would leave
the border to the previous token alone, which the table of merges tells; else it tries the token's
next shorter prefix, and steps back where none fits. A position that failed is never tried again,
so the time is linear in the piece's length. Decoding copies byte ranges out of one string that
holds all tokens, found through a table of offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import ranges, slices

#: How byte-level tokenizers cut a text into pieces before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: After so many new pieces a worker forgets those that it has not met since the last time.
REMEMBERED = 100_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that tokenizer files write for each byte, as letter -> byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary(dict):
    """Pieces already encoded, as little-endian 32-bit ids; encodes further ones when asked for them.

    Inside, a token's number is its merge rank: bytes first, then merges in order.
    """

    def __init__(self, source: str):
        super().__init__()
        data, letters = json.loads(source), _byte_letters()
        model = data["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        names = [*letters, *(a + b for a, b in merges)]
        number = {name: n for n, name in reversed(list(enumerate(names)))}
        self.ids = np.array([model["vocab"][name] for name in names], dtype="<i4")
        self.parts = [(n, n) for n in range(256)] + [(number[a], number[b]) for a, b in merges]
        self.merged = {pair: 256 + n for n, pair in reversed(list(enumerate(self.parts[256:])))}
        self.packed = [i.tobytes() for i in self.ids]
        self.earlier: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.texts = [bytes(map(letters.__getitem__, name)).decode("latin-1") for name in names]
        self.lengths = list(map(len, self.texts))
        known = {text: n for n, text in reversed(list(enumerate(self.texts)))}
        self.shorter = [next((known[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in known), -1) for t in self.texts]
        self.matcher = ahocorasick.Automaton()
        for text, n in known.items():
            self.matcher.add_word(text, (n, len(text)))
        self.matcher.make_automaton()

        self.added = {t["content"]: t["id"] for t in data.get("added_tokens") or []}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Undo their merges from the last one on; if a token across the border could have been
        merged before the merge just undone, the border would not have lasted.
        """
        limit = len(self.parts)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right and left >= 256:
                limit, left = left, self.parts[left][1]
            elif right >= 256:
                limit, right = right + 1, self.parts[right][0]
            else:
                return True

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        ids = self[piece] = self.earlier.pop(piece, None) or self.encoded(piece)
        return ids

    def encoded(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        size, lengths, shorter, pairs = len(text), self.lengths, self.shorter, self.pairs
        longest = [-1] * (size + 1)
        for end, (token, length) in self.matcher.iter(text):
            longest[end - length + 1] = token
        taken: list[int] = []
        usable = [True] * (size + 1)
        at, last, token = 0, -1, longest[0]
        while at < size:
            while token >= 0:
                end = at + lengths[token]
                if usable[end]:
                    fits = last < 0 or pairs.get((last, token))
                    if fits is None:
                        fits = pairs[last, token] = self.compatible(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at, last, token = end, token, longest[end]
            else:
                usable[at] = False
                at -= lengths[last]
                token = shorter[taken.pop()]
                last = taken[-1] if taken else -1
        if len(pairs) >= 2 * REMEMBERED:
            pairs.clear()
        return b"".join([self.packed[token] for token in taken])

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed; strings of added tokens become those tokens."""
        if self.splitter is None or not self.splitter.search(text):
            return b"".join(map(self.__getitem__, self.pieces.findall(text)))
        return b"".join(
            np.array([self.added[part]], "<i4").tobytes() if odd else b"".join(map(self.__getitem__, self.pieces.findall(part)))
            for odd, part in ((k % 2, part) for k, part in enumerate(self.splitter.split(text)))
        )


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


@lru_cache(maxsize=2)
def _spelling(source: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of their ids, after the offsets where each begins."""
    data, letters = json.loads(source), _byte_letters()
    held = {i: bytes(map(letters.__getitem__, name)) for name, i in data["model"]["vocab"].items() if letters.keys() >= set(name)}
    held |= {t["id"]: t["content"].encode() for t in data.get("added_tokens") or []}
    spelled = [held.get(i, b"") for i in range(max(held) + 1)]
    return np.concatenate(([0], np.cumsum([len(t) for t in spelled]))), np.frombuffer(b"".join(spelled), np.uint8)


def _source(spark: SparkSession, tokenizer: str):
    """The tokenizer file as a broadcast: tasks never open the driver's path."""
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the token ids of the whole text as an array.

    ``tokenizer`` is the path of a byte-level BPE file in the format of the tokenizers library.
    Null and empty texts give an empty array. Further columns are ignored.
    """
    source = _source(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(source.value)
        for part in slices(batches, "text"):
            packed = [vocabulary.encode(x or "") for x in part.column("text").to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in packed]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a further column ``text``: what its ``ids`` spell, added tokens included.

    Ids outside the vocabulary spell nothing; a null array gives an empty text.
    """
    source = _source(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, spelling = _spelling(source.value)
        for batch in batches:
            column = batch.column("ids")
            for first in range(0, batch.num_rows, 500):
                rows = column.slice(first, 500)
                ids = np.asarray(rows.flatten().fill_null(-1), dtype=np.int64)
                ids[(ids < 0) | (ids >= len(offsets) - 1)] = len(offsets) - 1
                lengths = np.append(np.diff(offsets), 0)[ids]
                stops = np.concatenate(([0], np.cumsum(lengths)))
                edges = stops[np.concatenate(([0], np.cumsum(np.asarray(rows.value_lengths().fill_null(0)))))].tolist()
                held = spelling[ranges(offsets[ids], lengths)].tobytes()
                texts = [held[a:b].decode(errors="replace") for a, b in zip(edges, edges[1:], strict=False)]
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    columns = encoded.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    return columns.mapInArrow(run, f"{fields}, text string")


def encoded_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` and decode the result: token counts and digests of ids and text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table with the 50k byte-level vocabulary."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"))
