"""Words of text columns and 64-bit hashes of them, computed on whole Arrow buffers.

A word is a longest run of characters other than space and the controls 0x09-0x0D. Functions here
run inside ``mapInArrow`` tasks: they take a slice of a text column and return flat numpy arrays,
one element per word, so no Python loop runs over words. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 4 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble each 64-bit value so that all output bits depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_KEYS = mix64(np.arange(256) + 1000)
_BYTE_KEYS[SPACE] = 0
_FOLDED = np.arange(256)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED_KEYS = _BYTE_KEYS[_FOLDED]


class Words(NamedTuple):
    """Per word: row in the slice, byte range in ``data`` and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    data: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold at most ``most`` bytes together."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        total = np.concatenate(([0], np.cumsum(sizes)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(total, total[first] + most, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, hashed: bool = True) -> Words:
    """All words of a slice of a text column; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[bounds]
    ends[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, _hashes(data, start, end, fold_case) if hashed else start[:0], data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Sum over a word's bytes of byte key x position key, then scrambled with the length."""
    if not len(start):
        return np.zeros(0, np.uint64)
    table = _FOLDED_KEYS if fold_case else _BYTE_KEYS
    longest = int((end - start).max())
    places = mix64(np.arange(longest + 1)) | np.uint64(1)
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + (1 << 20), side="right")))
        begin, stop = start[first:last], end[last - 1]
        at = np.arange(begin[0], stop) - np.repeat(begin, np.diff(np.append(begin, stop)))
        np.minimum(at, longest, out=at)
        out[first:last] = np.add.reduceat(table[data[begin[0] : stop]] * places[at], begin - begin[0])
        first = last
    return mix64(out + (end - start).astype(np.uint64))


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one text."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    factors = mix64(np.arange(size) + 7919 * (seed + 1)) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += words.key[j : j + n] * factors[j]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return first, mix64(total[first])


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after another."""
    total = int(length.sum())
    return np.arange(total) + np.repeat(start - np.concatenate(([0], np.cumsum(length)[:-1])), length)
