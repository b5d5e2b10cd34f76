"""Count-min sketches of fingerprints over a whole corpus, merged from sketches of partitions.

Each task counts the cells its fingerprints fall into and ships them packed, a row per segment of
the cell range. Merging adds the counts of a cell over all tasks, so a count is never below the
true number of occurrences; cells that several fingerprints share only raise it. What the tasks
need from the merged sketch is folded into tables of a fixed size, again keeping the largest
value, and sent back as a broadcast. The tables' sizes do not depend on the data. They pass through
the driver packed and are laid out in the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.words import slices

#: Fingerprints a task counts together before it ships their cells.
BUFFERED = 2_000_000
#: Parts in which a table comes to the driver, one after another.
PARTS = 8


def _in_parts(rows: DataFrame) -> Iterator[Row]:
    """The rows of a table of a fixed size. The driver holds one part at a time, not several copies of the whole."""
    return rows.checkpoint().coalesce(PARTS).toLocalIterator()


class _MadeInTasks:
    """Stands for ``make(*held)`` in a broadcast: the driver keeps only ``held``, and each reader makes the value."""

    def __init__(self, make: Callable[..., Any], *held: Any):
        self.make, self.held = make, held

    def __reduce__(self) -> tuple:
        return self.make, self.held


def _laid_out(tables: list[tuple[int, int, bool]], segments: list[tuple]) -> list[tuple]:
    """The tables that :func:`look_up` reads, from their packed segments."""
    whole = [np.zeros((1 << log2_size) // (8 if as_bits else 1), np.uint8) for log2_size, _, as_bits in tables]
    for segment, *parts in segments:
        for table, (_, log2_segments, _), part in zip(whole, tables, parts, strict=True):
            width = len(table) >> log2_segments
            table[segment * width : (segment + 1) * width] = np.frombuffer(zlib.decompress(part), np.uint8)
    return [(table, *shape) for table, shape in zip(whole, tables, strict=True)]


def _bit_table(log2_size: int, parts: list[tuple[int, bytes]]) -> np.ndarray:
    whole = np.zeros((1 << log2_size) // 8, np.uint8)
    for part, bits in parts:
        bits = zlib.decompress(bits)
        whole[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def _totals(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    return cells[first], np.add.reduceat(counts, first)


class Table(NamedTuple):
    """A table of ``2 ** log2_size`` entries about fingerprints counted ``least`` times or more.

    ``entries`` maps counts to the unsigned bytes to store, or is None for a table of bits.
    """

    least: int
    log2_size: int
    entries: Callable[[np.ndarray], np.ndarray] | None = None


def corpus_tables(
    docs: DataFrame, text: str, fingerprints: Callable[[pa.Array], np.ndarray], tables: Sequence[Table]
) -> Broadcast:
    """Count the fingerprints of all texts and broadcast ``tables`` about them, to read with :func:`look_up`.

    ``fingerprints`` maps a slice of the text column to 64-bit values. An empty corpus gives
    tables of zeros.
    """
    partitions = docs.rdd.getNumPartitions()
    log2_segments = min(12, max(5, int(partitions).bit_length() + 1))
    shift = np.uint64(64 - log2_segments)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            prints, times = np.unique(np.concatenate(held), return_counts=True)
            segment = (prints >> shift).astype(np.int64)
            cells = (prints >> np.uint64(32 - log2_segments)).astype(np.uint32)
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            cuts = [*first.tolist(), len(cells)]
            times = np.minimum(times, 0xFFFF).astype(np.uint16)
            pairs = list(zip(cuts, cuts[1:], strict=False))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(segment[first], pa.int32()),
                    pa.array([cells[a:b].tobytes() for a, b in pairs], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in pairs], pa.binary()),
                ],
                ["segment", "cells", "times"],
            )

        for part in slices(batches, text):
            held.append(fingerprints(part.column(text)))
            if sum(map(len, held)) >= BUFFERED:
                yield packed()
                held.clear()
        if sum(map(len, held)):
            yield packed()

    def merge(table: pa.Table) -> pa.Table:
        cells = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("cells")])
        times = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table.column("times")])
        cells, counts = _totals(cells, times.astype(np.int64))
        out = {"segment": table.column("segment")[:1]}
        for k, (least, log2_size, entries) in enumerate(tables):
            often = counts >= least
            part = np.zeros(1 << (log2_size - log2_segments), np.uint8)
            at = cells[often] & np.uint32(len(part) - 1)
            if entries is None:
                part[at] = 1
                part = np.packbits(part, bitorder="little")
            else:
                np.maximum.at(part, at, entries(counts[often]))
            out[f"part{k}"] = pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())
        return pa.table(out)

    packed = docs.select(text).mapInArrow(count, "segment int, cells binary, times binary")
    parts = "".join(f", part{k} binary" for k in range(len(tables)))
    merged = packed.groupBy("segment").applyInArrow(merge, f"segment int{parts}")
    shapes = [(t.log2_size, log2_segments, t.entries is None) for t in tables]
    # No more bytes than the tables have, whatever the corpus holds.
    segments = [(row.segment, *(bytes(row[f"part{k}"]) for k in range(len(tables)))) for row in _in_parts(merged)]
    return docs.sparkSession.sparkContext.broadcast(_MadeInTasks(_laid_out, shapes, segments))


def _bits(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1


def look_up(table: tuple, prints: np.ndarray) -> np.ndarray:
    """Each fingerprint's entry in one of the tables: at least what its true count would give, 0 below ``least``."""
    whole, log2_size, log2_segments, as_bits = table
    share = 1 << (log2_size - log2_segments)
    cells = (prints >> np.uint64(32 - log2_segments)).astype(np.uint32) & np.uint32(share - 1)
    at = (prints >> np.uint64(64 - log2_segments)).astype(np.int64) * share + cells
    return _bits(whole, at) if as_bits else whole[at]


def id_table(ids: DataFrame, log2_size: int = 27) -> Broadcast:
    """Broadcast a bit table of the whole numbers in the only column of ``ids``, to read with :func:`may_hold`."""
    at = F.pmod(F.col(ids.columns[0]), F.lit(1 << log2_size)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    # No more bytes than the table has.
    held = [(part, zlib.compress(bits, 1)) for part, bits in _in_parts(parts)]
    return ids.sparkSession.sparkContext.broadcast(_MadeInTasks(_bit_table, log2_size, held))


def may_hold(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for every id in the table, and for ids that share a bit with one."""
    return _bits(table, ids & (len(table) * 8 - 1)) > 0
