"""CRC-32 of many byte ranges at once, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1)
    return values


_TABLE = _table()


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The checksum of every range ``data[start:end]``, as ``zlib.crc32`` gives it.

    ``before`` holds, per range, the checksum of bytes that come before it. All ranges advance by a
    byte together; the long ones go on alone.
    """
    length = end - start
    order = np.argsort(-length, kind="stable")
    at = start[order].copy()
    state = np.full(len(start), 0xFFFFFFFF, np.uint32) if before is None else ~before[order].astype(np.uint32)
    longer = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    for n in longer:
        state[:n] = _TABLE[(state[:n] ^ data[at[:n]]) & 0xFF] ^ (state[:n] >> np.uint32(8))
        at[:n] += 1
    out = np.empty(len(start), np.uint32)
    out[order] = ~state
    return out
