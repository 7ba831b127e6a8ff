"""Words of whole Arrow string columns as NumPy arrays.

A word is a run of bytes other than space and the controls 0x09-0x0D. Every
function works on the column's UTF-8 buffer, so no Python object is made for a
word, and memory stays a small multiple of the slice of rows it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_CHUNK = 1 << 20

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        n = max(n, _CHUNK + 1)
        base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverse_powers = np.cumprod(base), np.cumprod(inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each row begins, plus the end; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8`, with a space after every row, so that no n-gram of bytes depends on the next row."""
    raw, at = utf8(texts)
    return np.insert(raw, at[1:], 32), at + np.arange(len(at))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text holds at most `most` bytes, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Words of consecutive rows: where each begins and ends in the bytes, its hash, and each row's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row)


def words(raw: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words; with `lower`, A-Z count as a-z."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = IS_WORD_BYTE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    keys = _BYTE_KEYS[_LOWER] if lower else _BYTE_KEYS
    hashed = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _CHUNK, "right")))
        lo, hi = start[first], end[last - 1]
        _grow_powers(hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(keys[raw[lo:hi]] * _powers[: hi - lo], out=total[1:])
        a, b = start[first:last] - lo, end[first:last] - lo
        hashed[first:last] = (total[b] - total[a]) * _inverse_powers[a]
        first = last
    return Words(start, end, mix(hashed), np.searchsorted(start, at))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions without n words after them are left out."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    if not size:
        return out
    # Doubling: a run of n words is composed of runs whose lengths are powers of two.
    run, width, done = hashes, 1, 0
    while n >> (width.bit_length() - 1):
        if n & width:
            out = mix(out + np.uint64(width)) * np.uint64(3) + run[done : done + size]
            done += width
        if 2 * width > n:
            break
        run = mix(run[:-width] * np.uint64(5) + np.uint64(1)) + run[width:]
        width *= 2
    return mix(out)


def as_long(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
