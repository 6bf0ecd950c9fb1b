"""Vectorised hashing of whole Arrow text columns, shared by the text operators.

Texts are handled as one flat UTF-8 byte array with document offsets. Word and
window hashes come from array arithmetic modulo 2**64, so no Python object is
made per word. Callers walk a batch in ``slices`` of about a megabyte, which
bounds the working arrays whatever the batch or the longest text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.ones(1, np.uint64)
        for k in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(base, 1 << k, 1 << 64))])
        out.append(p)
    return out[0], out[1]


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column back to back, and its len + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents that hold about ``size`` bytes each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def text_slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows whose texts hold about ``size`` bytes each."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    for start, end in slices(np.r_[0, np.cumsum(sizes, dtype=np.int64)], size):
        yield batch.slice(start, end - start)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document row of every run of bytes other than white space (0x20, 0x09-0x0D)."""
    return runs((data != 32) & ((data < 9) | (data > 13)), offsets)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document row of every run of letters and digits; a number keeps its inner points and commas."""
    digit = (data >= 48) & (data <= 57)
    solid = digit | (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = digit[:-2] & digit[2:] & np.isin(data[1:-1], [44, 46, 58])
    return runs(solid | inner, offsets)


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document row of every run of set flags within a document."""
    before = np.zeros(len(solid), bool)
    before[1:] = solid[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(solid), bool)
    after[:-1] = solid[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals from U+00C0 to U+00DE."""
    lower = lower_ascii(data)
    accented = np.flatnonzero(lower[:-1] == 0xC3) + 1
    second = lower[accented]
    capital = (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
    lower[accented[capital]] += 32
    return lower


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of 64-bit symbol codes, equal for equal content wherever it stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(20, int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all runs of ``size`` words; a row with fewer words gives its whole sequence as one."""
    n = len(hashes)
    if not n:
        return hashes, np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    count = np.diff(np.r_[first, n])
    left = np.repeat(first + count, count) - np.arange(n)  # words from here to the row's end
    total, part = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, 3 * k + 1, 1 << 64))
        total[: n - k] += hashes[k:] * factor
        part[: n - k] += np.where(left[: n - k] > k, hashes[k:], np.uint64(0)) * factor
    whole = left >= size
    short = np.zeros(n, bool)
    short[first[count < size]] = True
    keep = whole | short
    return mix(np.where(whole, total, part + left.astype(np.uint64)))[keep], np.flatnonzero(keep)
