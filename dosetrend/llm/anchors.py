"""Anchored suffixes: a sparse, content-defined sample of all suffixes of a text.

Every stretch of ``length`` bytes picks the place of its smallest hashed k-gram
as anchor, so equal stretches pick the same place. Stretches in a row with one
anchor form a block; two equal blocks make all of their stretches equal at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dosetrend.llm.text_hashing import BYTE_CODES, _powers, mix

GRAM = 24


@dataclass
class Blocks:
    """Blocks of one slice: document row, first stretch, number of stretches, and 64-bit names of anchor and content."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    names: np.ndarray


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power[: len(data)], out=total[1:])
    return total, inverse


def stretch_names(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit names of all stretches of ``length`` bytes."""
    total, inverse = _prefix_sums(data)
    return mix((total[length:] - total[:-length]) * inverse[: len(data) - length + 1])


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> Blocks:
    """All blocks of the documents, in order; documents under ``length`` bytes have none."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Blocks(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    total, inverse = _prefix_sums(data)
    grams = mix((total[GRAM:] - total[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    bits = np.uint64(int(len(data)).bit_length())
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(offsets)
    usable = np.maximum(sizes - length + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), usable)
    at = np.arange(len(rows)) + np.repeat(offsets[:-1] - (np.cumsum(usable) - usable), usable)
    chosen = anchor[at]
    first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])][: len(rows)])
    counts = np.diff(np.r_[first, len(rows)])
    begin = at[first]
    end = begin + counts + length - 1
    names = mix((total[end] - total[begin]) * inverse[begin] + counts.astype(np.uint64))
    return Blocks(rows[first], begin - offsets[rows[first]], counts, grams[chosen[first]], names)
