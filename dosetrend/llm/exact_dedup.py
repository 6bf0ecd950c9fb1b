"""Exact duplicates of whole texts, found with counting quotient filters.

A text's fingerprint is split into a quotient, which names a slot, and a
remainder. Every task packs the fingerprints of its rows into a filter: the
number of entries per slot, and their sorted remainders with counts. Filters are
cut into ranges of slots, and the pieces of one range merge without loss, as
their entries are sorted and counts add up. A text that a task saw a million
times is one entry, so frequent texts cost no more than others. Only texts whose
fingerprint counts more than one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.storage import small_side, written

SLOT_BITS = 16
REMAINDER_BITS = 32
#: Fingerprints that one filter takes before a task starts the next.
FILTER_ROWS = 2_000_000
#: Rows of the corpus for every range of slots that is merged on its own.
RANGE_ROWS = 50_000
#: Groups of copies (about 60 bytes each) that may be broadcast.
BROADCAST_GROUPS = 1_000_000
#: Larger groups are always looked up in a broadcast table; a corpus has at most one for every so many rows.
LARGE_GROUP = 100_000

_REMAINDER = np.uint64((1 << REMAINDER_BITS) - 1)


@dataclass
class CountingFilter:
    """Entries per slot, and the remainders (ascending within their slot) with their counts."""

    slots: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None, first: int = 0, slots: int = 1 << SLOT_BITS) -> CountingFilter:
        """A filter of fingerprints whose slots lie in ``first .. first + slots - 1``; equal ones add their counts."""
        counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
        order = np.argsort(fingerprints, kind="stable")
        keys = fingerprints[order].astype(np.uint64)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        entries = keys[starts]
        filled = np.bincount((entries >> np.uint64(REMAINDER_BITS)).astype(np.int64) - first, minlength=slots)
        totals = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
        return cls(filled.astype(np.int32), (entries & _REMAINDER).astype(np.uint32), totals)

    def fingerprints(self, first: int = 0) -> np.ndarray:
        """The distinct fingerprints, ascending."""
        slot = np.repeat(np.arange(first, first + len(self.slots), dtype=np.uint64), self.slots)
        return (slot << np.uint64(REMAINDER_BITS)) | self.remainders


def merge_filters(filters: list[CountingFilter], first: int = 0) -> CountingFilter:
    """One filter with the entries of all, which cover the same slots from ``first`` on; equal entries add their counts."""
    keys = np.concatenate([f.fingerprints(first) for f in filters])
    return CountingFilter.of(keys, np.concatenate([f.counts for f in filters]), first, len(filters[0].slots))


def repeated_fingerprints(rows: DataFrame, ranges: int) -> DataFrame:
    """The values of column ``fingerprint`` that occur more than once; ``ranges`` is a power of two up to 2**SLOT_BITS."""
    width = (1 << SLOT_BITS) // ranges

    def pieces(parts: list[np.ndarray]) -> pa.RecordBatch:
        own = CountingFilter.of(np.concatenate(parts))
        cuts = np.r_[0, np.cumsum(own.slots.reshape(ranges, width).sum(axis=1))].astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(np.arange(0, ranges * width + 1, width, dtype=np.int32), own.slots),
            pa.ListArray.from_arrays(cuts, own.remainders.view(np.int32)),
            pa.ListArray.from_arrays(cuts, own.counts),
        ]
        filled = pa.array(np.diff(cuts) > 0)
        found = pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), *lists], names=["range", "slots", "remainders", "counts"])
        return found.filter(filled)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column("fingerprint").to_numpy())
            held += len(batch)
            if held >= FILTER_ROWS:
                yield pieces(parts)
                parts, held = [], 0
        if held:
            yield pieces(parts)

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        first = key[0].as_py() * width
        filters = []
        for row in range(table.num_rows):
            slots, remainders, counts = (table.column(c)[row].values.to_numpy() for c in ("slots", "remainders", "counts"))
            filters.append(CountingFilter(slots, remainders.view(np.uint32), counts))
        merged = merge_filters(filters, first)
        return pa.table({"fingerprint": merged.fingerprints(first)[merged.counts > 1].astype(np.int64)})

    filters = rows.select("fingerprint").mapInArrow(build, "range int, slots array<int>, remainders array<int>, counts array<long>")
    return filters.groupBy("range").applyInArrow(merge, "fingerprint long")


def mark_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    range_rows: int = RANGE_ROWS,
    broadcast_groups: int = BROADCAST_GROUPS,
    large_group: int = LARGE_GROUP,
) -> DataFrame:
    """Say for every row which row of equal text stays: the one with the largest key.

    Texts are equal when their bytes are; null counts as the empty text, which
    is a text like any other. Returns one row per input row: the key,
    ``keep_id`` (key of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat both key and text are copies too, and one
    of them stays; a null key stays only where no other row has the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    fingerprint = F.shiftrightunsigned(F.xxhash64(whole), 64 - SLOT_BITS - REMAINDER_BITS).alias("fingerprint")
    rows = written(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), fingerprint, F.unhex(F.sha2(whole, 256)).alias("digest")),
        "text_fingerprints",
    )
    ranges = min(1 << SLOT_BITS, 1 << max(0, rows.count() // range_rows).bit_length())
    repeated = small_side(written(repeated_fingerprints(rows, ranges), "repeated_fingerprints"))

    # Grouping by the text compares bytes; from here on its digest stands for it.
    same = docs.select(fingerprint, whole.alias("text")).join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text").count()
    same = same.where("count > 1").select("fingerprint", F.unhex(F.sha2("text", 256)).alias("digest"))
    sizes = rows.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "digest")
    groups = sizes.agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("size")).join(same, ["fingerprint", "digest"], "left_semi")
    groups = written(groups, "text_groups")

    on = ["fingerprint", "digest"]
    if groups.count() <= broadcast_groups:
        found = rows.join(F.broadcast(groups), on, "left")
    else:
        large = F.broadcast(groups.where(F.col("size") > large_group))
        rest = rows.join(large, on, "left_anti").join(groups.where(F.col("size") <= large_group), on, "left")
        found = rows.join(large, on).unionByName(rest)
    single = F.col("size").isNull()
    return found.select(
        F.col("id").alias(key),
        F.when(single, F.col("id")).otherwise(F.col("top.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("top.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
