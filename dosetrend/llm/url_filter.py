"""URL filter over memory-mapped arrays of sorted 64-bit digests.

A list entry is ``host/path``: it covers the host and all its subdomains where
the URL's path starts with the entry's; an entry without a slash covers every
path. Every worker gets the packed list, maps it into memory from a file, finds
candidates by vectorised binary search over xxhash64 digests and confirms them
against the stored full strings, so a digest collision never decides.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(entries: Iterable[str]) -> bytes:
    """A list as bytes: the count, sorted digests, text offsets and texts."""
    rows = sorted((xxhash.xxh64_intdigest(e), e) for e in {x.encode() for x in entries})
    digests = np.array([h for h, _ in rows], np.uint64)
    offsets = np.cumsum([0, *(len(e) for _, e in rows)], dtype=np.int64)
    return b"".join([np.int64(len(rows)).tobytes(), digests.tobytes(), offsets.tobytes(), *(e for _, e in rows)])


class DigestArray:
    """Sorted digests, text offsets and texts of a list, mapped from a file that ``packed`` content fills."""

    def __init__(self, file: BinaryIO):
        file.seek(0)
        count = int(np.frombuffer(file.read(8), np.int64)[0])
        self.digests = np.memmap(file, np.uint64, "r", 8, (count,)) if count else np.zeros(0, np.uint64)
        self.offsets = np.memmap(file, np.int64, "r", 8 + 8 * count, (count + 1,))
        size = int(self.offsets[-1])
        self.texts = np.memmap(file, np.uint8, "r", 16 + 16 * count, (size,)) if size else np.zeros(0, np.uint8)

    def text(self, entry: int) -> bytes:
        return self.texts[self.offsets[entry] : self.offsets[entry + 1]].tobytes()

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Which of the keys are in the list."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        found = np.zeros(len(keys), bool)
        for k in np.flatnonzero(first < np.searchsorted(self.digests, digests, side="right")):
            entry = int(first[k])
            while entry < len(self.digests) and self.digests[entry] == digests[k] and not found[k]:
                found[k] = self.text(entry) == keys[k]
                entry += 1
        return found

    def path_lengths(self) -> list[int]:
        """The distinct lengths of the entries' paths, in bytes."""
        lengths = {0}
        for entry in range(len(self.digests)):
            host, slash, path = self.text(entry).partition(b"/")
            lengths.add(len(slash) + len(path))
        return sorted(lengths, reverse=True)


def longest_entries(hosts: list[bytes], paths: list[bytes], entries: DigestArray, lengths: list[int]) -> list[bytes | None]:
    """The longest entry that covers each host and path, or None."""
    keys: list[bytes] = []
    owners: list[int] = []
    for row, (host, path) in enumerate(zip(hosts, paths)):
        labels = host.split(b".")
        ends = [path[:n] for n in lengths if n <= len(path)]
        for k in range(len(labels)):
            suffix = b".".join(labels[k:])
            keys += [suffix + end for end in ends]
        owners += [row] * (len(labels) * len(ends))
    best: list[bytes | None] = [None] * len(hosts)
    for k in np.flatnonzero(entries.contains(keys)):
        if best[owners[k]] is None or len(keys[k]) > len(best[owners[k]]):
            best[owners[k]] = keys[k]
    return best


def _mapped(content: bytes) -> DigestArray:
    """Map the list from an unnamed file of this worker, which vanishes with it."""
    with tempfile.TemporaryFile() as file:
        file.write(content)
        file.flush()
        return DigestArray(file)


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting
    rule decides. Where none fits, URLs covered by an entry of ``blocked`` are
    blocked and all others allowed. The host is what follows the first ``://``
    up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case, and the path
    follows up to ``?``, ``#`` or the end; without ``://``, or for a null URL,
    both are empty. Returns the key, host, path, rule (null if none) and
    verdict, one row per input row; other columns are left out.
    """
    verdicts = {k.encode(): v for k, v in rules.items()}
    shared = pages.sparkSession.sparkContext.broadcast((packed(rules), packed(blocked)))
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        F.col(key),
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [_mapped(content) for content in shared.value]
        lengths = [x.path_lengths() for x in lists]
        for batch in batches:
            hosts, paths = ([x.encode() for x in batch.column(c).to_pylist()] for c in ("host", "path"))
            rule, block = (longest_entries(hosts, paths, x, n) for x, n in zip(lists, lengths))
            verdict = [verdicts[r] if r is not None else "allow" if b is None else "block" for r, b in zip(rule, block)]
            names = [None if r is None else r.decode() for r in rule]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(verdict, pa.string())],
                names=[*batch.schema.names, "rule", "verdict"],
            )

    kind = pages.schema[key].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
