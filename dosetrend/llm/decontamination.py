"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a question with other
values keeps its template. Windows of template words are hash-joined with those
of the benchmark; along each alignment of a document with an item, windows whose
changed names contradict the more frequent changes are left out. Numbers and
units may change freely, since equal ones often stand for different things.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.text_hashing import BYTE_CODES, flat_bytes, lower_latin, mix, slices, span_hashes, tokens

WINDOW = 5
#: Words of a window that must not be placeholders; a window with fewer reaches further back.
LITERALS = 3
#: Items of fewer words are found only as whole sentences, since single words stand in most documents.
PHRASE = 3
#: Benchmark window hashes up to this many are sent to every task (8 bytes each) to drop other windows early.
BROADCAST_WINDOWS = 4_000_000
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles mg g kg lb lbs oz gram grams pound pounds ton tons
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months
year years dollar dollars cent cents euro euros percent degree degrees kmh mph hz khz mhz v w kw kwh""".split()
NUMBER, NAME, UNIT = mix(np.array([11, 22, 33], np.uint64))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = tokens(data, np.array([0, len(data)]))
    return np.sort(span_hashes(BYTE_CODES[data], starts, ends))


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Literal hash, placeholder (0 for none), whether it opens a sentence, and document row of every word.

    A word with a digit is a number; a unit follows a number; a name starts
    with one capital, so words all in capitals stay words.
    """
    starts, ends, rows = tokens(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), rows
    lower = lower_latin(data)
    literal = span_hashes(BYTE_CODES[lower], starts, ends)
    digits = np.r_[0, np.cumsum((data >= 48) & (data <= 57))]
    number = digits[ends] > digits[starts]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & (rows[1:] == rows[:-1]) & np.isin(literal[1:], _unit_hashes())
    stops = np.r_[0, np.cumsum(np.isin(data, [33, 46, 63]))]
    opens = np.ones(len(starts), bool)
    opens[1:] = (rows[1:] != rows[:-1]) | (stops[starts[1:]] != stops[ends[:-1]])
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = (data[starts] >= 65) & (data[starts] <= 90) & (second >= 97) & (second <= 122)
    return literal, np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0)), opens, rows


def _template_runs(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest run before every end that has ``WINDOW`` words, ``LITERALS`` of them no placeholders."""
    fixed = np.flatnonzero(places == 0)
    count = np.cumsum(places == 0)
    last = np.flatnonzero(count >= LITERALS)
    last = last[last >= WINDOW - 1]
    starts = np.minimum(last - WINDOW + 1, fixed[count[last] - LITERALS])
    keep = rows[starts] == rows[last]
    return starts[keep], last[keep] + 1


def _literal_runs(words: tuple[np.ndarray, ...], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all runs of ``size`` words; of fewer than ``PHRASE`` words, only those that are whole sentences."""
    _, _, opens, rows = words
    starts = np.arange(max(len(rows) - size + 1, 0))
    keep = rows[starts] == rows[starts + size - 1]
    if size < PHRASE:
        keep &= opens[starts] & np.r_[opens, True][starts + size]
    return starts[keep], starts[keep] + size


def _readings(words: tuple[np.ndarray, ...], sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Start, end and placeholders of a document's windows for every way to read its words, and 0 or the size of literal windows.

    The capitalised first word of a sentence is a name in one reading and an
    ordinary word in the other, as it is where a copy joins two sentences.
    Literal windows have no placeholders and come in the given sizes.
    """
    _, places, opens, rows = words
    yield *_template_runs(places, rows), places, 0
    opener = opens & (places == NAME)
    plain = np.where(opener, np.uint64(0), places)
    count = np.r_[0, np.cumsum(opener)]
    starts, ends = _template_runs(plain, rows)
    other = count[ends] > count[starts]
    yield starts[other], ends[other], plain, 0
    for size in sizes:
        yield *_literal_runs(words, size), np.zeros_like(places), size


def _item_readings(words: tuple[np.ndarray, ...], sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The same for benchmark items, whose windows end at the same words in all readings.

    An item with too few ordinary words for a template has literal windows; one
    of fewer than ``WINDOW`` words is a single window. An item's first word can
    also be capitalised only in the copy.
    """
    _, places, _, rows = words
    if not len(rows):
        return
    owners, first, length = np.unique(rows, return_index=True, return_counts=True)
    _, ends = _template_runs(places, rows)
    literal = ~np.isin(owners, rows[ends - 1])
    for size in range(1, WINDOW + 1):
        starts = np.flatnonzero(np.repeat(literal & (np.minimum(length, WINDOW) == size), length))
        starts = starts[starts + size <= np.repeat(first + length, length)[starts]]
        yield starts, starts + size, np.zeros_like(places), size
        ends = np.r_[ends, starts + size]
    raised = places.copy()
    raised[first[places[first] == 0]] = NAME
    for starts, until, template, _ in [*_readings(words, ()), (*_template_runs(raised, rows), raised, 0)]:
        keep = np.isin(until, ends)
        yield starts[keep], until[keep], template, 0


def _ragged(flags: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The flagged values of every run of words."""
    before = np.r_[0, np.cumsum(flags)]
    sizes = before[ends] - before[starts]
    offsets = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(before[starts] - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[flags][at].view(np.int64)))


def _windows(rows: DataFrame, key: str, text: str, readings=_readings, sizes: Sequence[int] = (), wanted=None) -> DataFrame:
    """``id``, ``at`` (last word), ``window``, the ``names`` behind its placeholders and ``size`` (0 unless literal).

    With ``wanted``, only windows in that sorted array.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value if wanted is not None else None
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            keys = batch.column(key)
            for start, end in slices(offsets):
                own = offsets[start : end + 1]
                words = template_words(data[own[0] : own[-1]], own - own[0])
                literal, _, _, row = words
                for starts, ends, places, size in readings(words, sizes):
                    window = span_hashes(np.where(places == 0, literal, places), starts, ends)
                    if known is not None:
                        keep = np.r_[known, np.uint64(0)][np.searchsorted(known, window)] == window
                        starts, ends, window = starts[keep], ends[keep], window[keep]
                    owner = row[starts]
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(start + owner)),
                            pa.array(ends - 1 - np.searchsorted(row, owner)),
                            pa.array(window.view(np.int64)),
                            _ragged(places == NAME, literal, starts, ends),
                            pa.array(np.full(len(starts), size, np.int32)),
                        ],
                        names=["id", "at", "window", "names", "size"],
                    )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, text).mapInArrow(build, f"id {kind}, at long, window long, names array<long>, size int")


def _agreeing(windows: Column) -> Column:
    """The windows whose ``changes`` of names are one to one, the most frequent change first."""
    changes = F.flatten(F.transform(windows, lambda w: w["changes"]))
    counted = F.transform(
        F.array_distinct(changes), lambda c: F.struct((-F.size(F.filter(changes, lambda d: d == c))).alias("rank"), c["a"].alias("a"), c["b"].alias("b"))
    )
    taken = F.aggregate(
        F.array_sort(counted),
        F.filter(counted, lambda c: F.lit(False)),
        lambda kept, c: F.when(F.exists(kept, lambda k: (k["a"] == c["a"]) | (k["b"] == c["b"])), kept).otherwise(F.concat(kept, F.array(c))),
    )
    valid = F.transform(taken, lambda c: F.struct(c["a"].alias("a"), c["b"].alias("b")))
    kept = F.filter(windows, lambda w: F.size(F.array_except(w["changes"], valid)) == 0)
    return F.when(F.size(changes) == 0, windows).otherwise(kept)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", percent: int = 80
) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units.

    One row per document and item of which at least ``percent`` percent of the
    template windows stand in the document, without those whose changed names
    contradict the rest of their alignment: key, item, ``n_windows`` and ``share``.
    Items of fewer than five words, or with hardly any but numbers and names, are
    found by their literal words and values. Null and empty texts match nothing.
    Items with equal templates are all reported.
    """
    spark = docs.sparkSession
    items = _windows(benchmark, item, text, _item_readings).persist()
    sizes = [r["size"] for r in items.where("size > 0").select("size").distinct().collect()]
    wanted = None
    if items.count() <= BROADCAST_WINDOWS:
        hashes = items.select("window").distinct().toPandas()["window"].to_numpy(np.int64)
        wanted = spark.sparkContext.broadcast(np.sort(hashes.view(np.uint64)))
    totals = items.groupBy("id").agg(F.count_distinct("at").alias("total")).withColumnRenamed("id", item)
    theirs = items.select(F.col("id").alias(item), F.col("at").alias("item_at"), "window", F.col("names").alias("item_names"))
    hits = _windows(docs, key, text, sizes=sizes, wanted=wanted).join(theirs.distinct(), "window")
    changes = F.filter(F.arrays_zip(F.col("item_names").alias("a"), F.col("names").alias("b")), lambda v: v["a"] != v["b"])
    aligned = hits.groupBy("id", item, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", changes.alias("changes"))).alias("windows")
    )
    places = F.transform(_agreeing(F.col("windows")), lambda w: w["item_at"])
    found = aligned.select("id", item, places.alias("found")).groupBy("id", item).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("n_windows")
    )
    share = F.col("n_windows") / F.col("total")
    return found.join(F.broadcast(totals) if wanted else totals, item).select(
        F.col("id").alias(key), item, F.col("n_windows").cast("long").alias("n_windows"), share.alias("share")
    ).where(F.col("share") * 100 >= percent)
