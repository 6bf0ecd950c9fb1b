"""Secret scan built from column expressions alone.

Three patterns find assigned secrets, access keys and long hex runs. In
addition, every long run of key-like characters is walked by a window whose
character counts change by one entering and one leaving character per step; the
highest Shannon entropy seen decides, by a limit for the run's character class.
Runs on an allow list (placeholders, examples, ordered alphabets) are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "entropy"]

SPAN = "struct<start: int, order: int, end: int, kind: string, first_byte: int, last_byte: int>"
#: Items whose results are added to one list.
CHUNK = 256

WINDOW = 20
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
NEVER = 9.0
#: Bits per character that the best window of a run must reach, by the run's characters.
LIMITS = [(r"^[0-9]+$", NEVER), (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0), (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6), (r"^[^a-z]*[a-z][^A-Z]*[A-Z][^a-z]*[a-z][^A-Z]*[A-Z]", 3.9)]
ALLOWED = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{6}|0{8}|12345678|abcdefgh"


def window_entropy(run: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``WINDOW`` characters in a row.

    ``counts`` has the count n of each character in the window and ``total``
    the sum of n * log2(n), read from a table. A step lets one character in
    and one out, so two counts and two terms change.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    symbols = F.transform(F.split(run, ""), lambda character: F.instr(F.lit(ALPHABET), character))
    before = F.concat(F.array_repeat(F.lit(0), WINDOW), symbols)
    moves = F.slice(F.arrays_zip(symbols.alias("came"), before.alias("gone")), 1, F.length(run))

    def change(counts: Column, symbol: Column, by: int) -> Column:
        n = F.element_at(counts, symbol)
        return F.element_at(terms, n + by + 1) - F.element_at(terms, n + 1)

    def step(state: Column, move: Column) -> Column:
        came, gone, counts = move["came"], move["gone"], state["counts"]
        total = state["total"] + F.when(came == gone, 0.0).when(gone == 0, change(counts, came, 1)).otherwise(
            change(counts, came, 1) + change(counts, gone, -1)
        )
        moved = F.transform(counts, lambda n, k: n + (k + 1 == came).cast("int") - (k + 1 == gone).cast("int"))
        seen = state["seen"] + 1
        return F.struct(
            moved.alias("counts"),
            total.alias("total"),
            seen.alias("seen"),
            F.when(seen >= WINDOW, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(1e9).alias("lowest"),
    )
    return F.aggregate(moves, start, step, lambda state: F.lit(math.log2(WINDOW)) - state["lowest"] / WINDOW)


def suspicious(run: Column) -> Column:
    """Whether a run of key-like characters is random enough for its character class and on no allow list."""
    limit = F.coalesce(*[F.when(run.rlike(characters), F.lit(bits)) for characters, bits in LIMITS], F.lit(NEVER))
    return (limit < NEVER) & ~run.rlike(ALLOWED) & (window_entropy(run) >= limit)


def gather(items: Column, start: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """The list that ``step`` builds up over the items in order.

    ``step`` takes a state, of a place ``at`` and the list ``found`` so far,
    and an item. Every ``CHUNK`` items start a new list, as adding to a list copies it.
    """
    empty = F.array().cast(f"array<{kind}>")
    chunk = F.sequence(F.lit(0), F.greatest(F.floor((F.size(items) - 1) / CHUNK).cast("int"), F.lit(0)))
    chunks = F.transform(chunk, lambda k: F.slice(items, k * CHUNK + 1, F.lit(CHUNK)))

    def run(lists: Column, part: Column) -> Column:
        state = F.struct(F.element_at(lists, -1)["at"].alias("at"), empty.alias("found"))
        return F.concat(lists, F.array(F.aggregate(part, state, step)))

    return F.aggregate(chunks, F.array(F.struct(start.alias("at"), empty.alias("found"))), run)


def find_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column], signs: Sequence[str] = ()) -> Column:
    """Spans of the pattern's leftmost, non-overlapping matches that pass ``keep(match)``.

    Each extracted piece reaches from the end of the last match to the end of
    the next, so the pieces' lengths add up to positions in code points and in
    bytes, and the text is scanned once, without a second start from any place. Texts
    that hold none of ``signs``, of which every match has one, are not scanned.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
    if signs:
        pieces = F.when(reduce(or_, [F.contains(text, F.lit(s)) for s in signs]), pieces).otherwise(F.array().cast("array<string>"))

    def step(state: Column, piece: Column) -> Column:
        match = F.regexp_extract(piece, pattern, 0)
        at = state["at"]
        end, last = at["end"] + F.length(piece), at["last"] + F.octet_length(piece)
        span = F.struct(
            (end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
            (last - F.octet_length(match)).alias("first_byte"), last.alias("last_byte"),
        )
        found = F.when(keep(match), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(F.struct(end.alias("end"), last.alias("last")).alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("last"))
    return F.flatten(gather(pieces, start, SPAN, step)["found"])


def all_spans(text: Column) -> Column:
    """The spans of all kinds in a non-null text, by start and then kind."""
    return F.array_sort(
        F.concat(
            find_spans(text, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12, ":="),
            find_spans(text, "access", ACCESS, lambda m: F.length(m) >= 18, ["AKIA"]),
            find_spans(text, "hex", HEX, lambda m: F.lit(True)),
            find_spans(text, "entropy", RUN, suspicious),
        )
    )


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its ``spans``, by start and then kind.

    A span has start and end in code points (end exclusive), the same in bytes
    of UTF-8 (``first_byte`` and ``last_byte``), and its kind: ``assign``, ``access``, ``hex`` or ``entropy``. Null and empty texts have
    no spans. Only the key and the spans are returned.
    """
    return docs.select(key, all_spans(F.coalesce(F.col(text), F.lit(""))).alias("spans"))


def redact(docs: DataFrame, mark: str, text: str = "text") -> DataFrame:
    """The documents with every span that ``scan_secrets`` finds in a text replaced by ``mark``.

    Overlapping spans count as one; all other columns and null texts stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = docs.withColumn("_spans", all_spans(whole))
    data = whole.cast("binary")  # a part of a text is found at once by its bytes, by characters only from the start

    def step(state: Column, span: Column) -> Column:
        before = F.substring(data, state["at"] + 1, span["first_byte"] - state["at"]).cast("string")
        parts = F.when(span["first_byte"] >= state["at"], F.concat(state["found"], F.array(before, F.lit(mark)))).otherwise(state["found"])
        return F.struct(F.greatest(state["at"], span["last_byte"]).alias("at"), parts.alias("found"))

    lists = gather(F.col("_spans"), F.lit(0), "string", step)
    cut = F.transform(F.array(lists), lambda found: F.concat(
        F.array_join(F.flatten(found["found"]), ""), F.substring(data, F.element_at(found, -1)["at"] + 1, F.octet_length(data)).cast("string")
    ))[0]
    return spans.withColumn(text, F.when(F.size("_spans") > 0, cut).otherwise(F.col(text))).drop("_spans")
