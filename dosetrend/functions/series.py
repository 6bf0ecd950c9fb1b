"""Element-wise math on fixed-length yearly series held as ``array<double>``.

A series table passes its year range alongside, so the length ``n`` is known
when the plan is built. The expressions below are unrolled over the
positions (``v[0] + v[1] + ...``) instead of using higher-order array
functions: unrolled arithmetic stays inside whole-stage code generation,
which matters on the all-pairs correlation path. They are written as SQL text
with ``#`` for the position and parsed once; building the same tree
from hundreds of column objects takes seconds per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(values: Column | str, i: int) -> Column:
    """Element ``i`` (0-based) of a series; NULL past the end."""
    return F.get(_col(values), i)


def elements(values: Column | str, n: int) -> list[Column]:
    """The ``n`` elements of a series as separate expressions."""
    v = _col(values)
    return [F.get(v, i) for i in range(n)]


def add_all(terms: Sequence[Column]) -> Column:
    """Left-to-right sum of expressions: ((t0 + t1) + t2) + ..."""
    return reduce(lambda acc, t: acc + t, terms[1:], terms[0]) if terms else F.lit(0.0)


def quoted(name: str) -> str:
    """A column name as it stands in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def number(x: float) -> str:
    """A double as it stands in SQL text."""
    return f"({float(x)!r}D)"


def sum_of(term: str, positions: Iterable[int]) -> str:
    """SQL text: the term, with ``#`` as the position, added from first to last."""
    return "(" + (" + ".join(term.replace("#", str(i)) for i in positions) or "0.0D") + ")"


def array_of(term: str, positions: Iterable[int]) -> Column:
    """An array of the term's values, with ``#`` as the position."""
    return F.expr("array(" + ", ".join(term.replace("#", str(i)) for i in positions) + ")")


def series_total(values: str, n: int) -> Column:
    """Sum of the ``n`` values from first to last; NULL or NaN propagate."""
    return F.expr(sum_of(f"get({quoted(values)}, #)", range(n)))


def series_share(values: str, total: str, n: int) -> Column:
    """Each value as ``value / total * 100``; every value NULL when total is 0."""
    return array_of(f"try_divide(get({quoted(values)}, #), {quoted(total)}) * 100.0D", range(n))


def series_sums(values: str, n: int) -> Column:
    """Aggregate: the sum of each position's values over all series of a group."""
    return array_of(f"sum(get({quoted(values)}, #))", range(n))


def series_valid(values: str, n: int) -> Column:
    """True when a series can be correlated: ``n`` values, all finite and not all equal."""
    v = f"get({quoted(values)}, #)"
    finite = f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) <> double('Infinity'))"
    each = ", ".join(v.replace("#", str(i)) for i in range(n))
    varied = f"greatest({each}) <> least({each})" if n > 1 else "false"
    every = " AND ".join(finite.replace("#", str(i)) for i in range(n))
    return F.expr(f"{quoted(values)} IS NOT NULL AND size({quoted(values)}) = {n} AND {every} AND {varied}")


def dot(a: str, b: str, n: int) -> Column:
    """Dot product of two series over positions 0..n-1."""
    return F.expr(sum_of(f"get({quoted(a)}, #) * get({quoted(b)}, #)", range(n)))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """``x`` limited to [lo, hi]; NULL stays NULL."""
    return F.when(x > F.lit(hi), F.lit(hi)).when(x < F.lit(lo), F.lit(lo)).otherwise(x)


def year_positions(years: tuple[int, int], lo: int, hi: int) -> list[int]:
    """0-based positions of the years ``lo..hi`` that fall inside ``years``."""
    first, last = years
    return [y - first for y in range(max(lo, first), min(hi, last) + 1)]


def slice_years(values: Column | str, years: tuple[int, int], lo: int, hi: int) -> Column:
    """The values of the years ``lo..hi``, chosen by year, in order."""
    pos = year_positions(years, lo, hi)
    if not pos:
        return F.array().cast("array<double>")
    return F.slice(_col(values), pos[0] + 1, len(pos))
