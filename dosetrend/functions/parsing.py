"""Parsing text fields into numbers and flags, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; white space around it is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The special values a Java double parser accepts, with optional sign.
SPECIAL_PATTERN = r"^\s*[+-]?(NaN|Infinity)\s*$"

FOUR_DIGITS = r"^[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(text: Column | str) -> Column:
    """Double value of a number text; NaN and Infinity accepted; else NULL."""
    t = _col(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN)
    return F.when(ok, t.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def parse_finite_double(text: Column | str) -> Column:
    """Double value of a finite decimal number text, else NULL.

    Accepts a sign, decimals, an exponent and surrounding white space; NaN,
    Infinity and numbers that overflow to infinity are rejected.
    """
    t = _col(text)
    # The pattern is matched once; the cheap cast is what the finiteness
    # tests repeat, so a filter that inlines this stays one regex per row.
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def normalized_flag(text: Column | str) -> Column:
    """A yes/no flag text trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(text)))
