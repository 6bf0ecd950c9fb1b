"""Drug keys derived from package codes.

A package code (NDC) has labeler, product and package segments. Fact rows
carry the segments separately, zero-padded to widths 5, 4 and 2; class lists
write the code whole, with or without dashes, with or without leading zeros.
Three key rules exist:

- package key: the whole code without its leading zeros (opioid class);
- segment key: every segment without its leading zeros, joined (non-opioid
  class, plain rule). Different codes can collide under it, and a directory
  code whose segment is zero-padded never equals it;
- canonical key: every segment padded to 5, 4 and 2 digits, joined, which
  matches a code however it was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetrend.constants import SEGMENT_WIDTHS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_zeros(code: Column | str) -> Column:
    """The code text without leading zeros; a code of only zeros becomes '0'."""
    return F.regexp_replace(_col(code), r"^0+(?!$)", "")


def package_key(ndc: Column | str) -> Column:
    """Opioid-class key of a fact: its whole code without leading zeros."""
    return strip_leading_zeros(ndc)


def segment_key(labeler: Column | str, product: Column | str, package: Column | str, sep: str = "") -> Column:
    """Non-opioid plain key: each segment stripped of leading zeros, joined."""
    parts = [strip_leading_zeros(labeler), strip_leading_zeros(product), strip_leading_zeros(package)]
    if sep:
        return F.concat_ws(sep, *parts)
    return F.concat(*parts)


def pad_left(text: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer text is kept whole, never cut."""
    t = _col(text)
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0"))


def canonical_segment_key(
    labeler: Column | str,
    product: Column | str,
    package: Column | str,
    widths: Sequence[int] = SEGMENT_WIDTHS,
) -> Column:
    """Canonical 11-digit key of a fact from its three segments."""
    return F.concat(*[pad_left(seg, w) for seg, w in zip((labeler, product, package), widths)])


def directory_key(code: Column | str) -> Column:
    """Plain key of a directory code: dashes removed, everything else kept."""
    return F.replace(_col(code), F.lit("-"), F.lit(""))


def canonical_directory_key(code: Column | str, widths: Sequence[int] = SEGMENT_WIDTHS) -> Column:
    """Canonical key of a dashed code; NULL unless it has exactly three parts."""
    parts = F.split(_col(code), "-", -1)
    padded = F.concat(*[pad_left(F.get(parts, i), w) for i, w in enumerate(widths)])
    return F.when(F.size(parts) == len(widths), padded)
