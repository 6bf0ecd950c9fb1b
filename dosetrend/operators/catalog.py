"""Drug-class lists and the fact filter that uses them.

A class list is small next to the facts, but it is still data that grows, so
it is broadcast only after its distinct key count has been checked against
``max_broadcast_keys``; above that the filter runs as a shuffled semi join over the
few rows that a broadcast map of key bits lets through.
Either way the join is a *semi* join: list attributes are never carried into
the facts, and a code listed twice never doubles a fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.functions.keys import (
    canonical_directory_key,
    canonical_segment_key,
    directory_key,
    package_key,
    segment_key,
)

# Distinct keys a class list may have and still be broadcast: 5 million short
# strings stay well under a hundred megabytes on every executor.
MAX_BROADCAST_KEYS = 5_000_000

# Largest map of key bits that is broadcast (256 MB); longer lists share bits, which drops fewer rows.
MAX_KEY_BITS = 1 << 31

KEY_RULES = ("package", "segment", "canonical")


def with_package_key(df: DataFrame, ndc: str = "ndc", name: str = "item") -> DataFrame:
    """Add the opioid key: the whole code without leading zeros."""
    return df.withColumn(name, package_key(ndc))


def with_segment_key(
    df: DataFrame,
    labeler: str = "labeler_code",
    product: str = "product_code",
    package: str = "package_size",
    name: str = "item",
    canonical: bool = False,
) -> DataFrame:
    """Add the non-opioid fact key: plain (zeros stripped) or canonical (padded)."""
    key = canonical_segment_key(labeler, product, package) if canonical else segment_key(labeler, product, package)
    return df.withColumn(name, key)


def with_directory_key(df: DataFrame, code: str = "ndc_package_code", name: str = "item", canonical: bool = False) -> DataFrame:
    """Add the directory key: dashes removed (plain) or padded to 5-4-2 (canonical)."""
    key = canonical_directory_key(code) if canonical else directory_key(code)
    return df.withColumn(name, key)


def fact_key(df: DataFrame, drug_type: str, canonical: bool = False, name: str = "item") -> DataFrame:
    """Add the class key of each fact for ``opioid`` or ``nonopioid``."""
    if drug_type == "opioid":
        if canonical:
            raise ValueError("the canonical key rule applies to the non-opioid class")
        return with_package_key(df, name=name)
    if drug_type == "nonopioid":
        return with_segment_key(df, name=name, canonical=canonical)
    raise ValueError(f"unknown drug class {drug_type!r}; expected 'opioid' or 'nonopioid'")


def opioid_keys(catalog: DataFrame) -> DataFrame:
    """Distinct opioid class keys: every listed code, taken verbatim."""
    return catalog.select(F.col("ndc").alias("item")).where(F.col("item").isNotNull()).distinct()


def nonopioid_keys(directory: DataFrame, canonical: bool = False) -> DataFrame:
    """Distinct non-opioid class keys from the product directory."""
    keyed = with_directory_key(directory, canonical=canonical)
    return keyed.select("item").where(F.col("item").isNotNull()).distinct()


def union_catalogs(*catalogs: DataFrame, key: str = "item") -> DataFrame:
    """Merge several lists of one class into one distinct key set."""
    if not catalogs:
        raise ValueError("at least one catalog is needed")
    merged = catalogs[0].select(key)
    for other in catalogs[1:]:
        merged = merged.unionByName(other.select(key))
    return merged.distinct()


def class_keys(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """``(class, item)`` rows of both classes, each pair once."""
    return (
        opioid_keys(catalog)
        .select(F.lit("opioid").alias("class"), "item")
        .unionByName(nonopioid_keys(directory).select(F.lit("nonopioid").alias("class"), "item"))
    )


def broadcast_if_bounded(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``keys`` with a broadcast hint when it holds at most ``max_rows`` rows.

    Counting runs a small job on the key set; it is the check that makes the
    broadcast safe when a list grows.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def drop_unlisted(df: DataFrame, keys: DataFrame, on: str, count: int) -> DataFrame:
    """Drop most rows whose key is not among the ``count`` distinct ``keys``, without moving any row.

    Every listed key sets one bit, found by its hash, in a map of at least
    eight bits a key, which is broadcast in pieces of 4 KB. A row stays if its
    key's bit is set, so all listed keys stay and about one in eight others. A
    class list takes one byte a key here and forty as text.
    """
    bits = min(max(8 * count, 1), MAX_KEY_BITS)
    place = F.pmod(F.xxhash64(on), F.lit(bits))
    marks = keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    placed = df.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place"))
    found = placed.join(F.broadcast(marks), "_bucket")
    byte = F.expr("cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_place) / 8 as int) + 1, 1)), 16, 10) as int)")
    is_set = F.getbit(byte, (F.bitmap_bit_position("_place") % 8).cast("int")) == 1
    return found.where(is_set).select(*df.columns)


def filter_by_catalog(
    df: DataFrame,
    keys: DataFrame,
    on: str = "item",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``keys`` (a left semi join).

    A list beyond the broadcast bound is joined by a shuffle, after most rows
    of other classes have been dropped where they lie.
    """
    right = keys.select(F.col(on)).where(F.col(on).isNotNull()).distinct()
    count = right.count()
    if count <= max_broadcast_keys:
        return df.join(F.broadcast(right), on=on, how="left_semi")
    return drop_unlisted(df, right, on, count).join(right, on=on, how="left_semi")
