"""Dense yearly series: build, reshape, collapse, total, share, rank.

A series table holds key columns and ``values array<double>``: one value per
year of an inclusive range ``years = (first, last)``, ascending, with 0.0
where a year has no fact. Building one from long ``(keys, year, units)`` rows
is a single hash aggregation with map-side partial sums, so a hot key is
pre-aggregated in every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_K, DEFAULT_YEARS, NATIONAL_AREA
from dosetrend.functions.series import array_of, quoted, series_share, series_sums, series_total, slice_years


def series_length(years: tuple[int, int]) -> int:
    """Number of values of a series over the inclusive ``years`` range."""
    first, last = years
    if last < first:
        raise ValueError(f"empty year range {years}")
    return last - first + 1


def dense_series(
    long: DataFrame,
    keys: Sequence[str],
    years: tuple[int, int] = DEFAULT_YEARS,
    year: str = "year",
    value: str = "units",
    values: str = "values",
) -> DataFrame:
    """One row per key with a zero-filled, year-ordered array of sums.

    Every key with at least one row gets a series, even when all its rows
    fall outside ``years``; such rows add nothing and never lengthen the
    array. NaN propagates into its year.
    """
    first, last = years
    cells = array_of(f"coalesce(sum(CASE WHEN {quoted(year)} = # THEN {quoted(value)} END), 0.0D)", range(first, last + 1))
    return long.groupBy(*keys).agg(cells.alias(values))


def unpivot_series(
    series: DataFrame,
    keys: Sequence[str],
    years: tuple[int, int] = DEFAULT_YEARS,
    values: str = "values",
    value_name: str = "units",
) -> DataFrame:
    """One row per key and year, zeros included: ``keys, year, <value_name>``."""
    first, _ = years
    exploded = series.select(*keys, F.posexplode(values).alias("_pos", value_name))
    return exploded.select(*keys, (F.col("_pos") + F.lit(first)).cast("int").alias("year"), value_name)


def collapse_series(
    series: DataFrame,
    by: Sequence[str],
    years: tuple[int, int] = DEFAULT_YEARS,
    values: str = "values",
) -> DataFrame:
    """Element-wise sum of the series of each ``by`` group.

    With ``by=[]`` every series collapses into one row labelled
    ``national`` (no row when the input is empty). Partial sums are formed in
    every task, so a state holding a large share of rows costs no more in the
    shuffle than any other.
    """
    n = series_length(years)
    sums = series_sums(values, n).alias(values)
    if by:
        return series.groupBy(*by).agg(sums)
    total = series.agg(F.count(F.lit(1)).alias("_n"), sums)
    return total.filter(F.col("_n") > 0).select(F.lit(NATIONAL_AREA).alias("area"), values)


def with_series_total(
    series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, values: str = "values", name: str = "total"
) -> DataFrame:
    """Add the sum of all values, added from first year to last."""
    return series.withColumn(name, series_total(values, series_length(years)))


def normalize_share(series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, values: str = "values") -> DataFrame:
    """Replace each value by ``value / total * 100`` (NULL when total is 0)."""
    n = series_length(years)
    with_total = series.withColumn("_total", series_total(values, n))
    return with_total.withColumn(values, series_share(values, "_total", n)).drop("_total")


def top_k_series(
    series: DataFrame,
    keys: Sequence[str],
    k: int = DEFAULT_K,
    years: tuple[int, int] = DEFAULT_YEARS,
    values: str = "values",
) -> DataFrame:
    """The ``k`` series with the greatest total, over the whole input.

    A NaN total ranks above every number; equal totals go to the greater
    key, compared as text, key by key. ``rank`` is 1 for the greatest. The
    plan is a per-partition top-k followed by a merge of k rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    if not isinstance(k, int) or isinstance(k, bool):
        raise TypeError("k must be an integer")
    ranked = with_series_total(series, years, values)
    order = [F.col("total").desc()] + [F.col(c).desc() for c in keys]
    if k <= 0:
        return ranked.limit(0).withColumn("rank", F.lit(0))
    top = ranked.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def slice_series(
    series: DataFrame, years: tuple[int, int], lo: int, hi: int, values: str = "values"
) -> DataFrame:
    """Cut every series to the years ``lo..hi``, chosen by year."""
    return series.withColumn(values, slice_years(values, years, lo, hi))


def yearly_means(series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, values: str = "values") -> DataFrame:
    """Mean of each year's value over all series: ``year, mean``.

    Zero-filled years count in the divisor. One global aggregation with a
    partial sum per task; no rows when there are no series.
    """
    n = series_length(years)
    agg = series.agg(
        F.count(F.lit(1)).alias("_n"),
        series_sums(values, n).alias("_sums"),
    )
    rows = agg.filter(F.col("_n") > 0).select("_n", F.posexplode("_sums").alias("_pos", "_sum"))
    return rows.select(
        (F.col("_pos") + F.lit(years[0])).cast("int").alias("year"),
        (F.col("_sum") / F.col("_n")).alias("mean"),
    )


def means_series(series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, values: str = "values") -> DataFrame:
    """The yearly means as a single series row (``values`` of means)."""
    n = series_length(years)
    agg = series.agg(
        F.count(F.lit(1)).alias("_n"),
        series_sums(values, n).alias("_sums"),
    )
    return agg.filter(F.col("_n") > 0).select(F.transform("_sums", lambda s: s / F.col("_n")).alias(values))
