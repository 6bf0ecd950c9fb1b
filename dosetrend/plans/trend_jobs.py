"""Jobs that build, reshape and rank the yearly series of a drug class.

Each job takes the session and a folder of input tables and returns a
DataFrame. Jobs whose result is a table others use (series, yearly sums,
area series, shares) write it to a new folder of the output, which readers of
the table then find (``tables.current_table``), and return it read back. The
``build_trends_*`` jobs start from the raw facts; all others use the finished
series of ``series_store``, which are built once for the same input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_K, DEFAULT_YEARS
from dosetrend.operators.series import (
    collapse_series,
    dense_series,
    normalize_share,
    slice_series,
    top_k_series,
    unpivot_series,
    with_series_total,
    yearly_means,
)
from dosetrend.functions.series import elements
from dosetrend.plans.series_store import finished_series, tables_with_series
from dosetrend.plans.tables import Tables
from dosetrend.plans.trends import build_trends, check_options, current_facts, series_from_sums, yearly_sums

YEARS = DEFAULT_YEARS


# ---------------------------------------------------------------- inputs


def class_series(t: Tables, drug_type: str, level: str, canonical: bool = False) -> DataFrame:
    """Dense series of one class and level; only series with canonical keys are built anew from the raw facts."""
    check_options(drug_type, level, canonical)
    if canonical:
        return build_trends(t.utilization(), t.class_list(drug_type), drug_type, level, YEARS, canonical)
    return finished_series(t, drug_type, level)


def area_series(t: Tables, drug_type: str) -> DataFrame:
    """Per-state series of all items of a class (``area, values``)."""
    return finished_series(t, drug_type, "area")


# ---------------------------------------------------------------- trend builds


def _build_and_write(t: Tables, drug_type: str, level: str, canonical: bool, name: str, raw: DataFrame | None = None) -> DataFrame:
    """Write the yearly sums side table, then the series table built from it."""
    check_options(drug_type, level, canonical)
    facts = raw if raw is not None else t.utilization()
    sums = t.persist(yearly_sums(facts, t.class_list(drug_type), drug_type, canonical), f"{name}_yearly_sums")
    return t.persist(series_from_sums(sums, level, YEARS), name)


def build_trends_opioid_national(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1992-2018 units series per opioid package, national level."""
    return _build_and_write(Tables(spark, root), "opioid", "national", False, "trend_opioid_national")


def build_trends_opioid_state(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1992-2018 units series per opioid package and state."""
    return _build_and_write(Tables(spark, root), "opioid", "state", False, "trend_opioid_state")


def build_trends_nonopioid_national(spark: SparkSession, root: str) -> DataFrame:
    """Dense series per non-opioid plain package key, national level."""
    return _build_and_write(Tables(spark, root), "nonopioid", "national", False, "trend_nonopioid_national")


def build_trends_nonopioid_state(spark: SparkSession, root: str) -> DataFrame:
    """Dense series per non-opioid plain package key and state."""
    return _build_and_write(Tables(spark, root), "nonopioid", "state", False, "trend_nonopioid_state")


def build_trends_nonopioid_national_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Non-opioid national series keyed by the canonical 11-digit code on both sides."""
    return _build_and_write(Tables(spark, root), "nonopioid", "national", True, "trend_nonopioid_national_canonical")


def build_trends_nonopioid_state_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Non-opioid series per canonical code and state."""
    return _build_and_write(Tables(spark, root), "nonopioid", "state", True, "trend_nonopioid_state_canonical")


def build_trends_opioid_national_current(spark: SparkSession, root: str) -> DataFrame:
    """Opioid national series from the current version of each fact only."""
    t = Tables(spark, root)
    return _build_and_write(t, "opioid", "national", False, "trend_opioid_national_current", raw=current_facts(t.utilization()))


def opioid_yearly_sums(spark: SparkSession, root: str) -> DataFrame:
    """Opioid units per package, state and year; every year present kept."""
    t = Tables(spark, root)
    return yearly_sums(t.utilization(), t.opioid_catalog(), "opioid")


def nonopioid_yearly_sums(spark: SparkSession, root: str) -> DataFrame:
    """Non-opioid units per plain package key, state and year; every year kept."""
    t = Tables(spark, root)
    return yearly_sums(t.utilization(), t.ndc_directory(), "nonopioid")


# ---------------------------------------------------------------- reshaping


def series_totals(spark: SparkSession, root: str) -> DataFrame:
    """Opioid national series with their all-years total."""
    return with_series_total(class_series(Tables(spark, root), "opioid", "national"), YEARS)


def series_long(spark: SparkSession, root: str) -> DataFrame:
    """Opioid national series as one row per package and year, zeros included."""
    return unpivot_series(class_series(Tables(spark, root), "opioid", "national"), ["item"], YEARS)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Both classes' national series cut to 1992-2017 for charting."""
    t = tables_with_series(spark, root)
    parts = [
        slice_series(class_series(t, cls, "national"), YEARS, 1992, 2017).select(F.lit(cls).alias("class"), "item", "values")
        for cls in ("opioid", "nonopioid")
    ]
    return parts[0].unionByName(parts[1])


def yearly_means_nonopioid(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per year over all non-opioid national series, zeros counted."""
    return yearly_means(class_series(Tables(spark, root), "nonopioid", "national"), YEARS)


def yearly_means_opioid(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per year over all opioid national series, zeros counted."""
    return yearly_means(class_series(Tables(spark, root), "opioid", "national"), YEARS)


def share_series_opioid_national(spark: SparkSession, root: str) -> DataFrame:
    """Opioid national series as yearly percentages of their own total (written)."""
    t = Tables(spark, root)
    return t.persist(normalize_share(class_series(t, "opioid", "national"), YEARS), "share_opioid_national")


def share_series_area(spark: SparkSession, root: str) -> DataFrame:
    """Per-state opioid totals as yearly percentages of their own total."""
    t = Tables(spark, root)
    return normalize_share(area_series(t, "opioid"), YEARS)


# ---------------------------------------------------------------- area series


def area_series_opioid(spark: SparkSession, root: str) -> DataFrame:
    """One opioid series per state (sum over packages), written."""
    t = Tables(spark, root)
    return t.persist(area_series(t, "opioid"), "area_series_opioid")


def area_series_nonopioid(spark: SparkSession, root: str) -> DataFrame:
    """One non-opioid series per state (sum over package keys), written."""
    t = Tables(spark, root)
    return t.persist(area_series(t, "nonopioid"), "area_series_nonopioid")


def national_area_series(spark: SparkSession, root: str) -> DataFrame:
    """All opioid national series collapsed into one series labelled national."""
    return collapse_series(class_series(Tables(spark, root), "opioid", "national"), [], YEARS)


# ---------------------------------------------------------------- top-K


def top_k_opioid_national(spark: SparkSession, root: str) -> DataFrame:
    """The ten opioid packages with the largest 1992-2018 totals."""
    return top_k_series(class_series(Tables(spark, root), "opioid", "national"), ["item"], DEFAULT_K, YEARS)


def top_k_nonopioid_national(spark: SparkSession, root: str) -> DataFrame:
    """The ten non-opioid package keys with the largest 1992-2018 totals."""
    return top_k_series(class_series(Tables(spark, root), "nonopioid", "national"), ["item"], DEFAULT_K, YEARS)


def top_k_opioid_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten (opioid package, state) series with the largest totals overall."""
    return top_k_series(class_series(Tables(spark, root), "opioid", "state"), ["item", "area"], DEFAULT_K, YEARS)


def top_k_nonopioid_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten (non-opioid package key, state) series with the largest totals overall."""
    return top_k_series(class_series(Tables(spark, root), "nonopioid", "state"), ["item", "area"], DEFAULT_K, YEARS)


def top_k_area_series(spark: SparkSession, root: str) -> DataFrame:
    """The ten states with the largest opioid totals."""
    return top_k_series(area_series(Tables(spark, root), "opioid"), ["area"], DEFAULT_K, YEARS)


# ---------------------------------------------------------------- checks


def state_national_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per opioid package and year: national value, sum of state values, difference.

    Both series tables come from the same yearly sums, so the scan and the
    first aggregation run once and feed both.
    """
    t = Tables(spark, root)
    sums = yearly_sums(t.utilization(), t.opioid_catalog(), "opioid")
    national = dense_series(sums, ["item"], YEARS)
    by_item = collapse_series(dense_series(sums, ["item", "area"], YEARS), ["item"], YEARS)
    joined = national.join(by_item.withColumnRenamed("values", "state_values"), on="item", how="left")
    n = YEARS[1] - YEARS[0] + 1
    rows = F.array(
        *[
            F.struct(
                F.lit(YEARS[0] + i).alias("year"),
                national_v.alias("national"),
                F.coalesce(state_v, F.lit(0.0)).alias("state_sum"),
            )
            for i, (national_v, state_v) in enumerate(zip(elements("values", n), elements("state_values", n)))
        ]
    )
    exploded = joined.select("item", F.explode(rows).alias("_r"))
    return exploded.select(
        "item",
        F.col("_r.year").alias("year"),
        F.col("_r.national").alias("national"),
        F.col("_r.state_sum").alias("state_sum"),
        (F.col("_r.national") - F.col("_r.state_sum")).alias("difference"),
    )

