"""Publishing a complete trend release: all tables from the same input, and readers who never see half of one.

A run writes its tables to new folders and, last of all, the list of them. That
list is the release: readers look for the newest finished list and take every table
from where it says. A run that fails leaves no list, so the former release stays
in place; a rerun replaces it whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_K, DEFAULT_YEARS
from dosetrend.functions.series import series_total
from dosetrend.operators.aggregate import yearly_totals
from dosetrend.operators.clean import clean_facts
from dosetrend.operators.correlate import pair_correlations
from dosetrend.operators.series import series_length, top_k_series
from dosetrend.plans.correlation_jobs import shares, topk_national_pairs
from dosetrend.plans.series_store import KEYS, finished_series, tables_with_series
from dosetrend.plans.tables import Tables, current_table

RELEASE = "trend_release"


def release_tables(t: Tables) -> dict[str, DataFrame]:
    """The tables of a release by name; all series come from the finished ones of ``t``."""
    found = {}
    for drug_type in ("opioid", "nonopioid"):
        series = {level: finished_series(t, drug_type, level) for level in KEYS}
        found[f"area_series_{drug_type}"] = series["area"]
        for level in ("national", "state"):
            found[f"build_trends_{drug_type}_{level}"] = series[level]
            found[f"top_k_{drug_type}_{level}"] = top_k_series(series[level], KEYS[level], DEFAULT_K, DEFAULT_YEARS)
    found["yearly_totals"] = yearly_totals(clean_facts(t.utilization(), flag_mode="false", drop_unassigned=False))
    found["corr_topk_national"] = topk_national_pairs(t)
    areas = [shares(found[f"area_series_{drug_type}"]) for drug_type in ("opioid", "nonopioid")]
    found["corr_sum_state"] = pair_correlations(*areas, ["area"], ["area"], DEFAULT_YEARS)
    return found


def _summary(name: str, table: DataFrame, location: str) -> DataFrame:
    """Name, number of rows and sum of units of a written table; tables without units have none."""
    units = F.lit(None).cast("double")
    if "values" in table.columns or "units" in table.columns:
        value = series_total("values", series_length(DEFAULT_YEARS)) if "values" in table.columns else F.col("units")
        units = F.coalesce(F.sum(value), F.lit(0.0))
    return table.agg(F.count(F.lit(1)).alias("n_rows"), units.alias("units")).select(
        F.lit(name).alias("table_name"), "n_rows", "units", F.lit(location).alias("location")
    )


def publish_trend_release(spark: SparkSession, root: str) -> DataFrame:
    """Write all series, state totals, top lists and summary correlations as one release; return a row per table."""
    t = tables_with_series(spark, root)
    rows = []
    for name, table in release_tables(t).items():
        rows.append(_summary(name, t.persist(table, f"{RELEASE}_tables/{name}"), t.output(f"{RELEASE}_tables/{name}")))
    return t.persist(reduce(DataFrame.unionByName, rows), RELEASE).drop("location")


def open_release(spark: SparkSession, root: str) -> list[str]:
    """Name the tables of the newest release for SQL in this session, and return their names.

    All names lead to the same release until this is called again, whatever is
    published meanwhile.
    """
    release = current_table(spark, root, RELEASE)
    if release is None:
        raise LookupError(f"no finished release over {root}")
    places = {row["table_name"]: row["location"] for row in release.collect()}
    for name, location in places.items():
        spark.read.parquet(location).createOrReplaceTempView(name)
    return sorted(places)
