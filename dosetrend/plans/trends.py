"""From raw utilization facts to dense yearly series per drug class.

The plan is a single lazy chain that Catalyst optimizes end to end:

    scan (pruned to the used columns)
      -> swap repair, flag and state filters, units parse      (narrow)
      -> class key, broadcast semi join with the class list     (narrow)
      -> dense 1992-2018 arrays per item, state or both         (27 partial sums
                                                                 a task, one exchange)

Jobs that must keep the yearly sums per (item, state, year) write them first
and build the series from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosetrend.constants import DEFAULT_YEARS, FACT_KEY, VERSION_ORDER
from dosetrend.operators.catalog import fact_key, filter_by_catalog, nonopioid_keys, opioid_keys
from dosetrend.operators.clean import clean_facts, project_usage
from dosetrend.operators.aggregate import sum_units
from dosetrend.operators.series import dense_series
from dosetrend.operators.versions import latest_versions

DRUG_TYPES = ("opioid", "nonopioid")
LEVELS = ("national", "state")


def check_options(drug_type: str, level: str | None = None, canonical: bool = False) -> None:
    """Reject an unknown class or level instead of guessing one."""
    if drug_type not in DRUG_TYPES:
        raise ValueError(f"unknown drug class {drug_type!r}; expected one of {DRUG_TYPES}")
    if level is not None and level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")
    if canonical and drug_type != "nonopioid":
        raise ValueError("the canonical key rule applies to the non-opioid class")


def class_list_keys(class_list: DataFrame, drug_type: str, canonical: bool = False) -> DataFrame:
    """Distinct ``item`` keys of a class list (opioid catalog or product directory)."""
    check_options(drug_type, canonical=canonical)
    if drug_type == "opioid":
        return opioid_keys(class_list)
    return nonopioid_keys(class_list, canonical=canonical)


def class_facts(raw: DataFrame, class_list: DataFrame, drug_type: str, canonical: bool = False) -> DataFrame:
    """Cleaned facts of one class as ``item, area, year int, units``."""
    check_options(drug_type, canonical=canonical)
    facts = fact_key(clean_facts(raw), drug_type, canonical=canonical)
    kept = filter_by_catalog(facts, class_list_keys(class_list, drug_type, canonical))
    return project_usage(kept, item="item", area="state", year="year", units="units")


def yearly_sums(raw: DataFrame, class_list: DataFrame, drug_type: str, canonical: bool = False) -> DataFrame:
    """Units per ``item, area, year``, every year present kept, no zero rows."""
    return sum_units(class_facts(raw, class_list, drug_type, canonical), ["item", "area", "year"])


def series_from_sums(sums: DataFrame, level: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Dense series from facts or their yearly sums: per ``item`` (national) or ``item, area`` (state)."""
    if level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")
    keys = ["item"] if level == "national" else ["item", "area"]
    return dense_series(sums, keys, years)


def build_trends(
    raw: DataFrame,
    class_list: DataFrame,
    drug_type: str,
    level: str,
    years: tuple[int, int] = DEFAULT_YEARS,
    canonical: bool = False,
) -> DataFrame:
    """Raw facts to dense series of one class at one level (lazy)."""
    check_options(drug_type, level, canonical)
    return series_from_sums(class_facts(raw, class_list, drug_type, canonical), level, years)


def current_facts(raw: DataFrame) -> DataFrame:
    """The latest version of every fact key (revisions and repeats merged), with the columns that class facts are made from."""
    return latest_versions(raw.select(*FACT_KEY, *VERSION_ORDER, "suppression_used", "units_reimbursed"))
