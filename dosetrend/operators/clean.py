"""Cleaning raw utilization facts.

Each step is a narrow projection or filter, so a chain of them fuses into
the scan stage and runs before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrend.constants import SWAPPED_YEARS, UNASSIGNED_STATE
from dosetrend.functions.parsing import FOUR_DIGITS, normalized_flag, parse_double, parse_finite_double

FLAG_MODES = ("not_true", "false", "false_any_case")


def repair_swapped_columns(
    df: DataFrame,
    a: str = "suppression_used",
    b: str = "units_reimbursed",
    year: str = "year",
    years: Sequence[str] = SWAPPED_YEARS,
) -> DataFrame:
    """Exchange columns ``a`` and ``b`` on rows of the given years.

    Some yearly files carry the suppression flag and the units in each
    other's position. Both new values are computed from the input row in one
    projection, so the exchange never applies twice.
    """
    swapped = F.col(year).isin(list(years))
    return df.withColumns(
        {
            a: F.when(swapped, F.col(b)).otherwise(F.col(a)),
            b: F.when(swapped, F.col(a)).otherwise(F.col(b)),
        }
    )


def flag_keeps(flag: Column | str, mode: str) -> Column:
    """Predicate on the suppression flag that keeps a row.

    - ``not_true``: drop only the exact text 'true' ('TRUE' and NULL stay);
    - ``false``: keep only the exact text 'false';
    - ``false_any_case``: keep 'false' in any letter case.
    """
    f = F.col(flag) if isinstance(flag, str) else flag
    if mode == "not_true":
        return ~f.eqNullSafe("true")
    if mode == "false":
        return f.eqNullSafe("false")
    if mode == "false_any_case":
        return F.lower(f).eqNullSafe("false")
    raise ValueError(f"unknown flag mode {mode!r}; expected one of {FLAG_MODES}")


def drop_suppressed(df: DataFrame, flag: str = "suppression_used", mode: str = "not_true") -> DataFrame:
    """Remove suppressed rows; see :func:`flag_keeps` for the modes."""
    return df.filter(flag_keeps(flag, mode))


def drop_unassigned_area(df: DataFrame, area: str = "state", code: str = UNASSIGNED_STATE) -> DataFrame:
    """Remove rows of the placeholder state."""
    return df.filter(~F.col(area).eqNullSafe(code))


def with_units(df: DataFrame, text: str = "units_reimbursed", name: str = "units", finite: bool = False) -> DataFrame:
    """Add the parsed units; NULL where the text is not a number.

    ``finite=False`` accepts NaN and Infinity, as a Java parser does;
    ``finite=True`` accepts finite decimal numbers only.
    """
    parsed = parse_finite_double(text) if finite else parse_double(text)
    return df.withColumn(name, parsed)


def keep_numeric_units(df: DataFrame, text: str = "units_reimbursed", name: str = "units") -> DataFrame:
    """Parse the units and drop rows where that fails."""
    return with_units(df, text, name).filter(F.col(name).isNotNull())


def project_usage(
    df: DataFrame,
    item: Column | str = "item",
    area: Column | str = "state",
    year: Column | str = "year",
    units: Column | str = "units",
) -> DataFrame:
    """Keep the analysis columns ``item, area, year int, units``."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return df.select(
        c(item).alias("item"),
        c(area).alias("area"),
        c(year).try_cast("int").alias("year"),
        c(units).alias("units"),
    )


def clean_facts(raw: DataFrame, flag_mode: str = "not_true", drop_unassigned: bool = True) -> DataFrame:
    """The shared fact cleaning: repair, flag filter, state filter, units.

    Returns the raw columns plus ``units double``; rows whose units text is
    not a number are dropped.
    """
    df = repair_swapped_columns(raw)
    df = drop_suppressed(df, mode=flag_mode)
    if drop_unassigned:
        df = drop_unassigned_area(df)
    return keep_numeric_units(df)


def failure_reason(
    flag: str = "suppression_used",
    units: str = "units_reimbursed",
    year: str = "year",
    quarter: str = "quarter",
) -> Column:
    """The first validation rule a repaired fact row breaks, or NULL.

    Rules in order: the flag must read true or false (trimmed, any case);
    the year must be four digits; the quarter 1 to 4; an unsuppressed row
    must carry finite units.
    """
    f = normalized_flag(flag)
    return (
        F.when(f.isNull() | ~f.isin("true", "false"), F.lit("bad_flag"))
        .when(~F.coalesce(F.col(year).rlike(FOUR_DIGITS), F.lit(False)), F.lit("bad_year"))
        .when(~F.coalesce(F.col(quarter).isin("1", "2", "3", "4"), F.lit(False)), F.lit("bad_quarter"))
        .when((f == "false") & parse_finite_double(units).isNull(), F.lit("bad_units"))
    )


def classify_facts(raw: DataFrame) -> DataFrame:
    """Raw rows with their repaired fields and a ``reason`` (NULL when valid).

    The original text of the flag and units fields is kept as
    ``raw_suppression_used`` and ``raw_units_reimbursed``.
    """
    kept = raw.withColumns(
        {
            "raw_suppression_used": F.col("suppression_used"),
            "raw_units_reimbursed": F.col("units_reimbursed"),
        }
    )
    repaired = repair_swapped_columns(kept)
    return repaired.withColumn("reason", failure_reason())


def valid_facts(classified: DataFrame) -> DataFrame:
    """Typed rows of the facts that pass validation."""
    ok = classified.filter(F.col("reason").isNull())
    return ok.select(
        "utilization_type",
        "state",
        "labeler_code",
        "product_code",
        "package_size",
        "ndc",
        "product_name",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        (normalized_flag("suppression_used") == "true").alias("suppressed"),
        parse_finite_double("units_reimbursed").alias("units"),
        "source_file",
        "loaded_at",
    )


def rejected_facts(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The failing rows exactly as stored, with the first reason they failed."""
    restored = classified.withColumns(
        {
            "suppression_used": F.col("raw_suppression_used"),
            "units_reimbursed": F.col("raw_units_reimbursed"),
        }
    )
    return restored.filter(F.col("reason").isNotNull()).select(*columns, "reason")
