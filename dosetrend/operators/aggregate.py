"""Sums of reimbursed units at several grains, and the population comparison.

Every sum is one hash aggregation with partial sums formed in each task
before the shuffle, so a state or drug holding a large share of the rows
sends one row per task into the exchange, not its whole volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrend.operators.clean import drop_unassigned_area, flag_keeps, repair_swapped_columns
from dosetrend.functions.parsing import parse_finite_double


def sum_units(df: DataFrame, keys: Sequence[str], value: str = "units", name: str = "units") -> DataFrame:
    """``keys..., name``: the sum of ``value`` per key group; NaN propagates."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def yearly_totals(clean: DataFrame, year: str = "year", value: str = "units") -> DataFrame:
    """Total units per year (``year int, units``) over already-cleaned facts."""
    return clean.groupBy(F.col(year).try_cast("int").alias("year")).agg(F.sum(value).alias("units"))


def state_year_units(raw: DataFrame, years: Sequence[int]) -> DataFrame:
    """Units per state for each of ``years``, one column ``units_<year>`` each.

    Rules: swap repair; keep flags reading 'false' in any case; drop the
    placeholder state; units that are not finite numbers add nothing but
    still make their state present that year. A state absent in a year gets
    NULL there. One scan and one aggregation serve every year.
    """
    wanted = [str(y) for y in years]
    kept = drop_unassigned_area(repair_swapped_columns(raw.filter(F.col("year").isin(wanted))))
    kept = kept.filter(flag_keeps("suppression_used", "false_any_case"))
    units = parse_finite_double("units_reimbursed")
    cols = []
    for y in wanted:
        this_year = F.col("year") == F.lit(y)
        present = F.max(F.when(this_year, F.lit(1)))
        total = F.coalesce(F.sum(F.when(this_year, units)), F.lit(0.0))
        cols.append(F.when(present.isNotNull(), total).alias(f"units_{y}"))
    return kept.groupBy("state").agg(*cols)


def rank_ascending(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank from smallest ``value`` up, ties by ``key``.

    For small outputs only (one row per state): the ranking window has no
    partition key.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.col(value).asc(), F.col(key).asc())))


def units_per_population_change(
    units: DataFrame,
    population: DataFrame,
    y0: int,
    y1: int,
    area: str = "state",
) -> DataFrame:
    """Change in units between ``y0`` and ``y1`` over the change in population.

    ``units`` carries ``units_<y0>, units_<y1>`` per area; ``population`` is
    long (``area, year, population``). Rows are matched by area, never by
    position. The ratio is NULL when any input is NULL or the population did
    not change.
    """
    pop = population.filter(F.col("year").isin(y0, y1)).groupBy(area).agg(
        F.max(F.when(F.col("year") == y0, F.col("population"))).alias(f"population_{y0}"),
        F.max(F.when(F.col("year") == y1, F.col("population"))).alias(f"population_{y1}"),
    )
    joined = units.join(pop, on=area, how="left")
    du = F.col(f"units_{y1}") - F.col(f"units_{y0}")
    dp = (F.col(f"population_{y1}") - F.col(f"population_{y0}")).cast("double")
    return joined.select(
        area,
        f"units_{y0}",
        f"units_{y1}",
        f"population_{y0}",
        f"population_{y1}",
        F.try_divide(du, dp).alias("ratio"),
    )
