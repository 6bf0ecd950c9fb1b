"""Least-squares trend lines of series over a year window.

A dense series row already holds every point of its fit, and the years are
plan-time constants, so the fit is a row-wise projection: no explode, no
shuffle, one pass. Every statistic is an unrolled expression over the
window's positions. Points are chosen by year value, never by position, so
values are always paired with their own years.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrend.functions.series import array_of, at, dot, number, quoted, series_total, sum_of, year_positions
from dosetrend.functions.stats import t_quantile, t_two_sided_p_col



def _null() -> Column:
    """A typed NULL double (built per call: a column needs an active session)."""
    return F.lit(None).cast("double")


class _Window:
    """Fit window: positions in the series, their years and constants."""

    def __init__(self, years: tuple[int, int], lo: int, hi: int):
        self.pos = year_positions(years, lo, hi)
        self.xs = [years[0] + p for p in self.pos]
        self.n = len(self.pos)
        self.xbar = sum(self.xs) / self.n if self.n else 0.0
        self.sxx = sum((x - self.xbar) ** 2 for x in self.xs)


def fit_trend(
    series: DataFrame,
    keys: Sequence[str],
    years: tuple[int, int],
    lo: int,
    hi: int,
    values: str = "values",
) -> DataFrame:
    """One row per series: ``keys, values, n, slope, intercept, r2, ssr, e``.

    ``e`` holds the residuals in year order. Slope needs two distinct years;
    r2 is NULL for a constant response, whose SSR is exactly 0.
    """
    w = _Window(years, lo, hi)
    n_col = F.lit(w.n).cast("long").alias("n")
    if w.n < 2 or w.sxx == 0:
        return series.select(
            *keys, values, n_col, _null().alias("slope"), _null().alias("intercept"), _null().alias("r2"),
            _null().alias("ssr"), F.lit(None).cast("array<double>").alias("e"),
        )
    y = f"get({quoted(values)}, #)"
    each = ", ".join(y.replace("#", str(p)) for p in w.pos)
    centred = series.select(*keys, values, n_col, F.expr(f"{sum_of(y, w.pos)} / {number(w.n)}").alias("_mean"), F.expr(f"greatest({each}) = least({each})").alias("_const"))
    # With x the distance of a position's year from the mean year.
    x = f"(# - {number(w.xbar - years[0])})"
    fitted = centred.select(
        "*",
        F.expr(f"{sum_of(f'{x} * ({y} - _mean)', w.pos)} / {number(w.sxx)}").alias("slope"),
        F.expr(sum_of(f"({y} - _mean) * ({y} - _mean)", w.pos)).alias("_sst"),
    ).withColumn("intercept", F.expr(f"_mean - slope * {number(w.xbar)}"))
    residuals = fitted.withColumn("e", array_of(f"{y} - (intercept + slope * (# + {number(years[0])}))", w.pos))
    with_ssr = residuals.withColumn("ssr", F.when(F.col("_const"), F.lit(0.0)).otherwise(dot("e", "e", w.n)))
    r2 = F.when(~F.col("_const"), F.lit(1.0) - F.col("ssr") / F.col("_sst")).alias("r2")
    return with_ssr.select(*keys, values, "n", "slope", "intercept", r2, "ssr", "e")


def trend_inference(fit: DataFrame, years: tuple[int, int], lo: int, hi: int) -> DataFrame:
    """Add standard errors, t, two-sided p, the slope's 95% interval, adj_r2 and f.

    Degrees of freedom are ``n - 2``. With fewer than 3 points every
    inference column is NULL. When SSR is 0, or just rounding beside the values, t,
    p, the interval and f are NULL.
    """
    w = _Window(years, lo, hi)
    dfree = w.n - 2
    if dfree < 1 or w.sxx == 0:
        return fit.withColumns(
            {c: _null() for c in ("adj_r2", "slope_se", "intercept_se", "t", "p", "ci_low", "ci_high", "f")}
        )
    q = t_quantile(0.975, dfree)
    s2 = F.col("ssr") / F.lit(float(dfree))
    slope_se = F.sqrt(s2 / F.lit(w.sxx))
    intercept_se = F.sqrt(s2 * F.lit(1.0 / w.n + w.xbar**2 / w.sxx))
    defined = (F.col("ssr") != F.lit(0.0)) & (F.col("r2") != F.lit(1.0))  # else only rounding is left of SSR; NaN stays NaN
    t = F.when(defined, F.col("slope") / F.col("slope_se"))
    return (
        fit.withColumn("slope_se", slope_se)
        .withColumn("intercept_se", intercept_se)
        .withColumn("adj_r2", F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * F.lit((w.n - 1) / dfree))
        .withColumn("t", t)
        .withColumn("p", t_two_sided_p_col(F.col("t"), dfree))
        .withColumn("ci_low", F.when(defined, F.col("slope") - F.lit(q) * F.col("slope_se")))
        .withColumn("ci_high", F.when(defined, F.col("slope") + F.lit(q) * F.col("slope_se")))
        .withColumn("f", F.col("t") * F.col("t"))
    )


def residual_diagnostics(fit: DataFrame, n: int) -> DataFrame:
    """Add log_likelihood, aic, bic, durbin_watson, skew, kurtosis, jarque_bera.

    Uses the residual array ``e`` in year order and ``ssr``; NULL where a
    divisor or a logarithm's argument is 0.
    """
    if n < 1:
        return fit.withColumns(
            {c: _null() for c in ("log_likelihood", "aic", "bic", "durbin_watson", "skew", "kurtosis", "jarque_bera")}
        )
    ssr = F.col("ssr")
    positive = ssr > F.lit(0.0)
    ll = F.when(positive, F.lit(-n / 2.0) * (F.lit(math.log(2 * math.pi)) + F.log(ssr / F.lit(float(n))) + F.lit(1.0)))
    step = "(get(e, # + 1) - get(e, #))"

    def moment(power: int) -> Column:
        return F.expr(f"{sum_of(' * '.join(['(get(e, #) - _ebar)'] * power), range(n))} / {number(n)}")

    out = (
        fit.withColumn("log_likelihood", ll)
        .withColumn("aic", F.lit(-2.0) * F.col("log_likelihood") + F.lit(4.0))
        .withColumn("bic", F.lit(-2.0) * F.col("log_likelihood") + F.lit(2.0 * math.log(n)))
        .withColumn("durbin_watson", F.when(positive, F.expr(sum_of(f"{step} * {step}", range(n - 1))) / ssr))
        .withColumn("_ebar", series_total("e", n) / F.lit(float(n)))
        .withColumns({f"_m{power}": moment(power) for power in (2, 3, 4)})
    )
    has_spread = F.col("_m2") > F.lit(0.0)
    out = (
        out.withColumn("skew", F.when(has_spread, F.col("_m3") / F.pow(F.col("_m2"), F.lit(1.5))))
        .withColumn("kurtosis", F.when(has_spread, F.col("_m4") / (F.col("_m2") * F.col("_m2"))))
        .withColumn(
            "jarque_bera",
            F.lit(n / 6.0)
            * (F.col("skew") * F.col("skew") + (F.col("kurtosis") - F.lit(3.0)) * (F.col("kurtosis") - F.lit(3.0)) / F.lit(4.0)),
        )
    )
    return out.drop("_ebar", "_m2", "_m3", "_m4")


def predict_trend(
    series: DataFrame,
    fit: DataFrame,
    keys: Sequence[str],
    years: tuple[int, int],
    lo: int,
    hi: int,
    values: str = "values",
    value_name: str = "units",
) -> DataFrame:
    """Per key and year of the window: the value, the fitted value and the residual.

    ``fit`` must carry ``keys, slope, intercept``; when it was computed from
    ``series`` itself, pass the same frame for both to avoid a join.
    """
    w = _Window(years, lo, hi)
    if fit is series:
        joined = series
    else:
        joined = series.join(fit.select(*keys, "slope", "intercept"), on=list(keys), how="inner")
    points = F.array(
        *[F.struct(F.lit(x).cast("int").alias("year"), at(values, p).alias(value_name)) for x, p in zip(w.xs, w.pos)]
    )
    exploded = joined.select(*keys, "slope", "intercept", F.explode(points).alias("_pt"))
    fitted = F.col("intercept") + F.col("slope") * F.col("_pt.year").cast("double")
    return exploded.select(
        *keys,
        F.col("_pt.year").alias("year"),
        F.col("_pt." + value_name).alias(value_name),
        fitted.alias("fitted"),
        (F.col("_pt." + value_name) - fitted).alias("residual"),
    )
