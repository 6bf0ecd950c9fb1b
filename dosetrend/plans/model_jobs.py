"""Linear trend models of the yearly series.

Mean-trend jobs average every series of a class per year (zero years count),
then fit that single mean series. Per-series jobs fit every package or state
series at once, row by row, with no shuffle beyond the series build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_YEARS
from dosetrend.operators.regress import fit_trend, predict_trend, residual_diagnostics, trend_inference
from dosetrend.operators.series import means_series
from dosetrend.plans.series_store import tables_with_series
from dosetrend.plans.tables import Tables
from dosetrend.plans.trend_jobs import area_series, class_series

YEARS = DEFAULT_YEARS

# Fit windows of the mean trends and of the per-series trends.
MEAN_WINDOWS = {"nonopioid": (2007, 2017), "opioid": (1997, 2017)}
SERIES_WINDOW = (2007, 2017)

TREND_COLUMNS = ["n", "slope", "intercept", "r2", "adj_r2", "slope_se", "intercept_se", "t", "p", "ci_low", "ci_high", "f"]
DIAGNOSTIC_COLUMNS = ["n", "log_likelihood", "aic", "bic", "durbin_watson", "skew", "kurtosis", "jarque_bera"]


def _mean_fit(t: Tables, drug_type: str) -> DataFrame:
    lo, hi = MEAN_WINDOWS[drug_type]
    means = means_series(class_series(t, drug_type, "national"), YEARS).select(F.lit(drug_type).alias("class"), "values")
    return trend_inference(fit_trend(means, ["class"], YEARS, lo, hi), YEARS, lo, hi)


def nonopioid_mean_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the yearly mean non-opioid series over 2007-2017, with inference statistics."""
    return _mean_fit(Tables(spark, root), "nonopioid").select(*TREND_COLUMNS)


def opioid_mean_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the yearly mean opioid series over 1997-2017, with inference statistics."""
    return _mean_fit(Tables(spark, root), "opioid").select(*TREND_COLUMNS)


def mean_trend_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Goodness of fit and residual diagnostics of both mean trends."""
    t = tables_with_series(spark, root)
    parts = []
    for cls in ("nonopioid", "opioid"):
        lo, hi = MEAN_WINDOWS[cls]
        n = hi - lo + 1
        parts.append(residual_diagnostics(_mean_fit(t, cls), n).select("class", *DIAGNOSTIC_COLUMNS))
    return parts[0].unionByName(parts[1])


def mean_trend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean, fitted value and residual of both mean trends."""
    t = tables_with_series(spark, root)
    parts = []
    for cls in ("nonopioid", "opioid"):
        lo, hi = MEAN_WINDOWS[cls]
        fit = _mean_fit(t, cls)
        pred = predict_trend(fit, fit, ["class"], YEARS, lo, hi, value_name="mean")
        parts.append(pred.select("class", "year", "mean", "fitted", "residual"))
    return parts[0].unionByName(parts[1])


def _series_fit(t: Tables) -> DataFrame:
    lo, hi = SERIES_WINDOW
    return fit_trend(class_series(t, "opioid", "national"), ["item"], YEARS, lo, hi)


def trend_fit_per_series(spark: SparkSession, root: str) -> DataFrame:
    """A 2007-2017 linear trend for every opioid national series."""
    return _series_fit(Tables(spark, root)).select("item", "n", "slope", "intercept", "r2")


def trend_significance_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Standard error, t, p and 95% interval of every opioid package's 2007-2017 slope."""
    lo, hi = SERIES_WINDOW
    fit = trend_inference(_series_fit(Tables(spark, root)), YEARS, lo, hi)
    return fit.select("item", "slope_se", "t", "p", "ci_low", "ci_high")


def trend_predictions_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Per opioid package and year 2007-2017: value, fitted value and residual."""
    lo, hi = SERIES_WINDOW
    fit = _series_fit(Tables(spark, root))
    return predict_trend(fit, fit, ["item"], YEARS, lo, hi).select("item", "year", "units", "fitted", "residual")


def area_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """A 2007-2017 linear trend of every state's opioid total series."""
    lo, hi = SERIES_WINDOW
    fit = trend_inference(fit_trend(area_series(Tables(spark, root), "opioid"), ["area"], YEARS, lo, hi), YEARS, lo, hi)
    return fit.select("area", "n", "slope", "intercept", "r2", "slope_se", "p")
