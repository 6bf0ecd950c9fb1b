"""The registered trend fits against NumPy least squares on the series that they describe."""

from __future__ import annotations

import numpy as np
import pytest

from dosetrend.functions.stats import t_two_sided_p
from dosetrend.plans import model_jobs, trend_jobs


def fitted(values, first, last):
    """Slope, intercept, standard error of the slope and fitted values over the years given."""
    x, y = np.arange(first, last + 1), np.array(values[first - 1992 : last - 1991])
    slope, intercept = np.polyfit(x - 2000.0, y, 1)
    line = slope * (x - 2000) + intercept
    error = np.sqrt(((y - line) ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
    return slope, intercept - 2000 * slope, error, line


@pytest.mark.parametrize(
    "job, series, first",
    [
        (model_jobs.nonopioid_mean_trend, trend_jobs.build_trends_nonopioid_national, 2007),
        (model_jobs.opioid_mean_trend, trend_jobs.build_trends_opioid_national, 1997),
    ],
)
def test_mean_trends(spark, small_dir, job, series, first):
    means = np.mean([r["values"] for r in series(spark, small_dir).collect()], axis=0)
    slope, intercept, error, line = fitted(means, first, 2017)
    got = job(spark, small_dir).collect()
    assert len(got) == 1 and got[0].n == 2018 - first
    assert [got[0].slope, got[0].intercept, got[0].slope_se, got[0].t] == pytest.approx([slope, intercept, error, slope / error], rel=1e-6)
    kind = "opioid" if first == 1997 else "nonopioid"
    rows = model_jobs.mean_trend_predictions(spark, small_dir).where(f"class = '{kind}'").orderBy("year").collect()
    assert [r.year for r in rows] == list(range(first, 2018))
    assert [r.fitted for r in rows] == pytest.approx(line.tolist(), rel=1e-6)


def test_state_and_package_trends(spark, small_dir):
    states = {r.area: r["values"] for r in trend_jobs.area_series_opioid(spark, small_dir).collect()}
    got = {r.area: r for r in model_jobs.area_trend_fit(spark, small_dir).collect()}
    assert set(got) == set(states)
    packages = {r.item: r["values"] for r in trend_jobs.build_trends_opioid_national(spark, small_dir).collect()}
    tested = {r.item: r for r in model_jobs.trend_significance_per_series(spark, small_dir).collect()}
    assert set(tested) == set(packages)
    checked = 0
    for key, values in [*states.items(), *packages.items()]:
        slope, _, error, _ = fitted(values, 2007, 2017)
        if error > 1e-6 * max(values):
            row = got[key] if key in states else tested[key]
            assert row.slope_se == pytest.approx(error, rel=1e-6)
            assert row.p == pytest.approx(t_two_sided_p(slope / error, 9), rel=1e-5, abs=1e-15)
            checked += 1
    assert checked > 20


def test_a_rerun_replaces_the_current_table(spark, small_dir):
    from dosetrend.plans.tables import current_table

    trend_jobs.build_trends_opioid_national(spark, small_dir)
    first = current_table(spark, small_dir, "trend_opioid_national")
    trend_jobs.build_trends_opioid_national(spark, small_dir)
    second = current_table(spark, small_dir, "trend_opioid_national")
    assert first.count() == second.count() > 0
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert current_table(spark, small_dir, "never_written") is None
