"""Correlation and trend fits checked against NumPy brute force on invented series."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from dosetrend.functions.stats import t_quantile, t_two_sided_p
from dosetrend.operators.correlate import PAIRS_PER_TASK, correlation_matrix, even_slices, label_pairs, opposed_candidates, pair_correlations, plan_tiles, standardize
from dosetrend.operators.regress import fit_trend, predict_trend, residual_diagnostics, trend_inference

YEARS = (1992, 2018)
N = 27


def random_series(rng, n_rows, prefix):
    rows = []
    for i in range(n_rows):
        if i % 3 == 0:
            values = [float(rng.randint(0, 40)) if rng.random() < 0.4 else 0.0 for _ in range(N)]
        else:
            values = [rng.uniform(0, 1000) for _ in range(N)]
        rows.append((f"{prefix}{i}", values))
    return rows


def brute_corr(a, b):
    a, b = np.array(a), np.array(b)
    if not (np.all(np.isfinite(a)) and np.all(np.isfinite(b))) or a.min() == a.max() or b.min() == b.max():
        return None
    da, db = a - a.mean(), b - b.mean()
    return float(np.clip((da * db).sum() / math.sqrt((da * da).sum() * (db * db).sum()), -1, 1))


def frame(spark, rows):
    return spark.createDataFrame(rows, "item string, values array<double>")


@pytest.mark.parametrize("max_broadcast", [250_000, 0])
def test_pairs_match_brute_force(spark, max_broadcast):
    rng = random.Random(5)
    left, right = random_series(rng, 12, "L"), random_series(rng, 9, "R")
    # Invented edge rows: constant, all zero, a NaN, and an exact mirror of L1.
    right += [("const", [3.0] * N), ("zero", [0.0] * N), ("nan", [float("nan")] + [1.0] * (N - 1))]
    right.append(("mirror", [-v for v in left[1][1]]))
    got = {
        (r.left_item, r.right_item): r.corr
        for r in pair_correlations(frame(spark, left), frame(spark, right), ["item"], ["item"], YEARS, max_broadcast_series=max_broadcast).collect()
    }
    assert len(got) == len(left) * len(right)
    for lk, lv in left:
        for rk, rv in right:
            want = brute_corr(lv, rv)
            if want is None:
                assert got[(lk, rk)] is None
            else:
                assert got[(lk, rk)] == pytest.approx(want, abs=1e-12)
    assert got[("L1", "mirror")] == pytest.approx(-1.0, abs=1e-12)


def test_self_pairs_symmetric_with_unit_diagonal(spark):
    rows = random_series(random.Random(9), 8, "S") + [("flat", [1.0] * N)]
    got = {(r.left_item, r.right_item): r.corr for r in pair_correlations(frame(spark, rows), None, ["item"], years=YEARS).collect()}
    assert len(got) == len(rows) ** 2
    for (a, b), r in got.items():
        assert r == got[(b, a)]
        if a == b:
            assert r is None if a == "flat" else r == pytest.approx(1.0, abs=1e-12)


def test_threshold_keeps_only_pairs_strictly_below(spark):
    rng = random.Random(2)
    left = random_series(rng, 10, "L")
    right = [("opp", [-v for v in left[2][1]]), ("same", list(left[2][1]))]
    below = pair_correlations(frame(spark, left), frame(spark, right), ["item"], ["item"], YEARS, below=-0.89).collect()
    assert ("L2", "opp") in {(r.left_item, r.right_item) for r in below}
    assert all(r.corr < -0.89 for r in below)


def opposed_series(rng, n_rows, prefix):
    """Invented trend-shaped series with noise, half of them mirrored, some near-copies."""
    rows = []
    for i in range(n_rows):
        slope, bend = rng.uniform(-5, 5), rng.uniform(-0.3, 0.3)
        sign = -1.0 if i % 2 else 1.0
        noise = 0.5 if i % 5 == 0 else rng.uniform(0, 40)
        values = [500 + sign * (slope * t + bend * t * t) + rng.gauss(0, noise) for t in range(N)]
        rows.append((f"{prefix}{i}", values))
    # A hot cell: many near-identical rising lines.
    rows += [(f"{prefix}hot{i}", [100.0 + 3.0 * t + rng.gauss(0, 0.01) for t in range(N)]) for i in range(30)]
    rows += [(f"{prefix}flat", [7.0] * N), (f"{prefix}nan", [float("nan")] * N)]
    return rows


@pytest.mark.parametrize("below", [-0.89, -0.5, -0.995])
@pytest.mark.parametrize("max_broadcast,rows_per_cell", [(250_000, 50_000), (0, 1), (0, 7)])
def test_threshold_join_matches_brute_force(spark, below, max_broadcast, rows_per_cell):
    rng = random.Random(11)
    left, right = opposed_series(rng, 60, "L"), opposed_series(rng, 25, "R")
    want = set()
    for lk, lv in left:
        for rk, rv in right:
            r = brute_corr(lv, rv)
            if r is not None and r < below:
                want.add((lk, rk))
    got = pair_correlations(
        frame(spark, left), frame(spark, right), ["item"], ["item"], YEARS, below=below,
        max_broadcast_series=max_broadcast, rows_per_cell_task=rows_per_cell,
    ).collect()
    pairs = [(r.left_item, r.right_item) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want
    assert len(want) >= 5


def test_few_pairs_become_candidates(spark):
    rng = random.Random(21)
    shapes = [[rng.gauss(0, 1) for _ in range(N)] for _ in range(40)]

    def series(shape):
        size = rng.choice((-3, 3))
        return [size * x + rng.gauss(0, 0.2) for x in shape]

    def rows(count, prefix):
        return [(f"{prefix}{i}", series(shapes[i % 40])) for i in range(count)]

    left, right = rows(400, "L"), rows(300, "R")
    zl = standardize(frame(spark, left), ["item"], "left_", YEARS, "values").checkpoint()
    zr = standardize(frame(spark, right), ["item"], "right_", YEARS, "values").checkpoint()
    candidates = {(r.left_item, r.right_item) for r in opposed_candidates(zl, zr, 400, 300, -0.89, 1_000, 1_000, spark).collect()}
    a, b = (np.array([v for _, v in side]) for side in (left, right))
    opposed = {(left[i][0], right[j][0]) for i, j in np.argwhere(np.corrcoef(a, b)[:400, 400:] < -0.89)}
    assert opposed and opposed <= candidates
    assert len(candidates) < 0.1 * 400 * 300


def test_every_core_scores_as_many_slices_of_pairs():
    for cores in (1, 8, 12):
        for pairs in (0, 1_000, 83_000_000, 640_000_000):
            slices = even_slices(pairs, cores)
            assert slices >= cores and slices % cores == 0
            assert pairs <= slices * PAIRS_PER_TASK
            assert slices == cores or pairs > (slices - cores) * PAIRS_PER_TASK


def test_tasks_keep_their_size_when_both_sides_double():
    for n_small, n_big in ((10, 10), (300_000, 300_000), (300_000, 5_000_000), (1_000_000, 4_000_000)):
        for times in (1, 2, 4):
            small, big = plan_tiles(n_small * times, n_big * times)
            pairs = n_small * n_big * times**2 / (small * big)
            assert pairs <= 1.01 * PAIRS_PER_TASK
            assert pairs >= 0.4 * PAIRS_PER_TASK or small * big == 1


@pytest.mark.parametrize("max_broadcast", [250_000, 0])
def test_threshold_join_self_pairs(spark, max_broadcast):
    rows = opposed_series(random.Random(3), 50, "S")
    want = set()
    for a, av in rows:
        for b, bv in rows:
            r = brute_corr(av, bv)
            if r is not None and r < -0.89:
                want.add((a, b))
    got = pair_correlations(
        frame(spark, rows), None, ["item"], years=YEARS, below=-0.89, max_broadcast_series=max_broadcast, rows_per_cell_task=3
    ).collect()
    assert {(r.left_item, r.right_item) for r in got} == want and len(got) == len(want)


def test_tiled_all_pairs_match_broadcast(spark):
    rows = opposed_series(random.Random(4), 30, "T")
    other = opposed_series(random.Random(6), 11, "U")
    tiled = pair_correlations(frame(spark, rows), frame(spark, other), ["item"], ["item"], YEARS, max_broadcast_series=0)
    plain = pair_correlations(frame(spark, rows), frame(spark, other), ["item"], ["item"], YEARS)
    a = sorted(map(tuple, tiled.collect()), key=lambda r: (r[0], r[1]))
    b = sorted(map(tuple, plain.collect()), key=lambda r: (r[0], r[1]))
    assert len(a) == len(rows) * len(other) and a == b


def test_labels_and_matrix(spark):
    pairs = spark.createDataFrame(
        [("1", "CA", "2", "NY", 0.5), ("1", "CA", "3", "TX", -0.25)],
        "left_item string, left_area string, right_item string, right_area string, corr double",
    )
    labelled = label_pairs(pairs, ["left_item", "left_area"], ["right_item", "right_area"])
    assert sorted(map(tuple, labelled.collect())) == [("1 CA", "2 NY", 0.5), ("1 CA", "3 TX", -0.25)]
    grid = correlation_matrix(labelled, "left_label", "right_label")
    assert grid.columns == ["left_label", "2 NY", "3 TX"]
    assert tuple(grid.first()) == ("1 CA", 0.5, -0.25)


def test_student_t_values():
    assert t_two_sided_p(2.3094, 3) == pytest.approx(0.104088, abs=1e-6)
    assert t_quantile(0.975, 9) == pytest.approx(2.2621571628, abs=1e-9)
    assert t_quantile(0.975, 1) == pytest.approx(12.7062047362, abs=1e-8)
    assert t_quantile(0.975, 2) == pytest.approx(4.3026527297, abs=1e-9)
    assert t_two_sided_p(11.8446, 9) == pytest.approx(8.604e-07, rel=2e-3)


def brute_fit(xs, ys):
    x, y = np.array(xs, float), np.array(ys, float)
    X = np.column_stack([np.ones_like(x), x])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    ssr = float(e @ e)
    sxx = float(((x - x.mean()) ** 2).sum())
    se = math.sqrt(ssr / (len(x) - 2) / sxx)
    return beta[1], beta[0], 1 - ssr / float(((y - y.mean()) ** 2).sum()), se, e


def test_fit_and_inference_match_least_squares(spark):
    rng = random.Random(4)
    rows = random_series(rng, 6, "F")
    fit = trend_inference(fit_trend(frame(spark, rows), ["item"], YEARS, 2007, 2017), YEARS, 2007, 2017)
    got = {r.item: r for r in fit.collect()}
    xs = list(range(2007, 2018))
    for key, values in rows:
        ys = values[15:26]
        if min(ys) == max(ys):
            continue
        slope, intercept, r2, se, _ = brute_fit(xs, ys)
        r = got[key]
        assert r.n == 11
        assert r.slope == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert r.intercept == pytest.approx(intercept, rel=1e-7)
        assert r.r2 == pytest.approx(r2, rel=1e-9, abs=1e-12)
        assert r.slope_se == pytest.approx(se, rel=1e-9)
        assert r.p == pytest.approx(t_two_sided_p(slope / se, 9), rel=1e-9, abs=1e-15)
        q = t_quantile(0.975, 9)
        assert r.ci_low == pytest.approx(slope - q * se, rel=1e-9, abs=1e-9)


def test_constant_and_perfect_fits(spark):
    rows = [("flat", [5.0] * N), ("line", [float(2 * i) for i in range(N)])]
    fit = trend_inference(fit_trend(frame(spark, rows), ["item"], YEARS, 2007, 2017), YEARS, 2007, 2017)
    got = {r.item: r for r in fit.collect()}
    assert got["flat"].r2 is None and got["flat"].ssr == 0.0 and got["flat"].slope_se == 0.0
    assert got["flat"].t is None and got["flat"].p is None
    assert got["line"].slope == pytest.approx(2.0) and got["line"].r2 == pytest.approx(1.0)


def test_predictions_and_diagnostics(spark):
    rows = random_series(random.Random(8), 3, "P")
    fit = fit_trend(frame(spark, rows), ["item"], YEARS, 1997, 2017)
    pred = predict_trend(fit, fit, ["item"], YEARS, 1997, 2017).collect()
    assert len(pred) == 3 * 21
    for key, _ in rows:
        assert abs(sum(r.residual for r in pred if r.item == key)) < 1e-6
    diag = {r.item: r for r in residual_diagnostics(fit, 21).collect()}
    xs = list(range(1997, 2018))
    for key, values in rows:
        ys = values[5:26]
        *_, e = brute_fit(xs, ys)
        ssr, n = float(e @ e), len(e)
        ll = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
        c = e - e.mean()
        m2, m3, m4 = (c**2).mean(), (c**3).mean(), (c**4).mean()
        r = diag[key]
        assert r.log_likelihood == pytest.approx(ll, rel=1e-9)
        assert r.bic == pytest.approx(-2 * ll + 2 * math.log(n), rel=1e-9)
        assert r.durbin_watson == pytest.approx(float((np.diff(e) ** 2).sum() / ssr), rel=1e-7)
        assert r.skew == pytest.approx(m3 / m2**1.5, rel=1e-6, abs=1e-9)
        assert r.kurtosis == pytest.approx(m4 / m2**2, rel=1e-6)


def test_a_missing_number_stays_nan_in_every_statistic(spark):
    values = [float(i * i) for i in range(N)]
    values[20] = float("nan")
    fit = fit_trend(frame(spark, [("nan", values), ("line", [2.0 * i for i in range(N)])]), ["item"], YEARS, 2007, 2017)
    rows = {r["item"]: r for r in trend_inference(fit, YEARS, 2007, 2017).collect()}
    assert all(math.isnan(rows["nan"][c]) for c in ("slope", "r2", "t", "p", "ci_low", "ci_high", "f"))
    assert rows["line"]["slope"] == pytest.approx(2.0) and rows["line"]["t"] is None


@pytest.mark.parametrize("below", [None, -0.89])
def test_pairs_are_scored_by_methods_that_the_jvm_compiles(spark, capsys, below):
    """The JVM only interprets methods of over 8,000 bytes, which made a pair take twenty times as long."""
    rng = random.Random(8)
    left, right = frame(spark, random_series(rng, 9, "L")), frame(spark, random_series(rng, 9, "R"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pair_correlations(left, right, ["item"], years=YEARS, below=below).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000
