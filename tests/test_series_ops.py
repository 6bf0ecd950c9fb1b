"""Dense series, reshaping, shares and top-K on small invented rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dosetrend.operators.series import (
    collapse_series,
    dense_series,
    normalize_share,
    top_k_series,
    unpivot_series,
    yearly_means,
)

YEARS = (1992, 1996)


def long_rows(spark, rows):
    return spark.createDataFrame(rows, "item string, area string, year int, units double")


def test_dense_series_fills_gaps_and_ignores_outside_years(spark):
    rows = [
        ("a", "CA", 1993, 2.0), ("a", "CA", 1993, 3.0), ("a", "NY", 1996, 1.0),
        ("a", "CA", 1991, 100.0), ("a", "CA", 1997, 100.0), ("b", "CA", 2019, 7.0),
    ]
    random.Random(3).shuffle(rows)
    got = {r.item: r["values"] for r in dense_series(long_rows(spark, rows), ["item"], YEARS).collect()}
    assert got == {"a": [0.0, 5.0, 0.0, 0.0, 1.0], "b": [0.0, 0.0, 0.0, 0.0, 0.0]}


def test_nan_propagates_into_its_year(spark):
    rows = [("a", "CA", 1992, float("nan")), ("a", "CA", 1993, 1.0)]
    values = dense_series(long_rows(spark, rows), ["item"], YEARS).first()["values"]
    assert values[0] != values[0] and values[1:] == [1.0, 0.0, 0.0, 0.0]


def test_state_series_sum_to_national(spark):
    rng = random.Random(7)
    rows = [(f"i{rng.randint(0, 5)}", rng.choice(["CA", "NY", "TX"]), rng.randint(1990, 1998), float(rng.randint(1, 9))) for _ in range(300)]
    df = long_rows(spark, rows).repartition(7)
    national = {r.item: r["values"] for r in dense_series(df, ["item"], YEARS).collect()}
    rolled = {r.item: r["values"] for r in collapse_series(dense_series(df, ["item", "area"], YEARS), ["item"], YEARS).collect()}
    assert national == rolled


def test_unpivot_then_densify_is_identity(spark):
    series = spark.createDataFrame([("a", [1.0, 0.0, 2.0, 0.0, 3.0]), ("b", [0.0] * 5)], "item string, values array<double>")
    long = unpivot_series(series, ["item"], YEARS)
    assert long.count() == 10
    back = dense_series(long, ["item"], YEARS, value="units")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, series.collect()))


def test_collapse_to_national_and_empty_input(spark):
    series = spark.createDataFrame([("a", [1.0, 2.0, 0.0, 0.0, 1.0]), ("b", [1.0, 0.0, 0.0, 0.0, 1.0])], "item string, values array<double>")
    row = collapse_series(series, [], YEARS).first()
    assert row.area == "national" and row["values"] == [2.0, 2.0, 0.0, 0.0, 2.0]
    assert collapse_series(series.limit(0), [], YEARS).count() == 0


def test_shares_sum_to_100_and_zero_total_gives_nulls(spark):
    series = spark.createDataFrame([("a", [1.0, 3.0, 0.0, 0.0, 4.0]), ("z", [0.0] * 5)], "item string, values array<double>")
    got = {r.item: r["values"] for r in normalize_share(series, YEARS).collect()}
    assert got["a"] == [12.5, 37.5, 0.0, 0.0, 50.0]
    assert got["z"] == [None] * 5


def test_yearly_means_count_zero_cells(spark):
    series = spark.createDataFrame([("a", [2.0, 0.0, 0.0, 0.0, 0.0]), ("b", [0.0] * 5)], "item string, values array<double>")
    got = sorted(map(tuple, yearly_means(series, YEARS).collect()))
    assert got == [(1992, 1.0), (1993, 0.0), (1994, 0.0), (1995, 0.0), (1996, 0.0)]
    assert yearly_means(series.limit(0), YEARS).count() == 0


def series_of_totals(spark, totals, partitions=1):
    rows = [(k, [t, 0.0, 0.0, 0.0, 0.0]) for k, t in totals.items()]
    return spark.createDataFrame(rows, "item string, values array<double>").repartition(partitions)


def test_top_k_ties_go_to_the_greater_key_as_text(spark):
    series = series_of_totals(spark, {"9": 5.0, "10": 5.0, "8": 1.0})
    got = [(r.item, r.rank) for r in top_k_series(series, ["item"], 1, YEARS).collect()]
    assert got == [("9", 1)]


def test_top_k_nan_ranks_first_and_k_bounds(spark):
    series = series_of_totals(spark, {"a": 3.0, "b": float("nan"), "c": 2.0})
    got = [r.item for r in top_k_series(series, ["item"], 2, YEARS).orderBy("rank").collect()]
    assert got == ["b", "a"]
    assert top_k_series(series, ["item"], 0, YEARS).count() == 0
    assert top_k_series(series, ["item"], 10, YEARS).count() == 3
    with pytest.raises(TypeError):
        top_k_series(series, ["item"], 2.5, YEARS)


def test_top_k_ignores_partitioning(spark):
    rng = random.Random(11)
    totals = {f"k{i}": float(rng.randint(0, 50)) for i in range(200)}
    one = [tuple(r) for r in top_k_series(series_of_totals(spark, totals, 1), ["item"], 10, YEARS).collect()]
    many = [tuple(r) for r in top_k_series(series_of_totals(spark, totals, 13), ["item"], 10, YEARS).collect()]
    assert sorted(one, key=lambda r: r[-1]) == sorted(many, key=lambda r: r[-1])
    expected = [k for k, _ in sorted(totals.items(), key=lambda kv: (kv[1], kv[0]), reverse=True)[:10]]
    assert [r[0] for r in sorted(one, key=lambda r: r[-1])] == expected


def test_top_k_plan_avoids_a_full_sort(spark):
    series = series_of_totals(spark, {"a": 1.0, "b": 2.0})
    plan = top_k_series(series, ["item"], 1, YEARS)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_no_python_udf_in_series_plans(spark):
    series = series_of_totals(spark, {"a": 1.0, "b": 2.0})
    plan = normalize_share(series, YEARS).select(F.col("values"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
