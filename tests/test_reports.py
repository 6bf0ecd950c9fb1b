"""Reports and text layouts checked on small invented tables."""

from __future__ import annotations

from dosetrend.operators.correlate import pair_correlations
from dosetrend.plans.fact_jobs import read_series_archive
from dosetrend.sources.readers import read_correlation_pairs, read_headed_series

NATIONAL = "trend_opioid_national"


def test_headed_series_follow_each_files_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("item,2001,2002\n0012,1.5,NaN\n")
    (tmp_path / "b.csv").write_text("2002,item,2001\n7.0,34,1.2E3\n")
    rows = {r.item: r["values"] for r in read_headed_series(spark, str(tmp_path)).collect()}
    assert rows["34"] == [1200.0, 7.0]
    assert rows["0012"][0] == 1.5 and rows["0012"][1] != rows["0012"][1]


def test_state_level_pair_lines(spark, tmp_path):
    (tmp_path / "pairs").write_text("012,AK,34,AL,-0.95\t\n012,AK,35,AL,\t\n")
    keys = ["left_item", "left_area", "right_item", "right_area"]
    got = sorted(map(tuple, read_correlation_pairs(spark, str(tmp_path), keys).collect()))
    assert got == [("012", "AK", "34", "AL", -0.95), ("012", "AK", "35", "AL", None)]


def test_no_pair_is_below_minus_one(spark):
    rows = spark.createDataFrame([("a", [1.0, 2.0, 3.0]), ("b", [3.0, 2.0, 1.0])], "item string, values array<double>")
    assert pair_correlations(rows, None, ["item"], years=(2001, 2003), below=-1.0).count() == 0


def test_full_cells_of_the_smaller_side_are_split(spark):
    rising = [(f"up{i}", [float(t) for t in range(27)]) for i in range(40)]
    falling = [(f"down{i}", [float(-t) for t in range(27)]) for i in range(50)]
    left, right = (spark.createDataFrame(r, "item string, values array<double>") for r in (rising, falling))
    pairs = pair_correlations(left, right, ["item"], below=-0.89, max_broadcast_series=0, rows_per_cell_task=7)
    assert pairs.count() == pairs.distinct().count() == 40 * 50
