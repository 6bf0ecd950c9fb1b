"""A release: complete, consistent, replaced as a whole, and left in place when a run fails."""

from __future__ import annotations

import os
import shutil

import pytest

from dosetrend.plans import release, trend_jobs
from dosetrend.plans.correlation_jobs import corr_sum_state

from helpers import assert_same_rows


def test_release_is_replaced_whole_or_not_at_all(spark, small_dir, tmp_path, monkeypatch):
    for name in ("utilization", "opioid_catalog", "ndc_directory"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    root = str(tmp_path)
    with pytest.raises(LookupError):
        release.open_release(spark, root)
    first = {r.table_name: r for r in release.publish_trend_release(spark, root).collect()}
    assert len(first) == 13 and release.open_release(spark, root) == sorted(first)
    assert all(spark.table(name).count() == row.n_rows for name, row in first.items())
    assert_same_rows(spark.table("top_k_opioid_state").collect(), trend_jobs.top_k_opioid_state(spark, root).collect())
    assert_same_rows(spark.table("corr_sum_state").collect(), corr_sum_state(spark, root).collect())
    units = [first[name].units for name in ("build_trends_opioid_national", "build_trends_opioid_state", "area_series_opioid")]
    assert units == pytest.approx([units[0]] * 3) and first["corr_sum_state"].units is None

    spark.read.parquet(os.path.join(small_dir, "utilization.parquet")).where("year > '2010'").toPandas().to_parquet(
        tmp_path / "utilization.parquet", coerce_timestamps="us"
    )
    with monkeypatch.context() as broken:
        broken.setattr(release, "topk_national_pairs", lambda t: spark.range(1).selectExpr("raise_error('made up for the test') AS corr"))
        with pytest.raises(Exception, match="made up for the test"):
            release.publish_trend_release(spark, root)
    release.open_release(spark, root)
    assert spark.table("yearly_totals").count() == first["yearly_totals"].n_rows
    second = {r.table_name: r for r in release.publish_trend_release(spark, root).collect()}
    release.open_release(spark, root)
    assert spark.table("yearly_totals").count() == second["yearly_totals"].n_rows < first["yearly_totals"].n_rows
