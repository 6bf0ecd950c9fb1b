"""Finished series: built in one scan of the facts, reused for the same files, built again when a file changes."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from dosetrend.plans.correlation_jobs import corr_sum_state, corr_topk_national
from dosetrend.plans.series_store import files_mark, finished_series, series_folders, tagged_facts
from dosetrend.plans.tables import Tables
from dosetrend.plans.trends import build_trends

from helpers import assert_same_rows


def _copy(source: str, target) -> str:
    for name in ("utilization", "opioid_catalog", "ndc_directory"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), target / f"{name}.parquet")
    return str(target)


def test_both_classes_share_one_scan(spark, small_dir):
    t = Tables(spark, small_dir)
    facts = tagged_facts(t.utilization(), {c: t.class_list(c) for c in ("opioid", "nonopioid")})
    plan = facts.groupBy("class", "item", "area").agg(F.sum("units"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("units_reimbursed") > 0 and plan.count("suppression_used#") > 0
    scans = [line for line in plan.splitlines() if "Relation" in line and "suppression_used" in line]
    assert len(scans) == 1


def test_series_equal_those_built_from_raw_facts(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        t = Tables(spark, root)
        for drug_type in ("opioid", "nonopioid"):
            for level in ("national", "state"):
                want = build_trends(t.utilization(), t.class_list(drug_type), drug_type, level)
                assert_same_rows(finished_series(t, drug_type, level).collect(), want.collect())


def test_second_study_reads_finished_series_and_changed_facts_build_new_ones(spark, small_dir, tmp_path):
    root = _copy(small_dir, tmp_path)
    corr_topk_national(spark, root).count()
    first = series_folders(Tables(spark, root), ["opioid", "nonopioid"])
    corr_sum_state(spark, root).count()
    again = Tables(spark, root)
    assert series_folders(again, ["opioid", "nonopioid"]) == first
    assert all("utilization" not in file for file in finished_series(again, "opioid", "area").inputFiles())

    facts = spark.read.parquet(f"{root}/utilization.parquet")
    more = facts.unionByName(facts.where("year = '2015'")).toPandas()
    more.to_parquet(f"{root}/utilization.parquet", coerce_timestamps="us")
    changed = Tables(spark, root)
    assert series_folders(changed, ["opioid"])["opioid"] != first["opioid"]
    want = build_trends(changed.utilization(), changed.opioid_catalog(), "opioid", "national")
    assert_same_rows(finished_series(changed, "opioid", "national").collect(), want.collect())


def test_mark_follows_names_and_sizes(spark, tmp_path):
    (tmp_path / "a").write_text("x")
    one = files_mark(spark, [str(tmp_path)])
    assert files_mark(spark, [str(tmp_path)]) == one
    (tmp_path / "b").write_text("x")
    two = files_mark(spark, [str(tmp_path)])
    (tmp_path / "b").write_text("xy")
    assert len({one, two, files_mark(spark, [str(tmp_path)])}) == 3
