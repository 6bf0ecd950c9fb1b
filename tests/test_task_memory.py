"""Large tables are written and merged without sorting whole input splits in memory first."""

from __future__ import annotations

from dosetrend.operators.versions import latest_versions
from dosetrend.plans.tables import Tables
from dosetrend.plans.trends import current_facts
from dosetrend.sources.schemas import FACT_SCHEMA
from dosetrend.sources.writers import OPEN_FILES, unsorted_folders


def plan_of(rows, capsys) -> str:
    rows.explain()
    return capsys.readouterr().out


def test_partitioned_tables_are_whole_with_few_and_with_many_folders(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with unsorted_folders(spark):
        assert int(spark.conf.get(setting)) == OPEN_FILES
    assert spark.conf.get(setting) == before
    t = Tables(spark, str(tmp_path))
    for folders in (3, 2 * OPEN_FILES):
        rows = spark.range(0, 1_000, 1, 2).selectExpr("id", f"id % {folders} AS part")
        written = t.persist(rows, f"parts_{folders}", partition_by=["part"])
        assert sorted((r.id, r.part) for r in written.collect()) == [(i, i % folders) for i in range(1_000)]


def test_versions_are_dealt_out_by_key_before_they_are_merged(spark, capsys):
    plan = plan_of(latest_versions(spark.createDataFrame([], FACT_SCHEMA)), capsys)
    # A plan is printed from its last step to its first.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rfind("SortAggregate") < plan.rfind("Exchange hashpartitioning")


def test_class_facts_carry_no_columns_that_they_do_not_need(spark, capsys):
    plan = plan_of(current_facts(spark.createDataFrame([], FACT_SCHEMA)).select("ndc", "units_reimbursed"), capsys)
    merged = plan[: plan.rfind("Exchange hashpartitioning")]
    assert "SortAggregate" in merged and "product_name" not in merged
