"""Class lists beyond the broadcast bound: same rows, and most other facts are dropped before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from dosetrend.operators.catalog import drop_unlisted, filter_by_catalog

from helpers import assert_same_rows


def test_most_rows_of_other_classes_stay_where_they_are(spark):
    facts = spark.range(40_000).select(F.concat(F.lit("p"), F.col("id")).alias("item"), (F.col("id") % 7).alias("units"))
    facts = facts.unionByName(spark.createDataFrame([(None, 1), ("p3", 2)], "item string, units long"))
    keys = spark.range(0, 60_000, 15).select(F.concat(F.lit("p"), F.col("id")).alias("item")).unionByName(spark.createDataFrame([("p3",), ("p3",), (None,)], "item string"))
    want = facts.join(F.broadcast(keys.distinct()), "item", "left_semi").collect()
    assert_same_rows(filter_by_catalog(facts, keys, max_broadcast_keys=10).collect(), want)
    assert_same_rows(filter_by_catalog(facts, keys).collect(), want)
    passed = drop_unlisted(facts, keys, "item", 4_001)
    assert len(want) <= passed.count() < len(want) + 0.15 * 40_000
    plan = passed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item" not in plan and "BroadcastHashJoin" in plan
