"""Fact cleaning, number parsing and key rules on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from dosetrend.functions.keys import (
    canonical_directory_key,
    canonical_segment_key,
    directory_key,
    package_key,
    segment_key,
)
from dosetrend.functions.parsing import parse_double, parse_finite_double
from dosetrend.operators.catalog import filter_by_catalog
from dosetrend.operators.clean import classify_facts, clean_facts, drop_suppressed, repair_swapped_columns
from dosetrend.sources.schemas import FACT_SCHEMA


def fact(state="CA", lab="00012", prod="0340", pkg="05", year="2001", quarter="1", flag="false", units="10", name="A", **kw):
    row = dict(
        utilization_type="FFSU", state=state, labeler_code=lab, product_code=prod, package_size=pkg, year=year,
        quarter=quarter, product_name=name, suppression_used=flag, units_reimbursed=units,
        number_of_prescriptions=None, total_amount_reimbursed=None, medicaid_amount_reimbursed=None,
        non_medicaid_amount_reimbursed=None, quarter_begin=None, quarter_begin_date=None, latitude=None,
        longitude=None, location=None, ndc=lab + prod + pkg, source_file=f"utilization_{year}.csv", loaded_at=None,
    )
    row.update(kw)
    return tuple(row[f.name] for f in FACT_SCHEMA.fields)


def test_parse_double_accepts_java_spellings(spark):
    texts = [" 1.5 ", "1e3", "1.2345E4", "-3", "NaN", "Infinity", "-Infinity", "", "n/a", "1.5d", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_double("t")).collect()]
    assert got[:5] == [1.5, 1000.0, 12345.0, -3.0, got[4]] and got[4] != got[4]
    assert got[5] == float("inf") and got[6] == float("-inf")
    assert got[7:] == [None, None, None, None, None]


def test_parse_finite_double_rejects_special_values(spark):
    texts = ["NaN", "Infinity", "1e999", " 2.5\t", "-0.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_finite_double("t")).collect()] == [None, None, None, 2.5, -0.5]


def test_swap_repair_only_touches_listed_years(spark):
    rows = [fact(year="1995", flag="12", units="false"), fact(year="1996", flag="false", units="12")]
    df = repair_swapped_columns(spark.createDataFrame(rows, FACT_SCHEMA))
    got = sorted((r.year, r.suppression_used, r.units_reimbursed) for r in df.collect())
    assert got == [("1995", "false", "12"), ("1996", "false", "12")]


def test_flag_modes(spark):
    flags = ["true", "false", "TRUE", "False", None]
    df = spark.createDataFrame([fact(flag=f, units="1") for f in flags], FACT_SCHEMA)
    kept = lambda mode: sorted(str(r.suppression_used) for r in drop_suppressed(df, mode=mode).collect())
    assert kept("not_true") == ["False", "None", "TRUE", "false"]
    assert kept("false") == ["false"]
    assert kept("false_any_case") == ["False", "false"]


def test_clean_facts_drops_unassigned_state_and_bad_units(spark):
    rows = [
        fact(state="XX", units="5"), fact(units=""), fact(units="n/a"), fact(units="1e3"),
        fact(units="-4"), fact(units="NaN"),
    ]
    got = clean_facts(spark.createDataFrame(rows, FACT_SCHEMA)).select("state", "units").collect()
    values = sorted(r.units for r in got if r.units == r.units)
    assert values == [-4.0, 1000.0]
    assert sum(1 for r in got if r.units != r.units) == 1
    assert all(r.state != "XX" for r in got)


def test_validation_reasons_in_order(spark):
    rows = [
        fact(flag="maybe"), fact(year="95", flag="false"), fact(quarter="5"), fact(units="n/a"),
        fact(flag="TRUE", units=""), fact(flag=" False ", units="3"),
    ]
    got = [r.reason for r in classify_facts(spark.createDataFrame(rows, FACT_SCHEMA)).collect()]
    assert got == ["bad_flag", "bad_year", "bad_quarter", "bad_units", None, None]


def test_key_rules(spark):
    df = spark.createDataFrame(
        [("00012", "0340", "05", "00012034005"), ("00000", "0000", "00", "00000000000"), ("12345", "6789", "01", "12345678901")],
        "lab string, prod string, pkg string, ndc string",
    )
    got = df.select(
        package_key("ndc").alias("p"), segment_key("lab", "prod", "pkg").alias("s"),
        canonical_segment_key("lab", "prod", "pkg").alias("c"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("12034005", "123405", "00012034005"),
        ("0", "000", "00000000000"),
        ("12345678901", "1234567891", "12345678901"),
    ]


def test_directory_keys(spark):
    codes = ["00012-340-05", "12345-6789-1", "1234-5678-90", "123456789", "1-2-3-4"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = df.select(directory_key("code").alias("plain"), canonical_directory_key("code").alias("canon")).collect()
    assert [tuple(r) for r in got] == [
        ("0001234005", "00012034005"),
        ("1234567891", "12345678901"),
        ("1234567890", "01234567890"),
        ("123456789", None),
        ("1234", None),
    ]


def test_colliding_plain_keys_merge(spark):
    # Two codes whose per-segment stripped keys are equal text: 1-10-1 and 11-0-1.
    a = ("00001", "0010", "01")
    b = ("00011", "0000", "01")
    df = spark.createDataFrame([a, b], "lab string, prod string, pkg string")
    keys = {r[0] for r in df.select(segment_key("lab", "prod", "pkg")).collect()}
    assert keys == {"1101"}


def test_catalog_duplicates_never_multiply_facts(spark):
    facts = spark.createDataFrame([("1",), ("1",), ("2",)], "item string")
    catalog = spark.createDataFrame([("1",), ("1",), ("3",)], "item string")
    assert filter_by_catalog(facts, catalog).count() == 2
    assert filter_by_catalog(facts, catalog, max_broadcast_keys=0).count() == 2


def test_catalog_filter_broadcasts_a_small_list(spark):
    facts = spark.range(100).select(F.col("id").cast("string").alias("item"))
    catalog = spark.createDataFrame([("1",)], "item string")
    plan = filter_by_catalog(facts, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
