"""Readers and writers: round trips on invented files."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F
from dosetrend.operators.versions import latest_versions
from dosetrend.sources.readers import (
    number_lines,
    read_correlation_pairs,
    read_keyed_series,
    read_utilization,
    read_utilization_csv,
)
from dosetrend.sources.writers import write_pair_lines

from helpers import assert_same_rows

HEADER = (
    "Utilization Type,State,Labeler Code,Product Code,Package Size,Year,Quarter,Product Name,Suppression Used,"
    "Units Reimbursed,Number of Prescriptions,Total Amount Reimbursed,Medicaid Amount Reimbursed,"
    "Non Medicaid Amount Reimbursed,Quarter Begin,Quarter Begin Date,Latitude,Longitude,Location,NDC\n"
)


def test_csv_facts_keep_quoted_commas_and_nested_folders(spark, tmp_path):
    nested = tmp_path / "2001" / "part"
    nested.mkdir(parents=True)
    (nested / "utilization_2001.csv").write_text(
        HEADER
        + 'FFSU,CA,00012,0340,05,2001,1,"ACME, LTD",false,12.5,3,1,1,0,1/1,01/01/2001,34.1,-118.2,"(34.1, -118.2)",00012034005\n'
        + "MCOU,NY,00012,0340,05,2001,2,PLAIN,false,7\n"
    )
    rows = sorted(read_utilization_csv(spark, str(tmp_path)).collect(), key=lambda r: r.state)
    assert [r.product_name for r in rows] == ["ACME, LTD", "PLAIN"]
    assert rows[0].location == "(34.1, -118.2)" and rows[0].ndc == "00012034005"
    assert rows[1].ndc is None and rows[1].units_reimbursed == "7"
    assert rows[0].source_file == "utilization_2001.csv" and rows[0].loaded_at is not None


def test_line_numbers_span_many_splits_of_one_file(spark, tmp_path):
    big = tmp_path / "lines" / "big.txt"
    big.parent.mkdir()
    # Invented lines of uneven length, some empty, so splits cut lines anywhere.
    texts = [("x" * (i % 97)) + f",{i}" if i % 13 else "" for i in range(20_000)]
    big.write_text("\n".join(texts) + "\n", encoding="utf-8")
    (tmp_path / "lines" / "small.txt").write_text("a\nb\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = number_lines(spark, str(tmp_path / "lines"), file_col="_metadata.file_name")
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("big.txt", i + 1): t for i, t in enumerate(texts)}
    want.update({("small.txt", 1): "a", ("small.txt", 2): "b"})
    assert got == want


def test_declared_keys_stay_text(spark, tmp_path):
    (tmp_path / "part").write_text("11,01,1.5,NaN\n11,CA,2.0,x\n11,02,3.0\n,03,1,2,3\n")
    got = read_keyed_series(spark, str(tmp_path), ["item", "area"], (2001, 2002)).collect()
    assert [(r["item"], r["area"], str(r["values"]), r["rejected"]) for r in got] == [
        ("11", "01", "[1.5, nan]", None), ("11", "CA", "[2.0, None]", None), (None, None, "None", "11,02,3.0"), (None, None, "None", ",03,1,2,3")
    ]


def test_pair_lines_with_trailing_tab_read_back(spark, tmp_path):
    pairs = spark.createDataFrame([("1", "2", 0.25), ("1", "3", None)], "left_item string, right_item string, corr double")
    path = str(tmp_path / "pairs")
    write_pair_lines(pairs, path, ["left_item", "right_item"])
    assert all(line.endswith("\t") for line in spark.read.text(path).toPandas()["value"])
    assert sorted(map(tuple, read_correlation_pairs(spark, path).collect()), key=str) == sorted(map(tuple, pairs.collect()), key=str)


def test_latest_version_ignores_order_and_splits(spark, small_dir):
    facts = read_utilization(spark, os.path.join(small_dir, "utilization.parquet"))
    one = latest_versions(facts.coalesce(1))
    many = latest_versions(facts.repartition(17).orderBy(F.rand(3)))
    assert_same_rows(one.collect(), many.collect())


def test_series_export_round_trip(spark, small_dir):
    from dosetrend.plans.fact_jobs import export_series_text
    from dosetrend.plans.trend_jobs import build_trends_opioid_national

    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        exported = sorted(export_series_text(spark, small_dir).collect(), key=lambda r: r.line_no)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    series = sorted(build_trends_opioid_national(spark, small_dir).collect(), key=lambda r: r.item)
    assert [r.line_no for r in exported] == list(range(1, len(series) + 1))
    assert [r.item for r in exported] == [s.item for s in series]
    for r, s in zip(exported, series):
        fields = r.line.split(",")
        assert fields[0] == s.item
        # Both sides sum the same facts in separate jobs; the order of the
        # floating-point additions may differ.
        assert [float(x) for x in fields[1:]] == pytest.approx(list(s["values"]), rel=1e-12)
