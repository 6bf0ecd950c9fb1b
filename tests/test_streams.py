"""Streams over fact files: restarts in new sessions, replayed batches, repeated deliveries."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from dosetrend.operators.versions import latest_versions
from dosetrend.plans.fact_jobs import yearly_totals
from dosetrend.plans.tables import Tables
from dosetrend.plans.trends import build_trends
from dosetrend.sources.readers import read_utilization
from dosetrend.sources.writers import OPEN_FILES
from dosetrend.streaming import jobs
from dosetrend.streaming.deliveries import add_deliveries, delivered_series, delivery_report
from dosetrend.streaming.jobs import land_versions, read_current_facts, read_opioid_series, read_yearly_totals, running_opioid_series, running_yearly_totals

from helpers import assert_same_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

#: One run of a streaming job in a session of its own; prints how many rows its batches took.
RUN = """
import sys
from pyspark.sql import SparkSession
from dosetrend.plans.stream_jobs import stream_ingest_utilization
from dosetrend.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.session.timeZone", "UTC").getOrCreate()
land, seen = jobs.land_versions, []
def watched(*args, **options):
    query = land(*args, **options)
    query.awaitTermination()
    seen.extend(progress.numInputRows for progress in query.recentProgress)
    return query
from dosetrend.plans import stream_jobs
stream_jobs.land_versions = watched
stream_ingest_utilization(spark, sys.argv[1]).write.mode("overwrite").parquet(sys.argv[3])
print("rows taken:", sum(seen))
"""


def _arrivals(spark, small_dir, folder, parts):
    facts = read_utilization(spark, os.path.join(small_dir, "utilization.parquet"))
    for i, piece in enumerate(facts.randomSplit([1.0] * parts, seed=42)):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return facts


def test_landed_batches_are_written_without_sorting_them_by_year(spark, small_dir, tmp_path, monkeypatch):
    facts = _arrivals(spark, small_dir, str(tmp_path / "arrivals"), 1)
    setting, sessions, stream = "spark.sql.maxConcurrentOutputFileWriters", [], jobs.fact_stream
    before = spark.conf.get(setting)
    monkeypatch.setattr(jobs, "fact_stream", lambda session, *rest: sessions.append(session) or stream(session, *rest))
    table = str(tmp_path / "versions")
    land_versions(spark, str(tmp_path / "arrivals" / "part*"), table).awaitTermination()
    assert int(sessions[0].conf.get(setting)) == OPEN_FILES  # still so when the batches are written
    assert sessions[0].conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(table).count() == facts.count()


def test_a_new_session_takes_only_new_files(spark, small_dir, tmp_path):
    facts = _arrivals(spark, small_dir, str(tmp_path / "staging"), 2)
    table = tmp_path / "tables" / "utilization.parquet"
    table.mkdir(parents=True)
    taken = []
    for part in (0, 1):
        for name in os.listdir(tmp_path / "staging" / f"part{part}"):
            if name.endswith(".parquet"):
                shutil.copy(tmp_path / "staging" / f"part{part}" / name, table / f"part{part}.parquet")
        arguments = [str(tmp_path / "tables"), str(tmp_path / "shared"), str(tmp_path / "result")]
        done = subprocess.run([sys.executable, "-c", RUN, *arguments], cwd=REPO, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        taken.append(int(done.stdout.rsplit("rows taken:", 1)[1]))
    assert taken == [spark.read.parquet(str(tmp_path / "staging" / f"part{part}")).count() for part in (0, 1)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")).select(*facts.columns).collect(), latest_versions(facts).collect())


def test_odd_years_keep_their_text(spark, odd_dir, tmp_path):
    facts = read_utilization(spark, os.path.join(odd_dir, "utilization.parquet"))
    odd = facts.limit(3).withColumn("year", F.element_at(F.array(F.lit(""), F.lit("007"), F.lit("20 15")), (F.monotonically_increasing_id() % 3 + 1).cast("int")))
    odd.coalesce(1).write.parquet(str(tmp_path / "facts"))
    land_versions(spark, str(tmp_path / "facts"), str(tmp_path / "table")).awaitTermination()
    assert sorted(r.year for r in read_current_facts(spark, str(tmp_path / "table")).collect()) == ["", "007", "20 15"]


def test_streamed_totals_and_series_match_batch(spark, small_dir, tmp_path):
    _arrivals(spark, small_dir, str(tmp_path / "arrivals"), 3)
    source = str(tmp_path / "arrivals" / "part*")
    totals, series = str(tmp_path / "totals"), str(tmp_path / "series")
    running_yearly_totals(spark, source, totals, max_files_per_trigger=1).awaitTermination()
    t = Tables(spark, small_dir)
    running_opioid_series(spark, source, t.opioid_catalog(), series, max_files_per_trigger=2).awaitTermination()
    # A batch that is replayed after a failure appends the same sums once more, here with other values to tell them apart.
    again = spark.read.parquet(f"{totals}/batch=0").withColumn("units", F.lit(-1.0)).drop("attempt")
    again.write.parquet(f"{totals}/batch=0/attempt=1")
    assert_same_rows(read_yearly_totals(spark, totals).collect(), yearly_totals(spark, small_dir).collect())
    assert_same_rows(read_opioid_series(spark, series).collect(), build_trends(t.utilization(), t.opioid_catalog(), "opioid", "national").collect())


def test_deliveries_add_up_and_count_once(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    facts = t.utilization().where("source_file rlike '201[0-5]'")
    for turn, names in enumerate(["utilization_201[0-2]", "utilization_201[2-5]"]):  # 2012 comes twice
        part = facts.where(F.col("source_file").rlike(names)).withColumn("file", F.col("source_file"))
        part.repartition(1).write.partitionBy("file").parquet(str(tmp_path / "arrivals" / f"wave{turn}"))
        query = add_deliveries(spark, str(tmp_path / "arrivals" / "*" / "file=*"), t.opioid_catalog(), str(tmp_path / "table"), max_files_per_trigger=5)
        query.awaitTermination()
    want = build_trends(facts, t.opioid_catalog(), "opioid", "state")
    assert_same_rows(delivered_series(spark, str(tmp_path / "table")).collect(), want.collect())
    report = sorted(delivery_report(spark, str(tmp_path / "table")).collect(), key=lambda r: r.position)
    loaded = facts.groupBy("source_file").agg(F.min("loaded_at").alias("at")).orderBy("at", "source_file").collect()
    assert [r.source_file for r in report] == [r.source_file for r in loaded]
    assert sum(r.n_new for r in report) == want.count() and report[0].n_new == report[0].n_series
    total = sum(sum(r["values"]) for r in want.collect())
    assert abs(report[-1].units_after - total) < 1e-6 * total
