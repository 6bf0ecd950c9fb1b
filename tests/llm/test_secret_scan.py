"""Secret scan on long inputs and against direct counts; all keys are made up for the test."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from dosetrend.llm import secrets


def test_window_entropy_matches_direct_counts(spark):
    rng = random.Random(12)
    runs = ["".join(rng.choice(secrets.ALPHABET[: rng.choice((3, 16, 67))]) for _ in range(rng.randrange(20, 90))) for _ in range(80)]
    got = spark.createDataFrame([(r,) for r in runs], "run string").select("run", secrets.window_entropy(F.col("run")).alias("bits")).collect()
    for run, bits in got:
        windows = [Counter(run[k : k + 20]).values() for k in range(len(run) - 19)]
        assert abs(bits - max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows)) < 1e-9


def test_long_runs_and_many_spans_take_linear_time(spark):
    rng = random.Random(13)
    letters = "".join(rng.choices(secrets.ALPHABET[:62], k=300_000))
    many = "é " + "".join(f"id {k} 0123456789abcdef{k:08x} ß " for k in range(20_000))
    docs = spark.createDataFrame([(1, letters), (2, many), (3, "w" * 300_000), (4, None)], "doc_id long, text string").repartition(4)
    started = time.perf_counter()
    spans = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    texts = {r.doc_id: r.text for r in secrets.redact(docs, "*").collect()}
    assert time.perf_counter() - started < 120
    assert [(s["start"], s["end"]) for s in spans[1] if s["kind"] == "entropy"] == [(0, 300_000)] and texts[1] == "*"
    assert sum(s["kind"] == "hex" for s in spans[2]) == 20_000
    assert texts[2] == "é " + "".join(f"id {k} * ß " for k in range(20_000))
    assert texts[3] == "w" * 300_000 and texts[4] is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.scan_secrets(docs).count() == 0 and secrets.redact(docs, "*").count() == 0
