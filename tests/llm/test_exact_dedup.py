"""Exact duplicates against a plain grouping; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dosetrend.llm.exact_dedup import CountingFilter, mark_copies, merge_filters, repeated_fingerprints


def test_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    parts = [rng.integers(0, 1 << 48, 400) // 7 * 7 for _ in range(4)]
    parts[1][:50] = parts[0][:50]
    parts[2][:200] = parts[0][3]
    merged = merge_filters([CountingFilter.of(p) for p in parts])
    want, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == want.astype(np.uint64)).all() and (merged.counts == counts).all()
    empty = CountingFilter.of(np.zeros(0, np.int64))
    assert len(merge_filters([empty, empty]).fingerprints()) == 0


@pytest.mark.parametrize("ranges", [1, 64])
def test_repeated_fingerprints(spark, ranges):
    low = [0, 1, 1 << 32, (1 << 48) - 1]
    values = low + low[1:3] + [low[3]] * 500 + list(range(5 << 32, (5 << 32) + 300))
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5)
    assert sorted(r[0] for r in repeated_fingerprints(rows, ranges).collect()) == low[1:]


@pytest.mark.parametrize("options", [{}, {"broadcast_groups": 0, "large_group": 10, "range_rows": 20}])
def test_marks_match_plain_grouping(spark, options):
    rng = random.Random(4)
    texts = ["", None, "a", "A", "a ", "é", "é", "long " * 30_000, *(f"text {k}" for k in range(20))]
    rows = [(k, rng.choice(texts), "x") for k in range(150)] + [(1000 + k, "copied everywhere", "x") for k in range(80)]
    rows += [(None, "a", "x"), (None, "only without a key", "x"), (7_000, "twice", "x"), (7_000, "twice", "x"), (7_000, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    groups: dict[str, list] = {}
    for key, text, _ in rows:
        groups.setdefault(text or "", []).append(key)
    top = {text: max((k for k in keys if k is not None), default=None) for text, keys in groups.items()}
    found = mark_copies(docs, **options).collect()
    digests = {hashlib.sha256(text.encode()).hexdigest(): text for text in groups}
    got = sorted((r["doc_id"] is None, r["doc_id"], digests[r["text_sha256"]], r["keep_id"], r["group_size"]) for r in found if r["doc_id"] is not None)
    want = sorted((False, key, text or "", top[text or ""], len(groups[text or ""])) for key, text, _ in rows if key is not None)
    assert got == want and len(found) == len(rows)
    kept = [(digests[r["text_sha256"]], r["doc_id"]) for r in found if r["kept"]]
    assert sorted(kept, key=str) == sorted(top.items(), key=str)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
