"""Ranked search against scores counted in plain Python; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dosetrend.llm import lexical_search
from dosetrend.llm.lexical_search import search_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(key, Counter(_words(text))) for key, text, *_ in docs]
    total, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in set(items):
        scores = []
        for key, c in counts:
            norm = 50 + (50 * sum(c.values()) * total) // max(length, 1)
            score = 0
            for term in set(_words(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[term] + 1)))
                score += weight * ((10**9 * c[term]) // (1000 * c[term] + 20 * norm))
            if score > 0 and key is not None:
                scores.append((-score, key))
        found |= {(item, n + 1, key, -score) for n, (score, key) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("options", [{}, {"pass_bytes": 60}])
def test_ranking_matches_plain_scores(spark, options, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 25)
    rng = random.Random(8)
    words = ["the", "of", "Ärger", "ärger", "3", "x1", "NAÏVE", "zebra", "a_b", "don't", *(f"w{k}" for k in range(40))]
    shares = [60, 50, *(1 / (k + 1) for k in range(len(words) - 2))]
    docs = [(k, " ".join(rng.choices(words, shares, k=rng.randrange(0, 40))), k) for k in range(240)]
    docs += [(500 + k, "the zebra of copies", k) for k in range(30)]
    docs += [(900, None, 0), (901, "", 0), (902, "!? --", 0), (None, "zebra zebra", 0), (903, "w39 " * 3_000 + "the", 0)]
    items = [(k, " ".join(rng.choices(words, k=6))) for k in range(12)] + [(20, None), (21, ""), (22, "unheard"), (23, "the of"), (23, "the of"), (24, "THE zebra the")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(3)
    found = search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7, **options).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == _expected(docs, items, 7)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(lexical_search, "slices", lambda offsets: [(k, k + 1) for k in range(len(offsets) - 1)])
    texts = ["one two  three " * 4_000, "", "x" * 30_000 + " y", "ab"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    found: dict[int, list] = {}
    for first, part, own in lexical_search._parts(data, offsets):
        found.setdefault(first, []).extend(lexical_search.word_hashes(part, own)[0].tolist())
    whole = [lexical_search.word_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0].tolist() for t in texts]
    assert [found[k] for k in range(4)] == whole


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    assert search_documents(docs, items).count() == 0
    assert search_documents(docs, spark.createDataFrame([(1, "a b")], items.schema)).count() == 0
