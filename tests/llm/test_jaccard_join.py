"""The Jaccard join against a comparison of all pairs, over texts built here."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from dosetrend.llm import jaccard_join


def shingle_set(text: str | None, size: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {k: shingle_set(t, size) for k, t in rows}
    component = {k: k for k in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {k: (len(sets[k]), component[k]) for k in sets}


def near_copies(seed: int) -> list[tuple]:
    """Invented texts: chains and stars of edited copies, exact copies, a passage in many texts, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéf") for _ in range(rng.randrange(1, 6)))
    texts = [None, "", "  \t\n", "a", "a", "A", "a b", "a b c", "a b c d", "nbsp x y"]
    passage = [word() for _ in range(25)]
    texts += [" ".join([word() for _ in range(rng.randrange(2, 40))] + passage) for _ in range(40)]
    for length in (8, 12, 20, 30, 60, 200, 700):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for _ in range(rng.randrange(1, 12)):
                edited = list(base)
                for _ in range(rng.randrange(0, 1 + length // 40 + 1)):
                    edited[rng.randrange(length)] = word()
                texts.append(" ".join(edited))
                if rng.random() < 0.5:
                    base = edited
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("node_rows", "bucket", "size", "percent"), [(1_024, 4_000_000, 3, 90), (7, 900, 3, 90), (7, 900, 5, 80)])
def test_components_match_all_pairs(spark, monkeypatch, node_rows, bucket, size, percent):
    monkeypatch.setattr(jaccard_join, "NODE_ROWS", node_rows)
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", bucket)
    rows = near_copies(node_rows + size)
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, component_id long")
    got = jaccard_join.link_documents(docs.repartition(3), size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows, size, percent)
    assert len(got) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_documents(docs).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_enough_of_their_lowest_shingles(percent):
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 10, 11, 19, 20, 40, 300):
        for _ in range(200):
            sets = [rng.integers(0, 1 << 62, size)]
            kept = rng.permutation(sets[0])[: size - rng.integers(0, size // 5 + 1)]
            sets.append(np.r_[kept, rng.integers(0, 1 << 62, rng.integers(0, size // 8 + 1))])
            if 100 * len(kept) < percent * (size + len(sets[1]) - len(kept)):
                continue
            shown, spare = jaccard_join.prefix_length(np.array([len(s) for s in sets]), percent)
            low = [set(np.sort(s)[:n].tolist()) for s, n in zip(sets, shown)]
            assert all(len(own - other) <= most for own, other, most in zip(low, low[::-1], spare))


def test_single_values_are_found_without_sorting_all_at_once():
    rng = np.random.default_rng(5)
    values = rng.integers(-(1 << 62), 1 << 62, 1_000_000)
    values = np.r_[values, values[::3]]
    tracemalloc.start()
    found = jaccard_join.places_of_single(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    _, first, times = np.unique(values, return_index=True, return_counts=True)
    assert np.array_equal(np.sort(found), np.sort(first[times == 1]))
    assert peak < 2 * values.nbytes
