"""Search, secrets, shards, URLs, leaks, toxicity and languages on small rows; all texts and keys are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from dosetrend.llm import decontamination, language, secrets, sharding, toxicity, url_filter, vector_search


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for k in range(80)]
    rows += [(100, rows[0][1]), (120, rows[0][1]), (140, None), (160, [None] * 6), (180, [float("nan")] * 6), (200, [float("inf")] * 6)]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 64.0)
    got = vector_search.top_k_inner_products(vectors.where("id % 20 = 0"), vectors, 5).collect()
    whole = {k: np.floor(64 * np.array(v, np.float64)).astype(int) for k, v in rows[:82]}
    want = {
        (q, n + 1, c, -s)
        for q in whole if q % 20 == 0
        for n, (s, c) in enumerate(sorted((-int(whole[q] @ v), c) for c, v in whole.items() if c != q)[:5])
    }
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == want


def test_secret_spans(spark):
    rng = random.Random(2)
    pieces = ["token = \"", "Password:", "api-key=", "AKIA", "0123456789abcdef", "ABCDEFGHIJKLMN12", "é\U0001f600 ", "secret=", "x", "'", "\n", "deadbeefdeadbeef"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = [
        (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
        (re.compile("AKIA[A-Z0-9]+"), 0, 18),
        (re.compile("[0-9a-f]+"), 0, 16),
    ]
    for row in secrets.scan_secrets(docs).collect():
        text = texts[row["doc_id"]] or ""
        want = sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(rules) for m in p.finditer(text) if len(m[g]) >= n)
        assert [(s["start"], s["order"], s["end"]) for s in row["spans"] if s["kind"] != "entropy"] == want
    key = spark.createDataFrame([(1, "see q7Zp2LmX9vKd4RtY8wBn1Hc6 now"), (2, "an-ordinary-long-compound-word")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in secrets.redact(key, "*").collect()} == {1: "see * now", 2: "an-ordinary-long-compound-word"}


def test_shards_are_even_and_invertible(spark):
    rows = sharding.assign_shards(spark.range(103).withColumnRenamed("id", "doc_id"), "doc_id", 10).collect()
    slots = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(10)}
    assert all(s == list(range(len(s))) and len(s) in (10, 11) for s in slots.values())
    for total in (1, 2, 5, 1000):
        moved = sharding.permute(np.arange(total), total, 4)
        assert sorted(moved) == list(range(total))
        assert (sharding.permute(moved, total, 4, inverse=True) == np.arange(total)).all()
    assert sharding.assign_shards(spark.range(0), "id", 3).count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://x.net": ("x.net", "", None, "allow"), "http://x.net/#/en/": ("x.net", "/", "net/", "block"), "ftp://m.bad.org?a": ("m.bad.org", "", None, "block")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules, ["bad.org"]).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(urls.values())


def test_changed_questions_are_found(spark):
    item = "A train leaves for Rome with 40 km to go and slows down by 3 km every hour, so when does it stop there?"
    other = item.replace("40", "75").replace("3 km", "9 km").replace("Rome", "Oslo")
    docs = {1: f"Some words before. {item} And after.", 2: other, 3: item.upper(), 4: "A train leaves for lunch.", 5: None, 6: ""}
    got = decontamination.contaminated_documents(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    )
    assert {r["doc_id"] for r in got.collect()} >= {1, 2} and {r["doc_id"] for r in got.collect()}.isdisjoint({4, 5, 6})


def leaks(spark, docs, items):
    """Keys of documents and items that belong together."""
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(docs, items).collect()}


def test_names_that_open_sentences_can_change(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples at the shop. How many apples does Tom have now?"
    changed = item.replace("Tom", "Anna").replace("5", "7").replace("3", "4")
    joined = "The train leaves the old town at noon. The driver waits there for a long while."
    docs = [f"A puzzle: {changed} Think.", changed, "Tom has 5 apples. He eats them.", joined.replace(". The", ", the")]
    assert leaks(spark, docs, [item, joined]) == {(0, 0), (1, 0), (3, 1)}


def test_items_of_numbers_and_few_words_are_found(spark):
    items = ["What is 12 * 35 - 48 / 6?", "What is 2+2?", "Why?", "Please compute the sum of 3, 14, 15, 92, 65, 35, 89 and 79."]
    docs = [f"Here it is: {item} That was all." for item in items]
    docs += ["What is 13 * 36 - 49 / 7?", "Nobody knew why he left.", "Please compute the sum of 3 and the rest.", items[3].replace("14", "41").replace("65", "7")]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1), (3, 3), (7, 3)}
    assert leaks(spark, ["He left. Why? Nobody knew."], items) == {(0, 2)}


def test_one_altered_value_keeps_the_rest(spark):
    balls = "A box holds 6 red balls and 6 blue balls, so how many balls are in it?"
    walk = "In the morning Tom walks to the lake with a dog, and in the evening Tom walks home again while the dog sleeps by the fire."
    docs = [balls.replace("6 blue", "8 blue"), walk.replace("evening Tom", "evening Anna"), walk.replace("Tom", "Anna")]
    assert leaks(spark, docs, [balls, walk]) == {(0, 0), (1, 1), (2, 1)}
    short = "Then Tom sees Tom and Tom hears what Tom says there."
    mixed = "Then Anna sees Bob and Carl hears what Dora says there."
    assert leaks(spark, [short.replace("Tom", "Anna"), mixed], [short]) == {(0, 0)}


def test_segments_match_recursion():
    def best(scores, start, end):
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        total, _, a, b = max(spans, key=lambda s: (s[0], s[1]))
        return [*best(scores, start, a), (a, b, total), *best(scores, b, end)]

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-7, -5, -3, 2.03, 4.01, 6.07]) + rng.random() / 100 for _ in range(rng.randrange(12))]
        got = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in best(scores, 0, len(scores))]


def test_models_learn_from_labels(spark):
    rng = random.Random(6)
    words = {"xx": "abcde", "yy": "vwxyz"}
    rows = []
    for k in range(400):
        lang = rng.choice(list(words))
        text = ["".join(rng.choice(words[lang]) for _ in range(4)) for _ in range(30)]
        toxic = k % 4 == 0
        rows.append((k, " ".join(text + ["nastyword"] * 2 * toxic), lang, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "xx", 0), (902, "12 3", None, 0)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300"))
    scored = toxicity.score_toxicity(docs, model).join(docs, "doc_id").where("doc_id BETWEEN 300 AND 399").collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    for r in scored:
        marked = [r["text"].encode()[p["first_byte"] : p["last_byte"]].decode() for p in r["passages"]]
        assert all(m.startswith("nastyword") and m.endswith("nastyword") for m in marked) and len(marked) == r["toxic"]
    found = language.label_languages(docs, language.fit_language(docs.where("doc_id < 300")))
    assert found.where((F.col("doc_id") < 900) & (F.col("lang_pred") != F.col("lang"))).count() == 0
    assert {r["lang_pred"] for r in found.where("doc_id >= 900").collect()} == {"und"}


def test_documents_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, "Some text.", None), (2, "12 3", None), (3, None, None)], "doc_id long, text string, lang string")
    found = language.label_languages(docs, language.fit_language(docs)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 3
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
