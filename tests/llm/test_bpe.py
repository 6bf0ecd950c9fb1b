"""The numpy tokenizer against the tokenizers library, over texts built here."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
from tokenizers import Tokenizer

from dosetrend.llm.bpe import SLICE_TEXT, WordTokenizer, decode_tokens, encode_texts
from dosetrend.llm.text_hashing import text_slices

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [
    "", " ", "Hello, World! it's WE'LL they're", "aaaaaaaaaaaaa aaaa bbbbbbb", "ΣΑΣ İstanbul Straße café",
    "a<|endoftext|>b <|startoftext|>", "你好世界 123 4567 ٥٦", "\U0001f600\U0001f468‍\U0001f469 ok\t\n\r\x0b\x0c\x00\x1f x",
    "###$$$%%%&&&***" * 40, "x" * 3000, "  nbsp　wide", "<|endoftext", "don't 'S 'Re '''",
]


def texts() -> list[str]:
    rng = random.Random(4)
    letters = "abcdefghij etaoinshr  .,;'-ABCéßñ\n019"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(400)]


def test_tokenizer_matches_library():
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    ids, offsets = own.encode(texts())
    data, ends = own.decode(ids, offsets)
    for k, text in enumerate(texts()):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[offsets[k] : offsets[k + 1]].tolist() == want, text
        assert data[ends[k] : ends[k + 1]].tobytes().decode() == library.decode(want, skip_special_tokens=False)


def test_columns_round_trip(spark):
    rows = [(k, t, "x") for k, t in enumerate([None, "", "The cat's hat", "a" * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(2)
    library = Tokenizer.from_file(PATH)
    got = decode_tokens(encode_texts(docs, PATH), PATH).collect()
    assert len(got) == 4
    for row in got:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_a_slice_of_texts_takes_little_memory():
    with open(PATH, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    batch = pa.RecordBatch.from_pydict({"text": ["some words that many texts hold " * 60] * 1_000})
    tokenizer.encode(["some words"])  # tables that are made once
    tracemalloc.start()
    for part in text_slices(batch, "text", SLICE_TEXT):
        tokenizer.encode(part.column("text").to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6, peak
