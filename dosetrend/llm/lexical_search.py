"""Ranked lexical search, term at a time with a limited set of accumulators.

One scan turns every document into its length and its counts of the words that
any query uses; document frequencies are summed from those. Blocks of documents
are then scored one query word at a time, the rarest first. A document gets an
accumulator when a word finds it. As soon as the words that remain cannot lift a
new document to the k-th partial score, no more accumulators are made, and the
words that remain only update those that can still reach it. All scores are
whole numbers, so the ranking does not depend on how documents are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrend.llm.storage import written
from dosetrend.llm.text_hashing import BYTE_CODES, SLICE_BYTES, flat_bytes, lower_ascii, runs, slices, span_hashes

#: Documents scored together, and bytes of query text whose words one scan looks for.
BLOCK_DOCUMENTS = 50_000
PASS_BYTES = 4_000_000
_COUNTS = "id long, length long, terms array<int>, counts array<int>"


def _in_word(data: np.ndarray) -> np.ndarray:
    """Bytes of digits, ASCII letters and all characters beyond ASCII."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    return letter | (data >= 128) | (data >= 48) & (data <= 57)


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First document, bytes and offsets of parts of about a megabyte; longer texts are cut between words."""
    for first, last in slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        while high - low > 2 * SLICE_BYTES:  # a single long text
            cut = low + SLICE_BYTES
            while cut < high and _in_word(data[cut : cut + 4096]).all():
                cut += 4096
            cut = min(high, cut + int(np.argmin(_in_word(data[cut : cut + 4096]))) if cut < high else high)
            yield first, data[low:cut], np.array([0, cut - low])
            low = cut
        own = np.maximum(offsets[first : last + 1], low)
        yield first, data[low:high], own - low


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, with A-Z lower-cased, and the document row of each."""
    lower = lower_ascii(data)
    starts, ends, rows = runs(_in_word(lower), offsets)
    return span_hashes(BYTE_CODES[lower], starts, ends), rows


def _count_words(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Every document's length in words and its counts of the words in ``vocabulary`` (sorted hashes), by their place there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            length = np.zeros(len(batch), np.int64)
            hits = [np.zeros(0, np.int64)]
            for first, part, own in _parts(data, offsets):
                hashes, rows = word_hashes(part, own)
                length[first : first + len(own) - 1] += np.bincount(rows, minlength=len(own) - 1)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                hits.append((rows[hit] + first) * len(vocabulary) + at[hit])
            pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cuts, x.astype(np.int32)) for x in (pairs % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(length), *lists], names=["id", "length", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(count, _COUNTS)


@dataclass
class Postings:
    """One block's documents by word: where a word's list starts, the places of its documents, what it adds to each, and the most it adds."""

    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray
    most: np.ndarray


def invert(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> Postings:
    """Postings from (word, count, place) triples; ``norms`` belong to places and ``weights`` to words."""
    order = np.lexsort((places, terms))
    terms, counts, places = terms[order], counts[order].astype(np.int64), places[order]
    gains = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * norms[places]))
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    most = np.zeros(len(weights), np.int64)
    np.maximum.at(most, terms, gains)
    return Postings(starts, places, gains, most)


def best_documents(postings: Postings, terms: np.ndarray, documents: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of documents that may be among the k best, surely all that are.

    ``terms`` come rarest first; ``least`` is a score that k documents of
    other blocks already have.
    """
    rest = np.cumsum(postings.most[terms][::-1])[::-1]
    total = np.zeros(documents, np.int64)
    held = None
    for term, reach in zip(terms, rest):
        at = postings.places[postings.starts[term] : postings.starts[term + 1]]
        gains = postings.gains[postings.starts[term] : postings.starts[term + 1]]
        if held is None and reach < least:
            held = np.flatnonzero(total)
        if held is None:
            total[at] += gains
            if documents > k:
                least = max(least, int(np.partition(total, documents - k)[documents - k]))
            continue
        held = held[total[held] + reach >= least]
        if len(at) and len(held):
            found = np.minimum(np.searchsorted(at, held), len(at) - 1)
            hit = at[found] == held
            total[held[hit]] += gains[found[hit]]
    if held is None:
        held = np.flatnonzero(total)
    held = held[total[held] >= max(least, 1)]
    return held, total[held]


def _score(counts: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The k best documents of each task's blocks for every item, whose words come rarest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

        def block(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids = table.column("id").to_numpy()
            lengths, inverse = np.unique(table.column("length").to_numpy(), return_inverse=True)
            norms = np.array([50 + 50 * int(n) * documents // words for n in lengths], np.int64)[inverse]
            lists = table.column("terms").combine_chunks()
            places = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            postings = invert(lists.flatten().to_numpy(), table.column("counts").combine_chunks().flatten().to_numpy(), places, norms, weights)
            for n, terms in enumerate(items):
                scores, keys = best[n]
                at, more = best_documents(postings, terms, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
                scores, keys = np.r_[scores, more], np.r_[keys, ids[at]]
                order = np.lexsort((keys, -scores))[:k]
                best[n] = scores[order], keys[order]

        parts, held = [], 0
        for batch in batches:
            parts.append(batch)
            held += len(batch)
            if held >= BLOCK_DOCUMENTS:
                block(parts)
                parts, held = [], 0
        if held:
            block(parts)
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            scores, keys = (np.concatenate(x) for x in zip(*best))
            item = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(keys), pa.array(scores)], names=["item", "doc", "score"])

    return counts.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item int, doc long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The k documents with the highest scores above 0 for every item, ties to the smaller key.

    Words are runs of digits, letters and characters beyond ASCII. An item's
    word adds its weight, floor(1000 * ln((2N + 2) / (2 df + 1))), times a
    count that saturates sooner in short documents. Items are searched together
    as far as their texts fit in ``pass_bytes``; more take further scans.
    Returns item_id, rank, doc_id and score. Equal items count once. Items and
    documents with null or empty text find nothing; a document without a key
    counts in the statistics only; rows that share a key are ranked each.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    passes = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes))
    found = None
    for turn in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        hashes, rows = word_hashes(*flat_bytes(asked.column("text")))
        vocabulary = np.unique(hashes)
        if not len(vocabulary):
            continue
        counts = written(_count_words(docs, key, text, vocabulary), "word_counts")
        documents, words = counts.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        frequency = np.zeros(len(vocabulary), np.int64)
        for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = number
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
        terms = [np.unique(np.searchsorted(vocabulary, hashes[rows == n])) for n in range(asked.num_rows)]
        terms = [t[np.argsort(frequency[t], kind="stable")] for t in terms]
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(asked.num_rows, dtype=np.int32)), "item_id": asked.column("item_id")}))
        part = _score(counts, terms, weights, documents, words or 1, k)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        part = part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(F.broadcast(names), "item")
        part = part.select(F.col("item_id").alias(item_key), "rank", F.col("doc").alias(key), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        ids = items.select(item_key).schema[0].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_key}` {ids}, rank int, `{key}` long, score long")
    return found
